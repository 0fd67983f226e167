"""Replacing days of a registered lake, on small rows made up for the tests."""

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.plans import storage
from jobflow.plans.storage import compact_lake, correct_lake_countries, register_lake_table
from jobflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from jobflow.sinks import catalog
from jobflow.sinks.catalog import DATABASE, ensure_database, register_lake
from jobflow.sinks.lake import write_lake

FIRST, SECOND, THIRD = (dt.date(2026, 1, day) for day in (1, 2, 3))


def row(day, **values):
    return tuple(values.get(column) for column in LAKE_COLUMNS) + (day,)


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*LAKE_COLUMNS, "ingest_date").collect())


@pytest.fixture
def registered(spark):
    """Writes rows as a new lake table and returns its name."""

    def register(lake, fmt="parquet"):
        folder = run_dir(spark, "test-lake")
        write_lake(lake, folder, fmt=fmt)
        ensure_database(spark, DATABASE, run_dir(spark, "test-warehouse"))
        return register_lake(spark, DATABASE, "lake_" + uuid.uuid4().hex[:12], folder, LAKE_SCHEMA, fmt)

    return register


def test_compaction_keeps_every_row(spark, registered):
    texts = ["", "line\nbreak\r\n", "ünï  \\ \"quoted\"", None, None]
    rows = [row(day, title=text) for text in texts for day in (FIRST, SECOND)]
    rows += [("x" * 2000,) * len(LAKE_COLUMNS) + (SECOND,)] * 40
    lake = spark.createDataFrame(rows, LAKE_SCHEMA)
    table = registered(lake.repartition(7), "json")
    old_files = set(spark.table(table).inputFiles())
    days = {r.ingest_date: r for r in compact_lake(spark, table, 300_000).collect()}
    assert days[FIRST].row_count == 5 and days[FIRST].files_after == 1
    assert days[SECOND].row_count == 45 and days[SECOND].files_after == 3 and days[SECOND].files_before > 3
    assert rows_of(spark.table(table)) == Counter(rows)
    assert spark.read.text(sorted(old_files)).count() == 50  # still there for queries that have begun
    new_files = set(spark.table(table).inputFiles())
    for r in compact_lake(spark, table, 300_000).collect():
        assert r.files_before == r.files_after == days[r.ingest_date].files_after and r.row_count == days[r.ingest_date].row_count
    assert set(spark.table(table).inputFiles()) == new_files


def test_compaction_merges_whole_files_without_a_shuffle(spark, registered):
    rows = [row(day, title=str(i)) for i in range(40) for day in (FIRST, SECOND)]
    table = registered(spark.createDataFrame(rows, LAKE_SCHEMA).repartition(6), "json")
    old = {frozenset(r.title for r in spark.read.schema(LAKE_SCHEMA).json(file).collect()) for file in spark.table(table).inputFiles()}
    size = max(size for _, size in storage._day_files(spark, catalog.day_folders(spark, table)).values())
    assert all(r.files_after == 2 for r in compact_lake(spark, table, size - size // 3).collect())
    for file in spark.table(table).inputFiles():
        titles = {r.title for r in spark.read.schema(LAKE_SCHEMA).json(file).collect()}
        assert titles == set().union(*[part for part in old if part <= titles])
    assert rows_of(spark.table(table)) == Counter(rows)


def test_a_failed_compaction_changes_nothing(spark, registered, monkeypatch):
    table = registered(spark.createDataFrame([row(FIRST, title=str(i)) for i in range(30)], LAKE_SCHEMA).repartition(5), "json")
    files = set(spark.table(table).inputFiles())
    merge = storage._merge_lines
    monkeypatch.setattr(storage, "_merge_lines", lambda spark, folders, wanted, out: merge(spark, [f"{folders[0]}/{next(iter(files)).rsplit('/', 1)[1]}"], wanted, out))
    with pytest.raises(Exception):
        compact_lake(spark, table)
    spark.catalog.refreshTable(table)
    assert set(spark.table(table).inputFiles()) == files and spark.table(table).count() == 30


COUNTRIES = [("DE", "Germania"), ("FR", "France"), ("XX", None)]


def test_only_days_with_renamed_countries_are_replaced(spark, registered):
    rows = [
        row(FIRST, title="a", country_code="DE", country_name="Germany"),
        row(FIRST, title="a", country_code="DE", country_name="Germany"),
        row(FIRST, title="b", country_code="de", country_name="Germany"),
        row(FIRST, title="c"),
        row(SECOND, title="d", country_code="FR", country_name="France"),
        row(SECOND, title="e", country_code="IT", country_name="Italy"),
        row(THIRD, title="f", country_code="FR"),
        row(THIRD, title="g", country_code="XX", country_name="Nowhere"),
    ]
    table = registered(spark.createDataFrame(rows, LAKE_SCHEMA).repartition(3))
    kept = [f for f in spark.table(table).inputFiles() if str(SECOND) in f]
    countries = spark.createDataFrame(COUNTRIES, "code string, name string")
    found = {tuple(r) for r in correct_lake_countries(spark, table, countries).collect()}
    assert found == {
        (FIRST, "DE", "Germania", 2, True),
        (FIRST, "de", "Germany", 1, True),
        (FIRST, None, None, 1, True),
        (SECOND, "FR", "France", 1, False),
        (SECOND, "IT", "Italy", 1, False),
        (THIRD, "FR", "France", 1, True),
        (THIRD, "XX", None, 1, True),
    }
    assert [f for f in spark.table(table).inputFiles() if str(SECOND) in f] == kept
    assert {tuple(r)[:4] for r in correct_lake_countries(spark, table, countries).collect()} == {r[:4] for r in found}
    assert not any(r["replaced"] for r in correct_lake_countries(spark, table, countries).collect())


def test_a_failed_correction_changes_nothing(spark, registered, monkeypatch):
    rows = [row(FIRST, title="a", country_code="DE", country_name="Germany")] * 3
    table = registered(spark.createDataFrame(rows, LAKE_SCHEMA))
    write = catalog.write_lake
    monkeypatch.setattr(catalog, "write_lake", lambda rows, folder: write(rows.limit(2), folder))
    with pytest.raises(RuntimeError, match="stays as it was"):
        correct_lake_countries(spark, table, spark.createDataFrame(COUNTRIES, "code string, name string"))
    assert rows_of(spark.table(table)) == Counter(rows)


def test_a_registered_lake_follows_every_change_of_its_source(spark, tmp_path):
    """Days whose rows were corrected, taken out or lost altogether."""
    path = f"{tmp_path}/lake_postings.parquet"
    before = [row(day, title=title) for day in (FIRST, SECOND, THIRD) for title in "abc"]
    after = [row(FIRST, title=title) for title in "abx"] + [row(SECOND, title="a")]
    for rows in (before, after):
        spark.createDataFrame(rows, LAKE_SCHEMA).write.mode("overwrite").parquet(path)
        counts = {r["ingest_date"]: r["row_count"] for r in register_lake_table(spark, str(tmp_path), table="lake_that_changes").collect()}
        assert counts == Counter(r[-1] for r in rows)
        assert rows_of(spark.table(f"{DATABASE}.lake_that_changes")) == Counter(rows)
