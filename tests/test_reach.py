"""Distinct postings of any period against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.operators.reach import daily_reach, reach
from jobflow.plans.analytics import active_postings
from jobflow.sources.tables import read_table


def exact(rows, periods=(7, 30, 90)):
    days = [day for day, *_ in rows]
    found = {}
    for offset in range((max(days) - min(days)).days + 1):
        end = min(days) + dt.timedelta(offset)
        for length in periods:
            for day, code, url in rows:
                if url is not None and 0 <= (end - day).days < length:
                    found.setdefault(("all", end, length, None), set()).add(url)
                    found.setdefault(("country", end, length, code), set()).add(url)
    return {key: len(urls) for key, urls in found.items()}


def compare(df, expected):
    found = {tuple(r)[:4]: r["postings_est"] for r in df.collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[key] - n) <= 0.05 * n for key, n in expected.items())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_periods_are_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    rows = read_table(spark, root, "lake_postings").select("ingest_date", "country_code", "detail_url").distinct().collect()
    compare(active_postings(spark, root), exact([tuple(r) for r in rows]))


def test_gaps_and_any_period(spark):
    """Made-up days with gaps longer than the shortest period, and a last day without urls."""
    start = dt.date(2026, 1, 1)
    rows = [(start + dt.timedelta(day), code, f"u{day * i % 40}") for day in (0, 1, 9, 10, 30) for code in ("A", None) for i in range(9)]
    rows.append((start + dt.timedelta(33), "A", None))
    lake = spark.createDataFrame(rows, "ingest_date date, country_code string, detail_url string")
    compare(reach(daily_reach(lake), rows[-1][0], (1, 2, 5, 16)), exact(rows, (1, 2, 5, 16)))


def test_new_days_leave_earlier_summaries_untouched(spark, sf001, tmp_path):
    out, path = run_dir(spark, "test-reach"), f"{tmp_path}/lake_postings.parquet"
    lake = read_table(spark, sf001, "lake_postings")
    lake.where("ingest_date < '2026-06-01'").write.parquet(path)
    active_postings(spark, str(tmp_path), out).collect()
    before = set(spark.read.parquet(f"{out}/daily").inputFiles())
    lake.where("ingest_date >= '2026-06-01'").write.mode("append").parquet(path)
    found = active_postings(spark, str(tmp_path), out)
    assert before < set(spark.read.parquet(f"{out}/daily").inputFiles())
    rows = lake.select("ingest_date", "country_code", "detail_url").distinct().where(F.col("ingest_date").isNotNull()).collect()
    compare(found, exact([tuple(r) for r in rows]))
