"""Storage jobs: the lake as a catalog table, and CSV result exports."""

from __future__ import annotations

import datetime as dt
import hashlib
import heapq
import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir, shared_dir
from jobflow.operators.joins import broadcast_if_small
from jobflow.plans.search import search_lake
from jobflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from jobflow.sinks.catalog import DATABASE, day_digests, day_folders, ensure_database, register_lake, replace_days, switch_days
from jobflow.sinks.export import export_csv, read_export
from jobflow.sinks.lake import write_lake
from jobflow.sources.tables import read_table

LAKE_TABLE = "lake_postings"

# Size of a compacted file, and how many of them one job writes.
COMPACT_FILE_BYTES = 128 << 20
FILES_PER_JOB = 200
# With this setting on, a union of single partitions is one partition, not one for each.
UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"


def partition_counts(spark: SparkSession, qualified_table: str) -> DataFrame:
    """Rows per ingest_date as SQL sees them through the catalog table."""
    return spark.table(qualified_table).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"))


def _on_days(days: list) -> Column:
    """Whether a row's ingest_date is one of ``days``, null included."""
    dated = F.coalesce(F.col("ingest_date").isin([day for day in days if day is not None]), F.lit(False))
    return dated | F.col("ingest_date").isNull() if None in days else dated


def register_lake_table(spark: SparkSession, root: str, database: str = DATABASE, table: str | None = None) -> DataFrame:
    """Write the lake partitioned by day, register it, and count rows per day.

    Each source folder gets its own lake table (named from a digest of the
    path unless ``table`` is given). The database and the table are created
    only when missing. A rerun replaces the days whose rows the source has
    changed since, adds new ones and takes out those it has lost; other days
    keep their files.
    """
    table = table or "lake_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    lake_dir = f"{shared_dir(spark)}/jobflow/lakes/{table}"
    ensure_database(spark, database, f"{shared_dir(spark)}/jobflow/warehouse/{database}.db")
    source = read_table(spark, root, "lake_postings").select(*LAKE_COLUMNS, "ingest_date")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        write_lake(source.limit(0), lake_dir)  # the folder has to exist
    name = register_lake(spark, database, table, lake_dir, LAKE_SCHEMA)
    there, here = day_digests(source), day_digests(spark.table(name))
    changed = [day for day in there if there[day] != here.get(day)]
    if changed:
        replace_days(spark, name, source.where(_on_days(changed)), run_dir(spark, f"lakes/{table}-days"))
    for day in here.keys() - there.keys():
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (ingest_date = DATE'{day}')")
    return partition_counts(spark, name)


REGISTER_LAKE_TABLE_SQL = """
SELECT ingest_date, count(*) AS row_count FROM lake_postings GROUP BY ingest_date
"""


def export_results_csv(spark: SparkSession, root: str, query_id: str | None = None) -> DataFrame:
    """Save the lake search result as CSV under its query id and read it back."""
    result = search_lake(spark, root)
    query_id = query_id or uuid.uuid4().hex
    path = export_csv(result, run_dir(spark, "export_results_csv"), query_id)
    return read_export(spark, path, result.schema)


def correct_lake_countries(spark: SparkSession, table: str, countries: DataFrame) -> DataFrame:
    """Give the rows of a lake table the country names that ``countries`` (code,
    name) has for their codes, while searches go on.

    Codes are compared exactly; rows with another code or none keep their name.
    Only days in which a name changes are replaced, each as a whole. Returns the
    table's rows per day, code and name afterwards, and whether the day was replaced.
    """
    names = countries.select(F.col("code").alias("country_code"), F.struct("name").alias("renamed"))
    lake = spark.table(table).join(broadcast_if_small(names), "country_code", "left")
    name = F.when(F.col("renamed").isNotNull(), F.col("renamed.name")).otherwise(F.col("country_name"))
    changed = [row[0] for row in lake.where(~name.eqNullSafe(F.col("country_name"))).select("ingest_date").distinct().collect()]
    if changed:
        corrected = lake.where(_on_days(changed)).withColumn("country_name", name).select(*LAKE_COLUMNS, "ingest_date")
        replace_days(spark, table, corrected, run_dir(spark, "corrected-days"))
    groups = spark.table(table).groupBy("ingest_date", "country_code", "country_name").agg(F.count(F.lit(1)).alias("row_count"))
    return groups.withColumn("replaced", _on_days(changed))


def _lake_lines(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The lines (``value``) of JSON-lines day folders, blank ones left out."""
    lines = spark.read.text(folders).select("value", _day_of_file())
    return lines.where(F.trim("value") != "")


def _day_of_file() -> Column:
    return F.regexp_extract("_metadata.file_path", "/ingest_date=([^/]+)/[^/]*$", 1).cast("date").alias("ingest_date")


def _line_digests(spark: SparkSession, folders: list[str]) -> dict:
    """Per day, how many lines there are and the sum of their hashes, in any order."""
    hashes = F.sum(F.xxhash64("value").cast("decimal(20,0)")).alias("hashes")
    days = _lake_lines(spark, folders).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"), hashes)
    return {day["ingest_date"]: (day["rows"], day["hashes"]) for day in days.collect()}


def _day_files(spark: SparkSession, folders: list[str]) -> dict:
    """Per day, the number of its files and their total size. No content is read."""
    files = spark.read.format("binaryFile").load(folders).select("length", _day_of_file()).groupBy("ingest_date")
    days = files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    return {day["ingest_date"]: (day["files"], day["bytes"]) for day in days.collect()}


def compact_lake(spark: SparkSession, table: str, file_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
    """Merge the small files of each day of a lake table stored as JSON lines.

    Days with more files than their size calls for are written anew, line by
    line as they were, and compared with the old files. Only then does the
    table turn to them, day by day. The old files are never touched: they stay
    in use if the run fails, and queries that have begun can finish with them.
    Whoever owns them removes them. Returns each day's row count and its number
    of files before and after.
    """
    folders = day_folders(spark, table)
    before = _day_files(spark, folders)
    wanted = {day: min(files, max(1, math.ceil(size / file_bytes))) for day, (files, size) in before.items()}
    scattered = {day: files for day, files in wanted.items() if files < before[day][0]}
    if scattered:
        old = [folder for folder in folders if dt.date.fromisoformat(folder.rpartition("=")[2]) in scattered]
        new = run_dir(spark, "compacted-days")
        _merge_lines(spark, old, scattered, new)
        written = [f"{new}/ingest_date={day}" for day in scattered]
        if _line_digests(spark, written) != _line_digests(spark, old):
            raise RuntimeError(f"the merged files in {new} differ from the old ones, which {table} goes on using")
        switch_days(spark, table, new, sorted(scattered))
    after = _day_files(spark, day_folders(spark, table))
    counts = spark.createDataFrame([(day, before[day][0], after[day][0]) for day in before], "ingest_date date, files_before long, files_after long")
    return partition_counts(spark, table).join(F.broadcast(counts), "ingest_date").select("ingest_date", "row_count", "files_before", "files_after")


def _merge_lines(spark: SparkSession, folders: list[str], wanted: dict, out: str) -> None:
    """Write the lines of each day to so many files below ``out``.

    Each new file takes whole old ones, which one task reads and writes, so no
    line is shuffled. A day's old files are dealt out by size, largest first.
    """
    merged: dict = {day: [(0, i, []) for i in range(files)] for day, files in wanted.items()}
    old = spark.read.format("binaryFile").load(folders).select("path", "length", _day_of_file())
    for path, length, day in sorted(old.collect(), key=lambda file: (-file["length"], file["path"])):
        size, i, paths = merged[day][0]
        heapq.heapreplace(merged[day], (size + length, i, [*paths, path]))
    groups = [paths for files in merged.values() for _, _, paths in files if paths]
    before = spark.conf.get(UNION_PARTITIONING)
    spark.conf.set(UNION_PARTITIONING, "false")
    try:
        for start in range(0, len(groups), FILES_PER_JOB):
            files = [_lake_lines(spark, paths).coalesce(1) for paths in groups[start : start + FILES_PER_JOB]]
            reduce(DataFrame.unionAll, files).write.mode("append").partitionBy("ingest_date").text(out)
    finally:
        spark.conf.set(UNION_PARTITIONING, before)
