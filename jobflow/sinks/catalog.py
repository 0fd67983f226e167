"""Registering the lake in the catalog and keeping its partitions current."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobflow.schemas import LAKE_COLUMNS
from jobflow.sinks.lake import write_lake

# The database of the tables that jobs register.
DATABASE = "jobflow"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is missing; an existing one is left alone."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_lake(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    partition_column: str = "ingest_date",
) -> str:
    """Create a partitioned table over the lake folder if it is missing.

    An existing table is left as it is. Partitions present in the folder are
    then made visible, so rerunning changes nothing.
    """
    name = f"`{database}`.`{table}`"
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(
            f"CREATE TABLE {name} ({_ddl(schema)}) USING {fmt} "
            f"PARTITIONED BY (`{partition_column}`) LOCATION '{path}'"
        )
    refresh_lake(spark, database, table)
    return f"{database}.{table}"


def refresh_lake(spark: SparkSession, database: str, table: str) -> None:
    """Discover day folders added since the last look and drop cached file lists."""
    qualified = f"{database}.{table}"
    spark.catalog.recoverPartitions(qualified)
    spark.catalog.refreshTable(qualified)


def day_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that hold the days of a lake table just now."""
    spark.catalog.refreshTable(table)
    return sorted({os.path.dirname(unquote(file)) for file in spark.table(table).inputFiles()})


def switch_days(spark: SparkSession, table: str, folder: str, days: list[dt.date]) -> None:
    """Let the table read these days from ``<folder>/ingest_date=<day>``.

    Only the catalog changes, one day at a time, so a reader sees a day either
    old or new. Queries that have begun go on with the files they know; no file
    is removed.
    """
    known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in days:
        partition, location = f"PARTITION (ingest_date = DATE'{day}')", f"LOCATION '{folder}/ingest_date={day}'"
        if f"ingest_date={day}" in known:
            spark.sql(f"ALTER TABLE {table} {partition} SET {location}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {partition} {location}")
    spark.catalog.refreshTable(table)


def day_digests(lake: DataFrame) -> dict[dt.date, tuple]:
    """Per day, its number of rows and the sum of their hashes, whatever their order."""
    nulls = F.concat(*[F.col(c).isNull().cast("string") for c in LAKE_COLUMNS])
    hashes = F.sum(F.xxhash64(nulls, *LAKE_COLUMNS).cast("decimal(20,0)")).alias("hashes")
    days = lake.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"), hashes)
    return {day["ingest_date"]: (day["rows"], day["hashes"]) for day in days.collect()}


def replace_days(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> None:
    """Make ``rows`` the whole content of the days they belong to.

    They are written to ``folder``, a new one, and compared with what was meant
    to be written before the table turns to them. A run that fails before that
    leaves the table as it was.
    """
    expected = day_digests(rows)
    write_lake(rows, folder)
    if day_digests(spark.read.schema(rows.schema).parquet(folder)) != expected:
        raise RuntimeError(f"the rows in {folder} differ from those meant for {table}, which stays as it was")
    switch_days(spark, table, folder, sorted(expected))
