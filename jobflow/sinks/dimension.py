"""Replacing a dimension table as a whole, never appending to it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_dimension(spark: SparkSession, rows: DataFrame, database: str, table: str, root: str) -> str:
    """Write ``rows`` as a new version of the table and switch the table to it.

    The new version goes to its own folder under ``root``; only when it is
    complete does the catalog point the table at it, so readers see either
    the old or the new dimension, never a mix. Earlier versions stay in place.
    """
    version = f"{root.rstrip('/')}/{table}/version={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(version)
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(f"{database}.{table}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return version
