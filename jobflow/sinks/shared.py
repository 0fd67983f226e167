"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobflow.config import run_dir


def write_shared(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the stored table.

    Later steps read the files, so the rows are computed once, a lost
    executor costs no more than the tasks it was running, and the planner
    knows the table's real size when it chooses how to join it.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
