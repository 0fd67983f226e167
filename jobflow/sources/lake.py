"""Reading the posting lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobflow.schemas import LAKE_COLUMNS, LAKE_SCHEMA


def read_lake_json(spark: SparkSession, path: str, schema: T.StructType | None = LAKE_SCHEMA) -> DataFrame:
    """Read a lake of JSON-lines day folders (``ingest_date=YYYY-MM-DD``) as one table.

    With the lake schema (the default) every folder reads into the same
    columns: keys missing from older folders and omitted nulls read as null,
    and ``ingest_date`` comes from the folder name; no pass over the data is
    spent on inference. With ``schema=None`` the columns are inferred and
    merged across all folders, for lakes whose layout is not known.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if schema is not None:
        return df.select(*[f.name for f in schema.fields])
    known = [c for c in LAKE_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in known and c != "ingest_date"]
    return df.select(*known, *rest, F.col("ingest_date").cast("date"))


def read_lake(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned lake folder written by ``sinks.lake.write_lake``."""
    if fmt == "json":
        return read_lake_json(spark, path)
    return spark.read.format(fmt).load(path)
