"""Saving a result as CSV under its query id and reading it back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV cannot tell a null from an empty string, so the export carries one
# more column whose bit i is set when column i is null.
NULL_MASK = "_null_mask"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def result_path(folder: str, query_id: str) -> str:
    return f"{folder.rstrip('/')}/{query_id}"


def export_csv(result: DataFrame, folder: str, query_id: str) -> str:
    """Write ``result`` as CSV with a header under ``<folder>/<query_id>``."""
    bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(result.columns)]
    mask = reduce(lambda a, b: a + b, bits, F.lit(0)).cast("long").alias(NULL_MASK)
    path = result_path(folder, query_id)
    result.select(*result.columns, mask).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported result back with its known schema, nulls restored."""
    file_schema = T.StructType(list(schema.fields) + [T.StructField(NULL_MASK, T.LongType())])
    raw = spark.read.schema(file_schema).options(**_CSV_OPTIONS).csv(path)
    cols = []
    for i, field in enumerate(schema.fields):
        is_null = F.col(NULL_MASK).bitwiseAND(F.lit(1 << i)) != 0
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            value = F.coalesce(value, F.lit(""))
        cols.append(F.when(is_null, F.lit(None).cast(field.dataType)).otherwise(value).alias(field.name))
    return raw.select(*cols)
