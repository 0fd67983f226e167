"""The country CSV file as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINES = T.StructType([T.StructField("line", T.StringType()), T.StructField("line_no", T.LongType())])


def read_country_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a country CSV file, numbered from 1 in file order.

    ``zipWithIndex`` numbers the lines in file order with one pass to count
    each partition, so numbering stays parallel for files of any size.
    Parse the result with ``operators.country.parse_country_lines``.
    """
    text = spark.read.text(path)
    numbered = text.rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[1] + 1))
    return spark.createDataFrame(numbered, _LINES).select("line_no", "line")
