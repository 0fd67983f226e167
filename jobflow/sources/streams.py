"""Record streams from any Structured Streaming source, in one envelope.

Jobs consume streams with the columns ``data`` (payload bytes),
``partition_key`` and, when the source has them, ``seq`` and
``arrival_ts``. ``read_record_stream`` maps the usual source layouts to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of common sources mapped to the envelope.
_ALIASES = {
    "value": "data",
    "key": "partition_key",
    "timestamp": "arrival_ts",
    "offset": "seq",
    "approximateArrivalTimestamp": "arrival_ts",
    "partitionKey": "partition_key",
    "sequenceNumber": "seq",
}


def to_envelope(records: DataFrame) -> DataFrame:
    """Rename source columns to data / partition_key / seq / arrival_ts and type them."""
    renamed = records
    for source, target in _ALIASES.items():
        if source in renamed.columns and target not in renamed.columns:
            renamed = renamed.withColumnRenamed(source, target)
    cols = [F.col("data").cast("binary").alias("data")]
    if "partition_key" in renamed.columns:
        cols.append(F.col("partition_key").cast("string").alias("partition_key"))
    if "seq" in renamed.columns:
        cols.append(F.col("seq").cast("bigint").alias("seq"))
    if "arrival_ts" in renamed.columns:
        cols.append(F.col("arrival_ts").cast("timestamp").alias("arrival_ts"))
    extra = [c for c in renamed.columns if c not in {"data", "partition_key", "seq", "arrival_ts"}]
    return renamed.select(*cols, *extra)


def read_record_stream(spark: SparkSession, fmt: str, options: dict[str, str], path: str | None = None) -> DataFrame:
    """Read a record stream with ``spark.readStream.format(fmt)`` and normalise it.

    Reading starts where the source's options say (for a replayable log,
    from the oldest record); progress is kept in the consuming query's
    checkpoint, so nothing is skipped or read twice across restarts.
    """
    reader = spark.readStream.format(fmt).options(**options)
    return to_envelope(reader.load(path) if path else reader.load())
