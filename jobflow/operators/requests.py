"""Search requests: decoding stream records, rejects, de-duplication, union."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.functions.payload import decode_object, is_usable, payload_reason
from jobflow.schemas import REQUEST_FIELDS, REQUEST_SCHEMA


def decode_requests(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Decode request records whose payload is a JSON object.

    Fields are read by exact key; a number in a text field becomes its text.
    Columns named in ``keep`` (such as ``seq`` or ``arrival_ts``) are carried.
    Repeated copies stay separate rows.
    """
    return (
        records.where(is_usable(F.col("data")))
        .select(*keep, decode_object(F.col("data"), REQUEST_SCHEMA).alias("r"))
        .select(*keep, *[F.col("r." + f).alias(f) for f in REQUEST_FIELDS])
    )


def rejected_records(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Records whose payload cannot be decoded, with the reason."""
    return records.select(*keep, payload_reason(F.col("data")).alias("reason")).where(F.col("reason").isNotNull())


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request over the six request fields (null equals null)."""
    return requests.select(*REQUEST_FIELDS).distinct()


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Collapse copies of a request into one row with its first seq and arrival.

    ``requests`` carries ``seq`` and ``arrival_ts``. Grouping on the six
    fields compares nulls as equal; partial aggregation keeps a popular
    request from piling up in one task.
    """
    return requests.groupBy(*REQUEST_FIELDS).agg(
        F.min("seq").alias("first_seq"),
        F.min("arrival_ts").alias("first_arrival"),
        F.count(F.lit(1)).alias("copies"),
    )


def merge_requests(live: DataFrame, replayed: DataFrame) -> DataFrame:
    """Union live and replayed requests by column name, keeping every row.

    A column missing on one side is null there; ``origin`` tells them apart.
    """
    return live.withColumn("origin", F.lit("live")).unionByName(
        replayed.withColumn("origin", F.lit("replay")), allowMissingColumns=True
    )
