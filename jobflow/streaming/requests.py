"""Streaming jobs over the request stream: de-duplication and subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobflow.functions.dates import utc_day
from jobflow.operators.requests import decode_requests
from jobflow.operators.subscriptions import DECLINED_USER_ID
from jobflow.schemas import REQUEST_FIELDS, REQUEST_TEXT_FIELDS
from jobflow.sinks.outbox import write_batch
from jobflow.streaming.common import file_sink, with_trigger

# How long after a request's arrival a repeated copy is still recognised.
DEFAULT_DEDUPE_DELAY = "1 hour"


def dedupe_stream(records: DataFrame, delay: str = DEFAULT_DEDUPE_DELAY) -> DataFrame:
    """Decoded requests with repeated copies dropped while within the watermark.

    State for a request is kept until the watermark on arrival_ts passes its
    arrival plus ``delay``; a copy arriving later than that is let through.
    """
    requests = decode_requests(records, keep=("seq", "arrival_ts"))
    return requests.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(REQUEST_FIELDS)


def start_dedupe(records: DataFrame, path: str, checkpoint: str, available_now: bool = False, delay: str = DEFAULT_DEDUPE_DELAY) -> StreamingQuery:
    return file_sink(dedupe_stream(records, delay), path, checkpoint, available_now)


# New subscriptions that one task writes.
SUBSCRIPTIONS_PER_TASK = 100_000


def subscriptions_stream(records: DataFrame) -> DataFrame:
    """New subscription rows from a request record stream, in update mode.

    Requests are grouped by their six fields (null equal to null); the state
    store keeps each one's earliest day and the time of the batch that brought
    it. Only rows whose day came with the current batch are given. So a copy
    that arrives in a later batch but is dated earlier gives one more row, and
    ``saved_subscriptions`` keeps each request's earliest day. Declined users
    (user_id '0') are dropped before the state.
    """
    requests = decode_requests(records, keep=("arrival_ts",))
    keep = requests.where(F.col("user_id").isNull() | (F.col("user_id") != F.lit(DECLINED_USER_ID)))
    dated = keep.withColumns({"day": utc_day("arrival_ts"), "batch": F.current_timestamp()})
    first = F.min(F.struct(F.col("day").isNull().alias("undated"), "day", "batch"))
    known = dated.groupBy(*REQUEST_FIELDS).agg(first.alias("first"))
    new = known.where(F.col("first.batch") == F.current_timestamp())
    return new.select(*REQUEST_TEXT_FIELDS, "chat_id", F.col("first.day").alias("subscribed_on"))


def saved_subscriptions(stored: DataFrame) -> DataFrame:
    """One row for each request in the stored table, with its earliest day."""
    day = F.min(F.col("subscribed_on").cast("date")).alias("subscribed_on")
    return stored.groupBy(*REQUEST_TEXT_FIELDS, "chat_id").agg(day)


def start_save_subscriptions(
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each new distinct request to the subscription table, partitioned by subscribed_on.

    No upsert: different requests of one user are different rows. The state
    store knows which requests are saved, and a retried batch replaces its own
    rows, so a restart adds no duplicates. Rows are sorted by day first, as every
    task writes a file for each day it has.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        tasks = new.count() // SUBSCRIPTIONS_PER_TASK + 1
        by_day = new.repartitionByRange(tasks, "subscribed_on", F.xxhash64(*REQUEST_FIELDS))
        write_batch(by_day, table_path, batch_id, partition_by=("subscribed_on",))
        new.unpersist()

    writer = subscriptions_stream(records).writeStream.foreachBatch(per_batch).outputMode("update")
    return with_trigger(writer.option("checkpointLocation", checkpoint), available_now).start()
