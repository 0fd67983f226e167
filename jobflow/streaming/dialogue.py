"""Streaming request assembly whose work is spread over tasks however busy a chat is.

A micro-batch is folded like a whole table: the parallel scan of
``operators.dialogue`` combines its events block by block. What a chat did
before is added as events too. An unfinished dialogue rests on at most three
events, and these are all that is kept of a chat, with the last ``seq`` applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobflow.operators.dialogue import completed_requests, step_events
from jobflow.operators.joins import broadcast_if_small
from jobflow.operators.scan import DEFAULT_BLOCK
from jobflow.sinks.outbox import write_batch
from jobflow.sinks.shared import write_shared
from jobflow.streaming.common import DEFAULT_INTERVAL, with_trigger
from jobflow.streaming.state_log import read_state, write_state

# What is kept of a chat.
CHATS = T.StructType(
    [
        T.StructField("chat_id", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("pending", T.ArrayType(T.StructType([T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())]))),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


def fold_batch(events: DataFrame, chats: DataFrame | None, block: int = DEFAULT_BLOCK) -> tuple[DataFrame, DataFrame]:
    """The requests that a batch of events completes, and what to keep of its chats.

    Events whose seq is not above the last one applied for their chat are
    ignored, so repeats and replays complete nothing twice.
    """
    events = write_shared(events.select("chat_id", "seq", "kind", "text"), "chat-events")
    new = moving = events
    if chats is not None:
        known = write_shared(chats.join(broadcast_if_small(events.select("chat_id").distinct()), "chat_id", "left_semi"), "chats-of-batch")
        applied = events.join(broadcast_if_small(known.select("chat_id", "last_seq")), "chat_id", "left")
        new = applied.where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))).drop("last_seq")
        moving = new.union(known.select("chat_id", F.inline("pending")))
    stepped = write_shared(step_events(moving, block), "dialogue-steps")

    advancing = stepped.where("next_step <> step").groupBy("chat_id", "dialogue")
    dialogues = advancing.agg(F.max("completes").alias("complete"), F.collect_list(F.struct("seq", "kind", "text")).alias("pending"))
    unfinished = dialogues.where(~F.col("complete")).select("chat_id", "pending")
    last = new.groupBy("chat_id").agg(F.max("seq").alias("last_seq"))
    kept = last.join(unfinished, "chat_id", "left").withColumn("saved_at", F.current_timestamp())
    return completed_requests(stepped), kept.select("chat_id", "last_seq", F.coalesce("pending", F.array()).alias("pending"), "saved_at")


def _idle_since(idle_timeout: int | str) -> Column:
    """The moment before which a chat has been idle for too long."""
    if isinstance(idle_timeout, int):
        return F.current_timestamp() - F.make_dt_interval(secs=F.lit(idle_timeout / 1000))
    return F.current_timestamp() - F.expr(f"INTERVAL {idle_timeout}")


def start_assemble(
    events: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    idle_timeout: int | str | None = None,
    interval: str = DEFAULT_INTERVAL,
    block: int = DEFAULT_BLOCK,
) -> StreamingQuery:
    """Write completed requests below ``path``, in one folder for each micro-batch.

    A retried batch replaces its own folders, and what is kept of the chats lies
    with the checkpoint, so a restart loses and repeats nothing. Unfinished
    dialogues wait for their next event, unless ``idle_timeout`` (milliseconds
    or a duration such as ``"30 minutes"``) is given: then a chat whose last
    event was handled longer ago starts over. Without it the stream gives the
    same requests as the batch fold. Idle time passes between batches, so an
    ``availableNow`` query, which runs them all at once, can't have a timeout.
    """
    if available_now and idle_timeout is not None:
        raise ValueError("idle_timeout needs a processing-time trigger, not availableNow")
    folder = f"{checkpoint.rstrip('/')}/chats"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        chats = read_state(batch.sparkSession, folder, CHATS, "chat_id", batch_id)
        current = chats
        if chats is not None and idle_timeout is not None:
            idle = F.col("saved_at") < _idle_since(idle_timeout)
            current = chats.withColumn("pending", F.when(~idle, F.col("pending")).otherwise(F.array()))
        requests, changed = fold_batch(batch, current, block)
        write_batch(requests, path, batch_id)
        write_state(changed, chats, folder, "chat_id", batch_id)

    writer = events.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()
