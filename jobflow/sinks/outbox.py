"""Idempotent batch outputs: outbox, stream records and rejects.

Each batch writes to its own folder named by the batch id with overwrite,
so a retried batch replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks one recipient's messages may be spread over when sending.
RECIPIENT_SPREAD = 16


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write one batch's rows to ``<path>/batch_id=<id>``, replacing a retry.

    Returns the stored rows, so later steps don't compute them again. Messages to
    many recipients repeat the same postings, which Zstandard stores far smaller
    than Parquet's default compression.
    """
    folder = f"{path.rstrip('/')}/batch_id={batch_id}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(folder, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_outbox(answers: DataFrame, path: str, batch_id: int) -> DataFrame:
    """(recipient, message) rows ready for the chat sender."""
    return write_batch(answers.select("recipient", "message"), path, batch_id)


def write_records(records: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Stream records (data, partition_key, ...) for a file-based record stream."""
    return write_batch(records, path, batch_id)


def send_outbox(outbox: DataFrame, sender, partitions: int | None = None) -> None:
    """Hand every (recipient, message) of the outbox to ``sender(recipient, message)``.

    Messages of one recipient are spread over at most ``RECIPIENT_SPREAD``
    tasks (by a hash of the message), so a recipient with a large share of
    all answers does not hold up one task, while each task still sees runs
    of the same recipient. Order is not kept. ``partitions`` bounds how many
    tasks send at once. Delivery is at least once: a retried task sends its
    messages again, so the sender should drop messages it has already
    delivered.
    """
    spread = F.pmod(F.xxhash64("message"), F.lit(RECIPIENT_SPREAD))
    rows = outbox.repartition(partitions or outbox.rdd.getNumPartitions(), "recipient", spread)

    def send_partition(part):
        for row in part:
            sender(row["recipient"], row["message"])

    rows.foreachPartition(send_partition)
