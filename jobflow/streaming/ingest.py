"""Streaming ingest: clean posting records to lake rows with country names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobflow.functions.dates import utc_day
from jobflow.functions.payload import payload_reason
from jobflow.operators.postings import decode_clean_postings, enrich_country, usable_records
from jobflow.schemas import LAKE_COLUMNS
from jobflow.streaming.common import file_sink


def ingest_rows(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Lake rows of the usable clean records (batch or stream).

    The country dimension is a static side of a left join; ingest_date is
    the UTC day the record arrived; re-sent records are kept.
    """
    postings = decode_clean_postings(usable_records(records, "clean"), keep=("seq", "arrival_ts"))
    enriched = enrich_country(postings, codes)
    return enriched.select("seq", *LAKE_COLUMNS, utc_day("arrival_ts").alias("ingest_date"))


def record_rejects(records: DataFrame, stream: str | None = None) -> DataFrame:
    """Records of one stream whose payload is unusable, with the reason."""
    if stream is not None:
        records = records.where(F.col("stream") == F.lit(stream))
    return records.select("seq", "stream", payload_reason(F.col("data")).alias("reason")).where(F.col("reason").isNotNull())


def start_ingest(
    records: DataFrame,
    codes: DataFrame,
    lake_path: str,
    rejects_path: str,
    checkpoint_root: str,
    available_now: bool = False,
    lake_format: str = "parquet",
) -> list[StreamingQuery]:
    """Append lake rows partitioned by ingest_date, and rejects, from a record stream."""
    lake = file_sink(
        ingest_rows(records, codes),
        lake_path,
        f"{checkpoint_root}/lake",
        available_now,
        fmt=lake_format,
        partition_by=("ingest_date",),
    )
    rejects = file_sink(record_rejects(records, "clean"), rejects_path, f"{checkpoint_root}/rejects", available_now)
    return [lake, rejects]
