"""Streaming scrape: raw posting records to clean postings with page criteria."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobflow.functions.records import partition_key, to_bytes
from jobflow.operators.pages import attach_criteria
from jobflow.operators.postings import decode_postings, usable_records
from jobflow.schemas import CLEAN_POSTING_FIELDS
from jobflow.streaming.common import file_sink
from jobflow.streaming.ingest import record_rejects


def scrape_rows(records: DataFrame, criteria_by_url: DataFrame) -> DataFrame:
    """Clean postings of the usable raw records (batch or stream).

    ``criteria_by_url`` is the static (url, page_criteria) table of each
    url's latest good page; a posting without one gets empty criteria.
    """
    raw = decode_postings(usable_records(records, "raw"), CLEAN_POSTING_FIELDS, keep=("seq", "arrival_ts"))
    enriched = attach_criteria(raw, criteria_by_url)
    return enriched.select("seq", "arrival_ts", *CLEAN_POSTING_FIELDS, "employment_type", "criteria")


def clean_payload(rows: DataFrame) -> DataFrame:
    """Clean postings as JSON objects: the posting fields, then one key per heading.

    A heading that equals a posting field is left out, so that the posting's
    own fields pass unchanged.
    """
    fields = F.array(*[F.struct(F.lit(f).alias("key"), F.col(f).alias("value")) for f in CLEAN_POSTING_FIELDS])
    headings = F.filter("criteria", lambda c: ~c["key"].isin(*CLEAN_POSTING_FIELDS))
    entries = F.map_from_entries(F.concat(fields, headings))
    return rows.select("seq", "arrival_ts", F.to_json(entries).alias("json"))


def clean_records(rows: DataFrame) -> DataFrame:
    """Clean postings as records of the clean stream."""
    payload = clean_payload(rows)
    return payload.select(
        "seq",
        F.lit("clean").alias("stream"),
        "arrival_ts",
        to_bytes(F.col("json")).alias("data"),
    ).withColumn("partition_key", partition_key(F.col("data")))


def start_scrape(
    records: DataFrame,
    criteria_by_url: DataFrame,
    checkpoint_root: str,
    clean_records_path: str,
    rejects_path: str,
    postings_path: str | None = None,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Publish clean records (and optionally the clean postings table) and rejects."""
    rows = scrape_rows(records, criteria_by_url)
    queries = [
        file_sink(clean_records(rows), clean_records_path, f"{checkpoint_root}/clean_records", available_now),
        file_sink(record_rejects(records, "raw"), rejects_path, f"{checkpoint_root}/rejects", available_now),
    ]
    if postings_path is not None:
        queries.append(file_sink(rows, postings_path, f"{checkpoint_root}/postings", available_now))
    return queries
