"""Jobs over the search request stream read as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.records import encode_json, partition_key, to_bytes
from jobflow.operators import requests as req
from jobflow.operators.search import CITY_PATTERN, KEYWORD_PATTERN, with_patterns
from jobflow.operators.subscriptions import due_subscriptions
from jobflow.schemas import REQUEST_FIELDS
from jobflow.sinks.outbox import write_batch, write_records
from jobflow.sources.tables import read_table

# The run date used by the daily replay jobs when none is given.
DEFAULT_RUN_DATE = "2026-03-02"

# The decoded request stream as SQL: records whose payload is a JSON object.
DECODED_REQUESTS_SQL = """
SELECT seq, arrival_ts, o->>'$.name' AS name, o->>'$.user_id' AS user_id, o->>'$.location' AS location,
       o->>'$.employment_type' AS employment_type, o->>'$.description' AS description,
       TRY_CAST(o->>'$.chat_id' AS BIGINT) AS chat_id
FROM (SELECT seq, arrival_ts,
             CASE WHEN json_valid(j) THEN CASE WHEN json_type(j) = 'OBJECT' THEN j END END AS o
      FROM (SELECT seq, arrival_ts, try(decode(data)) AS j FROM request_records))
WHERE o IS NOT NULL
"""


def decoded_requests(spark: SparkSession, root: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    return req.decode_requests(read_table(spark, root, "request_records"), keep)


def decode_requests(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Request records decoded into typed columns.

    Unusable records are stored with their seq and a reason in ``<out>/rejects``.
    """
    write_batch(quarantine_request_records(spark, root), f"{out or run_dir(spark, 'decode_requests')}/rejects", batch_id)
    return decoded_requests(spark, root)


DECODE_REQUESTS_SQL = f"""
SELECT seq, name, user_id, location, employment_type, description, chat_id FROM ({DECODED_REQUESTS_SQL})
"""


def quarantine_request_records(spark: SparkSession, root: str) -> DataFrame:
    """Request records whose payload cannot become a request, with the reason."""
    return req.rejected_records(read_table(spark, root, "request_records"))


QUARANTINE_REQUEST_RECORDS_SQL = """
SELECT seq,
       CASE WHEN octet_length(data) = 0 THEN 'empty'
            WHEN j IS NULL OR NOT json_valid(j) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM (SELECT seq, data, try(decode(data)) AS j FROM request_records)
WHERE NOT coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END, false)
"""


def dedupe_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct decoded request with its first seq and arrival and copy count."""
    out = req.dedupe_requests(decoded_requests(spark, root, ("seq", "arrival_ts")))
    return out.select("first_seq", "first_arrival", "copies", *REQUEST_FIELDS)


DEDUPE_REQUESTS_SQL = f"""
SELECT min(seq) AS first_seq, min(arrival_ts) AS first_arrival, count(*) AS copies,
       name, user_id, location, employment_type, description, chat_id
FROM ({DECODED_REQUESTS_SQL})
GROUP BY name, user_id, location, employment_type, description, chat_id
"""


def search_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The case-insensitive city and keyword LIKE patterns of every decoded request."""
    return with_patterns(decoded_requests(spark, root)).select("seq", CITY_PATTERN, KEYWORD_PATTERN)


SEARCH_PATTERNS_SQL = f"""
SELECT seq, '%' || lower(replace(location, '\\', '\\\\')) || '%' AS city_pattern,
       '%' || lower(replace(description, '\\', '\\\\')) || '%' AS keyword_pattern
FROM ({DECODED_REQUESTS_SQL})
"""


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded requests encoded back into compact JSON with explicit nulls."""
    return decoded_requests(spark, root).select("seq", encode_json(*REQUEST_FIELDS).alias("json"))


def publish_records(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Write encoded requests to the record stream in ``out``: UTF-8 payload and a key in 999..9999."""
    data = to_bytes(encode_json(*REQUEST_FIELDS))
    records = decoded_requests(spark, root).select("seq", data.alias("data")).withColumn(
        "partition_key", partition_key(F.col("data"))
    )
    return write_records(records, out or run_dir(spark, "publish_records"), batch_id)


def merge_requests(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Live requests from the stream plus the saved searches due on ``run_date``."""
    live = decoded_requests(spark, root, ()).select(*REQUEST_FIELDS)
    replayed = due_subscriptions(read_table(spark, root, "saved_searches"), run_date, distinct=False).drop("subscribed_on")
    return req.merge_requests(live, replayed).select(*REQUEST_FIELDS, "origin")


MERGE_REQUESTS_SQL = f"""
SELECT name, user_id, location, employment_type, description, chat_id, 'live' AS origin
FROM ({DECODED_REQUESTS_SQL})
UNION ALL
SELECT name, user_id, location, employment_type, description, chat_id, 'replay' AS origin
FROM saved_searches WHERE subscribed_on = DATE '2026-03-02'
"""
