"""Jobs over the posting record stream read as a table: rejects, country
enrichment audits and daily quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.functions.dates import utc_day
from jobflow.functions.payload import field_types, is_usable, payload_reason
from jobflow.operators.postings import decode_postings, enrich_country, usable_records
from jobflow.schemas import CLEAN_POSTING_FIELDS, EMPLOYMENT_TYPE_HEADING, RAW_POSTING_FIELDS
from jobflow.sources.tables import read_table


def quarantine_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed records of both streams whose payload is not a JSON object, with the reason."""
    feed = read_table(spark, root, "feed_records")
    return feed.select("seq", "stream", payload_reason(F.col("data")).alias("reason")).where(F.col("reason").isNotNull())


def enriched_clean_postings(spark: SparkSession, root: str) -> DataFrame:
    feed = usable_records(read_table(spark, root, "feed_records"), "clean")
    postings = decode_postings(feed, ["detail_url", "country"])
    return enrich_country(postings, read_table(spark, root, "country_codes"))


def enrich_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean feed postings left-joined to the country dimension, raw code kept."""
    return enriched_clean_postings(spark, root).select("seq", "detail_url", "country", "country_name", "country_code")


ENRICH_COUNTRY_SQL = """
WITH p AS (
  SELECT seq, o FROM (
    SELECT seq, stream, CASE WHEN json_valid(j) THEN CASE WHEN json_type(j) = 'OBJECT' THEN j END END AS o
    FROM (SELECT seq, stream, try(decode(data)) AS j FROM feed_records))
  WHERE stream = 'clean' AND o IS NOT NULL)
SELECT seq, o->>'$.detail_url' AS detail_url, o->>'$.country' AS country,
       c.name AS country_name, c.code AS country_code
FROM p LEFT JOIN country_codes c ON c.code = o->>'$.country'
"""


def country_join_misses(spark: SparkSession, root: str) -> DataFrame:
    """Per raw country value, how many clean postings found no dimension row."""
    misses = enriched_clean_postings(spark, root).where(F.col("country_code").isNull())
    return misses.groupBy("country").agg(F.count(F.lit(1)).alias("postings"))


COUNTRY_JOIN_MISSES_SQL = f"""
SELECT country, count(*) AS postings FROM ({ENRICH_COUNTRY_SQL}) e
WHERE country_code IS NULL GROUP BY country
"""


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts per stream of records received, unusable and re-sent.

    A record is re-sent when an earlier seq of the same stream carried the
    same bytes. Each distinct payload has one original (its smallest seq), so
    re-sent = received - originals per day; that needs one aggregation over
    (stream, data) and no self-join or window over a hot payload.
    """
    feed = read_table(spark, root, "feed_records").select(
        "seq", "stream", "data", utc_day("arrival_ts").alias("arrival_date")
    )
    received = feed.groupBy("arrival_date", "stream").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(payload_reason(F.col("data"))).alias("rejected"),
    )
    # Payloads are grouped by their SHA-256 digest and length, so the shuffle
    # carries 40 bytes per record instead of the payload itself.
    digest = F.struct(F.sha2(F.col("data"), 256), F.octet_length("data")).alias("digest")
    originals = (
        feed.groupBy("stream", digest)
        .agg(F.min_by("arrival_date", "seq").alias("arrival_date"))
        .groupBy("arrival_date", "stream")
        .agg(F.count(F.lit(1)).alias("originals"))
    )
    return (
        received.join(originals, ["arrival_date", "stream"], "left")
        .select(
            "arrival_date",
            "stream",
            "records",
            "rejected",
            (F.col("records") - F.coalesce(F.col("originals"), F.lit(0))).alias("resent"),
        )
    )


QUARANTINE_FEED_RECORDS_SQL = """
SELECT seq, stream,
       CASE WHEN octet_length(data) = 0 THEN 'empty'
            WHEN j IS NULL OR NOT json_valid(j) THEN 'malformed'
            ELSE 'not_object' END AS reason
FROM (SELECT seq, stream, data, try(decode(data)) AS j FROM feed_records)
WHERE NOT coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END, false)
"""

INGEST_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT seq, stream, data, CAST(arrival_ts AS DATE) AS arrival_date, try(decode(data)) AS j FROM feed_records),
r AS (
  SELECT *, row_number() OVER (PARTITION BY stream, data ORDER BY seq) AS n FROM f)
SELECT arrival_date, stream, count(*) AS records,
       count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END, false)) AS rejected,
       count(*) FILTER (WHERE n > 1) AS resent
FROM r GROUP BY arrival_date, stream
"""


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The keys and value types that feed records carry, per stream.

    ``expected`` tells whether ingestion knows the key, so renamed and new
    keys stand out before their values are lost.
    """
    usable = read_table(spark, root, "feed_records").where(is_usable(F.col("data")))
    # The outer form, then a null filter: a plain explode makes the optimizer
    # filter on the parsed keys first, which would parse every record twice.
    fields = usable.select("stream", "arrival_ts", F.explode_outer(field_types(F.col("data"))).alias("key")).where(F.col("key").isNotNull())
    known = F.when(F.col("stream") == "raw", F.col("field").isin(RAW_POSTING_FIELDS)).when(
        F.col("stream") == "clean", F.col("field").isin([*CLEAN_POSTING_FIELDS, EMPLOYMENT_TYPE_HEADING])
    )
    return (
        fields.groupBy("stream", "key.field", "key.json_type")
        .agg(F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen"))
        .withColumn("expected", F.coalesce(known, F.col("field").isin(CLEAN_POSTING_FIELDS)))
    )


FEED_SCHEMA_DRIFT_SQL = """
WITH o AS (
  SELECT stream, arrival_ts, j FROM (SELECT stream, arrival_ts, try(decode(data)) AS j FROM feed_records)
  WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END),
f AS (SELECT DISTINCT o.rowid_, stream, arrival_ts, e.key AS field,
             CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                         WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
      FROM (SELECT row_number() OVER () AS rowid_, * FROM o) AS o, json_each(o.j) AS e)
SELECT stream, field, json_type, count(*) AS records, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
       field IN ('title', 'date_posted', 'description', 'detail_url', 'country', 'state', 'city', 'company_name')
       OR (stream = 'raw' AND field IN ('source', 'location'))
       OR (stream = 'clean' AND field = 'Employment type') AS expected
FROM f GROUP BY ALL
"""
