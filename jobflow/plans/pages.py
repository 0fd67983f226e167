"""Acquisition jobs: API pages to raw and clean postings, detail-page criteria
and the batch path from fetched pages to lake rows.

Jobs that store their result take the folder to write to (``out``, by default
a fresh one in the shared folder) and return the stored rows. Each batch has
its own folder there, so a retried batch replaces its earlier attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.dates import utc_day
from jobflow.functions.fields import all_fields
from jobflow.operators import pages as pg
from jobflow.operators.postings import decode_postings, enrich_country, to_lake_rows, usable_records
from jobflow.sinks.lake import PARTITION_COLUMN
from jobflow.sinks.outbox import write_batch
from jobflow.sources.tables import read_table
from jobflow.streaming.ingest import record_rejects


def raw_postings(spark: SparkSession, root: str) -> DataFrame:
    """Raw posting rows, one per job element of every usable API page."""
    return pg.explode_postings(read_table(spark, root, "api_pages"))


def ingest_api_pages(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Store the raw postings (``postings``) and the unusable pages with a reason (``rejects``)."""
    out = out or run_dir(spark, "ingest_api_pages")
    write_batch(quarantine_api_pages(spark, root), f"{out}/rejects", batch_id)
    return write_batch(raw_postings(spark, root), f"{out}/postings", batch_id)


def quarantine_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """API pages that give no postings, with page_id and the reason."""
    return pg.rejected_pages(read_table(spark, root, "api_pages"))


def extract_criteria(spark: SparkSession, root: str) -> DataFrame:
    """Criteria heading/value pairs of every detail page, in document order."""
    return pg.page_criteria(read_table(spark, root, "detail_pages")).select("url", "fetched_at", "criteria")


def criteria_headings(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct criteria heading: pages having it, items and distinct values."""
    # The outer form, then a null filter: a plain explode makes the optimizer
    # infer a size filter on the parsed criteria and push it below the
    # projection, which would parse every page twice.
    pairs = extract_criteria(spark, root).select(
        "url", "fetched_at", F.posexplode_outer("criteria").alias("pos", "item")
    ).where(F.col("item").isNotNull())
    return pairs.groupBy(F.col("item.key").alias("heading")).agg(
        F.count_distinct("url", "fetched_at").alias("pages"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("item.value").alias("distinct_values"),
    )


def criteria_by_url(spark: SparkSession, root: str) -> DataFrame:
    return pg.latest_page_criteria(pg.page_criteria(read_table(spark, root, "detail_pages")))


def scrape_postings(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Store clean postings: raw API postings with their page's criteria.

    Postings without a page are kept, with empty criteria.
    """
    clean = pg.clean_postings(raw_postings(spark, root), criteria_by_url(spark, root), ("page_id", "element_no"))
    return write_batch(clean, out or run_dir(spark, "scrape_postings"), batch_id)


def ingest_batch_end_to_end(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Fetched API and detail pages to lake rows with country names, in one plan.

    Stores the rows by ingestion day (``lake``) and the unusable pages with a
    reason (``rejects``). Lake rows keep the page and position they came from.
    """
    pages = read_table(spark, root, "api_pages")
    raw = pg.explode_postings(pages, ("page_id", "page_no", "fetched_at"))
    clean = pg.clean_postings(raw, criteria_by_url(spark, root), ("page_id", "element_no", "fetched_at"))
    dated = clean.withColumn("ingest_date", utc_day("fetched_at"))
    enriched = enrich_country(dated, read_table(spark, root, "country_codes"))
    out = out or run_dir(spark, "ingest_batch_end_to_end")
    write_batch(pg.rejected_pages(pages), f"{out}/rejects", batch_id)
    return write_batch(to_lake_rows(enriched, ("page_id", "element_no")), f"{out}/lake", batch_id, (PARTITION_COLUMN,))


def lake_with_all_fields(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Raw feed records to lake rows that keep every field, and a list of all values.

    Each lake row (``lake``, by ingestion day) has the posting as a variant
    (``record``), in which any field can be queried by name and type, and its
    innermost values with their exact text (``fields``). Unusable records go to
    ``rejects`` with a reason. Returns one row for each record and value.
    """
    out = out or run_dir(spark, "lake_with_all_fields")
    feed = read_table(spark, root, "feed_records")
    raw = usable_records(feed, "raw")
    urls = decode_postings(raw, ["detail_url"], keep=("seq", "arrival_ts", "data"))
    found = pg.attach_criteria(urls, criteria_by_url(spark, root)).select("seq", "arrival_ts", all_fields(F.col("data"), F.col("criteria"), ("source", "location")).alias("all"))
    rows = found.select("seq", utc_day("arrival_ts").alias(PARTITION_COLUMN), F.try_parse_json("all.record").alias("record"), "all.fields")
    write_batch(record_rejects(feed, "raw"), f"{out}/rejects", batch_id)
    stored = write_batch(rows, f"{out}/lake", batch_id, (PARTITION_COLUMN,))
    return stored.select("seq", F.inline("fields"))


def postings_as_seen(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed postings with their page's criteria as they stood on arrival."""
    feed = usable_records(read_table(spark, root, "feed_records"), "raw")
    postings = decode_postings(feed, ["detail_url"], keep=("seq", "arrival_ts"))
    seen = pg.criteria_as_seen(postings, posting_page_history(spark, root))
    return seen.select("seq", "detail_url", "version", "status", "employment_type", "criteria", "fetched_later")


def postings_without_page(spark: SparkSession, root: str) -> DataFrame:
    """Posting urls from the API and the raw feed that have no good detail page.

    status is the http_status of the url's latest fetch, null if never fetched.
    """
    api_urls = raw_postings(spark, root).select(F.lit("api").alias("origin"), "detail_url")
    feed = usable_records(read_table(spark, root, "feed_records"), "raw")
    feed_urls = decode_postings(feed, ["detail_url"], keep=()).select(F.lit("feed").alias("origin"), "detail_url")
    urls = api_urls.unionByName(feed_urls).where(F.col("detail_url").isNotNull()).distinct()
    fetches = read_table(spark, root, "detail_pages").groupBy("url").agg(
        F.max((F.col("http_status") == F.lit(pg.OK_STATUS)).cast("int")).alias("has_ok"),
        F.max_by("http_status", "fetched_at").alias("status"),
    )
    joined = urls.join(fetches, urls["detail_url"] == fetches["url"], "left")
    return joined.where(F.coalesce(F.col("has_ok"), F.lit(0)) == 0).select("origin", "detail_url", "status")


QUARANTINE_API_PAGES_SQL = """
SELECT page_id, reason FROM (
  SELECT page_id,
         CASE WHEN http_status <> 200 THEN 'http_' || CAST(http_status AS VARCHAR)
              WHEN body IS NULL OR length(body) = 0 THEN 'empty'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(body, '$.jobs'), 'NULL') <> 'ARRAY' THEN 'no_jobs_array'
         END AS reason
  FROM api_pages)
WHERE reason IS NOT NULL
"""


# Usable API pages and their job elements, as SQL.
_API_ELEMENTS_SQL = """
WITH pg AS (
  SELECT page_id, page_no,
         CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' THEN
             CASE WHEN json_type(body, '$.jobs') = 'ARRAY' THEN body END END END AS b
  FROM api_pages),
el AS (
  SELECT page_id, page_no, CAST(i AS INTEGER) AS element_no, json_extract(b, '$.jobs[' || i || ']') AS e
  FROM pg, range(CAST(json_array_length(b, '$.jobs') AS BIGINT)) r(i)
  WHERE b IS NOT NULL)
"""

INGEST_API_PAGES_SQL = _API_ELEMENTS_SQL + """
SELECT page_id, page_no, element_no, e->>'$.title' AS title, e->>'$.date_posted' AS date_posted,
       e->>'$.description' AS description, e->>'$.detail_url' AS detail_url, e->>'$.country' AS country,
       e->>'$.state' AS state, e->>'$.city' AS city, e->>'$.company_name' AS company_name,
       e->>'$.source' AS source, e->>'$.location' AS location
FROM el
"""

POSTINGS_WITHOUT_PAGE_SQL = _API_ELEMENTS_SQL + """,
feed AS (
  SELECT CASE WHEN json_valid(j) THEN CASE WHEN json_type(j) = 'OBJECT' THEN j END END AS o
  FROM (SELECT try(decode(data)) AS j FROM feed_records WHERE stream = 'raw')),
urls AS (
  SELECT DISTINCT 'api' AS origin, e->>'$.detail_url' AS detail_url FROM el
  UNION
  SELECT DISTINCT 'feed', o->>'$.detail_url' FROM feed WHERE o IS NOT NULL),
fetched AS (
  SELECT url, max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS has_ok,
         arg_max(http_status, fetched_at) AS status
  FROM detail_pages GROUP BY url)
SELECT u.origin, u.detail_url, f.status
FROM urls u LEFT JOIN fetched f ON f.url = u.detail_url
WHERE u.detail_url IS NOT NULL AND coalesce(f.has_ok, 0) = 0
"""


def posting_page_history(spark: SparkSession, root: str) -> DataFrame:
    """When each posting's page changed its criteria, and when it was taken down."""
    return pg.page_versions(read_table(spark, root, "detail_pages"))
