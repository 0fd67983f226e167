"""Acquisition from the web: API pages and posting detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.html import extract_criteria
from jobflow.operators import pages as pg
from jobflow.operators.postings import decode_postings, usable_records
from jobflow.sinks.shared import write_shared
from jobflow.sources.http import Fetcher, fetch_urls
from jobflow.sources.tables import read_table

# Pages fetched per postings API and run.
PAGES_PER_RUN = 6
# Where a site's postings API serves page n, unless a site has its own entry.
DEFAULT_ENDPOINT = "https://{site}/api/jobs?page={page}"


def page_requests(sites: DataFrame, endpoints: dict[str, str] | None = None, pages: int = PAGES_PER_RUN) -> DataFrame:
    """(site, page_no, url) for pages 0..pages-1 of every site."""
    endpoints = endpoints or {}
    template = F.coalesce(
        F.element_at(F.create_map(*[x for kv in endpoints.items() for x in map(F.lit, kv)]), F.col("site"))
        if endpoints
        else F.lit(None).cast("string"),
        F.lit(DEFAULT_ENDPOINT),
    )
    per_page = sites.select("site", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page_no"))
    url = F.replace(F.replace(template, F.lit("{site}"), F.col("site")), F.lit("{page}"), F.col("page_no").cast("string"))
    return per_page.select("site", F.col("page_no").cast("int"), url.alias("url"))


def fetch_api_pages(
    spark: SparkSession,
    root: str,
    fetcher: Fetcher | None = None,
    endpoints: dict[str, str] | None = None,
) -> DataFrame:
    """Fetch pages 0..5 of every postings API seen in the fetch history.

    The sites come from ``api_pages``; ``endpoints`` maps a site to its url
    template. Returns site, page_no, url, fetched_at, http_status, body and
    error (for failed requests), ready for ``ingest_api_pages``. The bodies
    are stored first, so however often the result is used, each page is
    fetched once.
    """
    sites = read_table(spark, root, "api_pages").select("site").distinct()
    fetched = fetch_urls(page_requests(sites, endpoints), fetcher)
    return write_shared(fetched.select("site", "page_no", "url", "fetched_at", "http_status", "body", "error"), "fetch_api_pages")


def posting_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detail urls of the API postings and of the raw feed."""
    api = pg.explode_postings(read_table(spark, root, "api_pages")).select(F.col("detail_url").alias("url"))
    feed = decode_postings(usable_records(read_table(spark, root, "feed_records"), "raw"), ["detail_url"], keep=())
    return api.unionByName(feed.select(F.col("detail_url").alias("url"))).where(F.col("url").isNotNull()).distinct()


def fetch_detail_pages(spark: SparkSession, root: str, fetcher: Fetcher | None = None) -> DataFrame:
    """Fetch every posting's detail page, store the bodies, then parse the stored pages.

    Storing first means a recomputed task never fetches a page again, and
    parsing can be rerun without refetching. Returns url, fetched_at,
    http_status, error and the extracted criteria.
    """
    stored = f"{run_dir(spark, 'fetch_detail_pages')}/pages"
    fetched = fetch_urls(posting_urls(spark, root), fetcher)
    fetched.select("url", "fetched_at", "http_status", F.col("body").alias("html"), "error").write.parquet(stored)
    pages = spark.read.parquet(stored)
    return pages.select("url", "fetched_at", "http_status", "error", extract_criteria(F.col("html")).alias("criteria"))
