"""API pages, detail pages and clean postings.

Detail pages are parsed where they are read (a narrow map), and only the
small criteria arrays travel through the shuffle that picks each url's
latest page, so HTML never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobflow.functions.html import criterion, extract_criteria, merge_criteria
from jobflow.functions.payload import array_elements, decode_object, payload_reason
from jobflow.operators.joins import broadcast_if_small
from jobflow.schemas import CLEAN_POSTING_FIELDS, CRITERIA_TYPE, EMPLOYMENT_TYPE_HEADING, RAW_POSTING_FIELDS, string_struct

OK_STATUS = 200
# Answers of a site that took the page down.
GONE_STATUSES = (404, 410)


def page_reject_reason(pages: DataFrame):
    """Why an API page yields no postings, or null for a usable page."""
    body = F.col("body")
    return (
        F.when(F.col("http_status") != F.lit(OK_STATUS), F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(body.isNull(), F.lit("empty"))
        .otherwise(F.coalesce(payload_reason(body), F.when(F.from_json(body, "jobs array<string>")["jobs"].isNull(), F.lit("no_jobs_array"))))
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """API pages that give no postings, with page_id and the reason."""
    return pages.select("page_id", page_reject_reason(pages).alias("reason")).where(F.col("reason").isNotNull())


def explode_postings(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "page_no")) -> DataFrame:
    """One raw posting row per element of ``jobs`` of every usable page.

    Elements keep their position (element_no, from 0); the ten raw fields
    are read by exact key, numbers and objects as their JSON text. An element
    that is no object has null in all of them.
    """
    usable = pages.where(page_reject_reason(pages).isNull())
    elements = usable.select(*keep, F.posexplode(array_elements(F.col("body"), "jobs")).alias("element_no", "element"))
    decoded = elements.select(
        *keep,
        F.col("element_no").cast("int").alias("element_no"),
        decode_object(F.col("element"), string_struct(RAW_POSTING_FIELDS)).alias("p"),
    )
    return decoded.select(*keep, "element_no", *[F.col("p").getField(f).alias(f) for f in RAW_POSTING_FIELDS])


def page_criteria(detail_pages: DataFrame) -> DataFrame:
    """Criteria pairs of every detail page, in document order."""
    return detail_pages.select("url", "fetched_at", "http_status", extract_criteria(F.col("html")).alias("criteria"))


def latest_page_criteria(parsed_pages: DataFrame) -> DataFrame:
    """Per url, the merged criteria of its latest successfully fetched page."""
    ok = parsed_pages.where(F.col("http_status") == F.lit(OK_STATUS))
    return ok.groupBy("url").agg(F.max_by(merge_criteria(F.col("criteria")), F.col("fetched_at")).alias("page_criteria"))


def attach_criteria(postings: DataFrame, criteria_by_url: DataFrame) -> DataFrame:
    """Left-join postings to their page's criteria by exact url.

    A posting without a page gets an empty criteria array; employment_type
    is the criteria value under 'Employment type'.
    """
    joined = postings.join(criteria_by_url, postings["detail_url"] == criteria_by_url["url"], "left").drop("url")
    criteria = F.coalesce(F.col("page_criteria"), F.array().cast(CRITERIA_TYPE))
    return (
        joined.withColumn("criteria", criteria)
        .drop("page_criteria")
        .withColumn("employment_type", criterion(F.col("criteria"), EMPLOYMENT_TYPE_HEADING))
    )


def clean_postings(raw: DataFrame, criteria_by_url: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Raw postings without source and location, enriched with page criteria."""
    trimmed = raw.select(*keep, *CLEAN_POSTING_FIELDS)
    enriched = attach_criteria(trimmed, criteria_by_url)
    return enriched.select(*keep, *CLEAN_POSTING_FIELDS, "employment_type", "criteria")


def page_versions(detail_pages: DataFrame) -> DataFrame:
    """The versions of each url's page: runs of fetches with the same criteria.

    A page is 'live', or 'gone' once its site answers that it was taken down.
    Failed fetches are ignored and copies of a fetch count once. Pages are
    parsed where they are read, so only their criteria are shuffled.
    """
    live = F.col("http_status") == F.lit(OK_STATUS)
    answered = detail_pages.where(live | F.col("http_status").isin(*GONE_STATUSES))
    status = F.when(live, F.lit("live")).otherwise(F.lit("gone")).alias("status")
    parsed = answered.select("url", "fetched_at", status, extract_criteria(F.when(live, F.col("html"))).alias("items"))
    fetches = parsed.groupBy("url", "fetched_at").agg(F.min(F.struct("status", "items")).alias("page"))
    state = F.struct("page.status", merge_criteria(F.col("page.items")).alias("criteria")).alias("state")
    fetches = fetches.select("url", "fetched_at", state)

    history = Window.partitionBy("url").orderBy("fetched_at")
    changed = F.when(F.col("state").eqNullSafe(F.lag("state").over(history)), F.lit(0)).otherwise(F.lit(1))
    versions = fetches.withColumn("changed", changed).withColumn("version", F.sum("changed").over(history).cast("int"))
    versions = versions.groupBy("url", "version").agg(
        F.min("state").alias("state"), F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetches")
    )
    return versions.select(
        "url",
        "version",
        "state.status",
        criterion(F.col("state.criteria"), EMPLOYMENT_TYPE_HEADING).alias("employment_type"),
        "state.criteria",
        "valid_from",
        F.lead("valid_from").over(Window.partitionBy("url").orderBy("version")).alias("valid_to"),
        "fetches",
    )


def criteria_as_seen(postings: DataFrame, versions: DataFrame) -> DataFrame:
    """``postings`` with the version of their page that was valid at ``arrival_ts``.

    ``versions`` are those of ``page_versions``. A posting that arrived before its
    page's first version takes that one, with ``fetched_later`` true. A url's
    versions are looked up together, so postings aren't multiplied by them.
    """
    fields = ["valid_from", "version", "status", "employment_type", "criteria"]
    pages = versions.groupBy("url").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("versions"))
    joined = postings.join(broadcast_if_small(pages), postings["detail_url"] == pages["url"], "left").drop("url")
    earlier = F.filter("versions", lambda v: v["valid_from"] <= F.col("arrival_ts"))
    seen = joined.withColumn("seen", F.coalesce(F.get(earlier, F.size(earlier) - 1), F.get("versions", F.lit(0)))).drop("versions")
    return seen.select(
        *postings.columns,
        "seen.version",
        "seen.status",
        "seen.employment_type",
        F.coalesce("seen.criteria", F.array().cast(CRITERIA_TYPE)).alias("criteria"),
        (F.col("seen.valid_from") > F.col("arrival_ts")).alias("fetched_later"),
    )
