"""Jobs that turn the raw lake into curated tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from jobflow.config import run_dir
from jobflow.operators.curation import posting_date, posting_versions, restore_countries
from jobflow.sinks.outbox import write_batch
from jobflow.sinks.shared import write_shared
from jobflow.sources.tables import read_table

CURATED_COLUMNS = [
    "title",
    "date_posted",
    "posted_on",
    "description",
    "detail_url",
    "state",
    "city",
    "company_name",
    "employment_type",
    "country_name",
    "country_code",
    "country_source",
    "first_seen",
    "last_seen",
]


def curate_lake(spark: SparkSession, root: str, out: str | None = None, batch_id: int = 0) -> DataFrame:
    """Store one row per posting version, with a real posting date and its country restored."""
    versions = write_shared(posting_versions(read_table(spark, root, "lake_postings")), "posting-versions")
    dated = versions.withColumn("posted_on", posting_date(F.col("date_posted"), F.col("first_seen")))
    return write_batch(restore_countries(dated).select(*CURATED_COLUMNS), out or run_dir(spark, "curate_lake"), batch_id)


CURATE_LAKE_SQL = r"""
WITH v AS (
  SELECT title, date_posted, description, detail_url, state, city, company_name, employment_type,
         country_name, country_code, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
         regexp_replace(lower(city), '^\s+|\s+$', '', 'g') AS place,
         regexp_replace(date_posted, '^\s+|\s+$', '', 'g') AS d
  FROM lake_postings
  WHERE coalesce(title, date_posted, description, detail_url, state, city, company_name,
                 employment_type, country_name, country_code) IS NOT NULL
  GROUP BY ALL),
votes AS (SELECT state, place, country_code, country_name, count(*) AS n FROM v
          WHERE country_code IS NOT NULL AND state IS NOT NULL AND place IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM votes QUALIFY row_number() OVER (
           PARTITION BY state, place ORDER BY n DESC, country_code, country_name NULLS FIRST) = 1)
SELECT title, date_posted,
       CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN try_cast(d AS DATE)
            WHEN regexp_full_match(d, '\d{2}/\d{2}/\d{4}') THEN try_cast(d[7:10] || '-' || d[4:5] || '-' || d[1:2] AS DATE)
            WHEN regexp_full_match(lower(d), '\d+ days? ago')
              THEN first_seen - CAST(regexp_extract(d, '\d+') AS INTEGER) END AS posted_on,
       description, detail_url, v.state, city, company_name, employment_type,
       CASE WHEN v.country_code IS NULL AND best.country_code IS NOT NULL THEN best.country_name
            ELSE v.country_name END AS country_name,
       coalesce(v.country_code, best.country_code) AS country_code,
       CASE WHEN v.country_code IS NOT NULL THEN 'given'
            WHEN best.country_code IS NOT NULL THEN 'inferred' ELSE 'unknown' END AS country_source,
       first_seen, last_seen
FROM v LEFT JOIN best ON best.state = v.state AND best.place = v.place
"""


def monthly_market_report(spark: SparkSession, root: str) -> DataFrame:
    """New postings per month by country and employment type, with subtotals.

    A posting is new in the month of its first ingestion and counts once in
    every group it had that day. ``previous`` is the group's figure of the
    month before. ``level`` tells a subtotal from a group whose value is null.
    """
    lake = read_table(spark, root, "lake_postings").where(F.col("detail_url").isNotNull())
    kinds = F.collect_set(F.struct("country_code", "employment_type")).alias("kinds")
    days = lake.groupBy("detail_url", "ingest_date").agg(kinds)
    new = days.groupBy("detail_url").agg(F.min("ingest_date").alias("day"), F.min_by("kinds", "ingest_date").alias("kinds"))

    def group(level, country, employment_type):
        return F.struct(
            F.lit(level).alias("level"), country.alias("country_code"), employment_type.alias("employment_type")
        )

    nothing = F.lit(None).cast("string")
    by_type = F.transform("kinds", lambda k: group("type", k["country_code"], k["employment_type"]))
    by_country = F.array_distinct(F.transform("kinds", lambda k: group("country", k["country_code"], nothing)))
    groups = F.explode(F.concat(by_type, by_country, F.array(group("month", nothing, nothing)))).alias("g")
    month = F.trunc("day", "month").alias("month")
    counts = new.select(month, groups).groupBy("g.level", "month", "g.country_code", "g.employment_type")
    postings = counts.agg(F.count(F.lit(1)).alias("postings"))

    history = Window.partitionBy("level", "country_code", "employment_type").orderBy("month")
    follows = F.lag("month").over(history) == F.add_months("month", -1)
    previous = F.when(follows, F.lag("postings").over(history)).otherwise(F.lit(0)).alias("previous")
    return postings.select("level", "month", "country_code", "employment_type", "postings", previous)


MONTHLY_MARKET_REPORT_SQL = """
WITH f AS (SELECT detail_url, min(ingest_date) AS day FROM lake_postings WHERE detail_url IS NOT NULL GROUP BY ALL),
n AS (SELECT DISTINCT detail_url, CAST(date_trunc('month', day) AS DATE) AS month, country_code, employment_type
      FROM f JOIN lake_postings l USING (detail_url) WHERE l.ingest_date = f.day),
c AS (
  SELECT 'type' AS level, month, country_code, employment_type, count(DISTINCT detail_url) AS postings FROM n GROUP BY ALL
  UNION ALL
  SELECT 'country', month, country_code, NULL, count(DISTINCT detail_url) FROM n GROUP BY ALL
  UNION ALL
  SELECT 'month', month, NULL, NULL, count(DISTINCT detail_url) FROM n GROUP BY ALL)
SELECT c.level, c.month, c.country_code, c.employment_type, c.postings, coalesce(p.postings, 0) AS previous
FROM c LEFT JOIN c AS p ON p.level = c.level AND p.month = c.month - INTERVAL 1 MONTH
  AND p.country_code IS NOT DISTINCT FROM c.country_code AND p.employment_type IS NOT DISTINCT FROM c.employment_type
"""
