"""Search jobs over the posting lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.operators.posting_index import extend_index, triple_counts
from jobflow.operators.search import search_postings
from jobflow.schemas import LAKE_COLUMNS
from jobflow.sources.tables import read_table

# Terms of the standing example search: postings in a city like 'PORT AV'
# that mention 'forklift'.
EXAMPLE_LOCATION = "PORT AV"
EXAMPLE_KEYWORD = "forklift"


def search_lake(spark: SparkSession, root: str, location: str = EXAMPLE_LOCATION, keyword: str = EXAMPLE_KEYWORD) -> DataFrame:
    """Distinct lake postings in a city like ``location`` mentioning ``keyword``."""
    return search_postings(read_table(spark, root, "lake_postings"), location, keyword)


SEARCH_LAKE_SQL = """
SELECT DISTINCT title, date_posted, description, detail_url, state, city, company_name,
       employment_type, country_name, country_code
FROM lake_postings
WHERE lower(city) LIKE '%port av%' AND lower(description) LIKE '%forklift%'
"""


def search_by_date_range(
    spark: SparkSession,
    root: str,
    location: str = "port av",
    keyword: str = "python",
    date_from: str = "2026-04-01",
    date_to: str = "2026-04-30",
) -> DataFrame:
    """The search of ``search_lake`` limited to ingest dates in a range.

    The range is a filter on the partition column, so a partitioned lake
    reads only the folders inside it.
    """
    return search_postings(read_table(spark, root, "lake_postings"), location, keyword, date_from, date_to)


SEARCH_BY_DATE_RANGE_SQL = """
SELECT DISTINCT title, date_posted, description, detail_url, state, city, company_name,
       employment_type, country_name, country_code
FROM lake_postings
WHERE ingest_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  AND lower(city) LIKE '%port av%' AND lower(description) LIKE '%python%'
"""


def lake_latest_postings(spark: SparkSession, root: str) -> DataFrame:
    """Each posting's rows on the latest day it was ingested, made distinct.

    The latest day per url is a grouped max joined back on (url, day), so a
    url with many versions is spread by day instead of sorted in one task.
    """
    lake = read_table(spark, root, "lake_postings").where(F.col("detail_url").isNotNull())
    latest = lake.groupBy("detail_url").agg(F.max("ingest_date").alias("ingest_date"))
    return lake.join(latest, ["detail_url", "ingest_date"], "left_semi").select(*LAKE_COLUMNS, "ingest_date").distinct()


LAKE_LATEST_POSTINGS_SQL = """
SELECT DISTINCT l.title, l.date_posted, l.description, l.detail_url, l.state, l.city, l.company_name,
       l.employment_type, l.country_name, l.country_code, l.ingest_date
FROM lake_postings l
JOIN (SELECT detail_url, max(ingest_date) AS d FROM lake_postings
      WHERE detail_url IS NOT NULL GROUP BY detail_url) m
  ON l.detail_url = m.detail_url AND l.ingest_date = m.d
"""


def index_postings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Index the lake's descriptions by their triples of characters, each day by
    itself, and count each day's postings that hold each triple.

    With the ``folder`` of an earlier run, only new and changed days are indexed.
    ``operators.posting_index.match_indexed`` searches it.
    """
    lake = read_table(spark, root, "lake_postings")
    return triple_counts(extend_index(lake, folder or run_dir(spark, "posting-index")))


INDEX_POSTINGS_SQL = """
WITH p AS (
  SELECT row_number() OVER () AS id, ingest_date, lower(description) AS t
  FROM (SELECT DISTINCT * FROM lake_postings WHERE description IS NOT NULL)),
t AS (SELECT DISTINCT id, ingest_date, substr(t, i, 3) AS triple FROM (SELECT *, unnest(range(1, length(t) - 1)) AS i FROM p))
SELECT ingest_date, triple, count(*) AS postings FROM t GROUP BY ALL
"""
