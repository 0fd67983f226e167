"""Jobs that suggest: the most relevant postings of a search, and wider searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.functions.text import words
from jobflow.operators.relevance import rank_postings, related_words
from jobflow.plans.answers import live_requests
from jobflow.plans.requests import DECODED_REQUESTS_SQL, decoded_requests
from jobflow.sources.tables import read_table


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant postings of every place and description searched for."""
    searches = live_requests(spark, root).select("location", "description").dropna().distinct()
    ranked = rank_postings(searches, read_table(spark, root, "lake_postings"))
    return ranked.withColumnRenamed("description", "keyword")


# Words as SQL: DuckDB lower-cases the whole text, which differs from
# lower-casing each word only where a capital's lower case isn't one letter.
RANKED_SEARCH_SQL = rf"""
WITH s AS (SELECT DISTINCT location, description FROM ({DECODED_REQUESTS_SQL})
           WHERE chat_id IS NOT NULL AND location IS NOT NULL AND description IS NOT NULL),
sw AS (SELECT DISTINCT location, description, unnest(regexp_extract_all(lower(description), '[\p{{L}}\p{{Nd}}]+')) AS word FROM s),
p AS (SELECT row_number() OVER () AS id, title, detail_url, city,
             regexp_extract_all(lower(description), '[\p{{L}}\p{{Nd}}]+') AS ws
      FROM (SELECT DISTINCT * EXCLUDE (ingest_date) FROM lake_postings
            WHERE title IS NOT NULL AND detail_url IS NOT NULL AND description IS NOT NULL)),
t AS (SELECT count(*) AS total, avg(len(ws)) AS mean FROM p),
f AS (SELECT id, word, count(*) AS f FROM (SELECT id, unnest(ws) AS word FROM p) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY ALL),
c AS (SELECT s.location, s.description, p.title, p.detail_url,
             round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(ws) / mean))), 6) AS score
      FROM sw AS s JOIN f USING (word) JOIN n USING (word) JOIN p USING (id), t
      WHERE lower(p.city) LIKE '%' || lower(s.location) || '%'
      GROUP BY s.location, s.description, p.id, p.title, p.detail_url),
u AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY location, description, detail_url ORDER BY score DESC, title) = 1)
SELECT location, description AS keyword,
       CAST(row_number() OVER (PARTITION BY location, description ORDER BY score DESC, detail_url) AS INTEGER) AS rank,
       title, detail_url, score
FROM u QUALIFY rank <= 10
"""


def related_keywords(spark: SparkSession, root: str) -> DataFrame:
    """For every searched word, the five searched words that share most postings with it."""
    searched = decoded_requests(spark, root, ()).select("description").distinct()
    searched = searched.select(F.explode(words(F.col("description"))).alias("word")).distinct()
    return related_words(searched, read_table(spark, root, "lake_postings"))


RELATED_KEYWORDS_SQL = rf"""
WITH s AS (SELECT DISTINCT unnest(regexp_extract_all(lower(description), '[\p{{L}}\p{{Nd}}]+')) AS word
           FROM ({DECODED_REQUESTS_SQL})),
h AS (SELECT DISTINCT detail_url, word
      FROM (SELECT detail_url, unnest(regexp_extract_all(lower(description), '[\p{{L}}\p{{Nd}}]+')) AS word
            FROM lake_postings WHERE detail_url IS NOT NULL) JOIN s USING (word)),
n AS (SELECT word, count(*) AS postings FROM h GROUP BY ALL),
p AS (SELECT a.word, b.word AS related_word, count(*) AS shared
      FROM h AS a JOIN h AS b ON a.detail_url = b.detail_url AND a.word <> b.word GROUP BY ALL)
SELECT p.word, CAST(row_number() OVER (PARTITION BY p.word ORDER BY shared / (a.postings + b.postings - shared) DESC,
                                       related_word) AS INTEGER) AS rank,
       related_word, CAST(a.postings AS BIGINT) AS postings, shared,
       shared / (a.postings + b.postings - shared) AS similarity
FROM p JOIN n AS a ON a.word = p.word JOIN n AS b ON b.word = p.related_word
QUALIFY rank <= 5
"""
