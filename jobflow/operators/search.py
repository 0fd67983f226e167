"""Posting search: single searches, bulk request matching and answers.

Bulk matching is a theta join (substring conditions), which Spark would run
as a nested loop over requests x postings. It is factored into equi-joins, the
same way at every size:

1. the distinct term combinations of the requests are joined to the cities
   (and employment types) that their terms match;
2. one scan of the lake per block of keywords finds the keywords that match each
   description; each distinct posting is stored once, with its keywords;
3. city and keyword join postings to requests (``match_requests``), or postings
   are counted by city and keyword first (``match_counts``).

What is stored or shuffled grows with the lake and the requests. Only the matches
themselves grow with both, and they leave the last join row by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.answers import format_answer
from jobflow.functions.keywords import keyword_hits
from jobflow.functions.patterns import lowered_term_matches, search_pattern, term_matches
from jobflow.schemas import LAKE_COLUMNS
from jobflow.sinks.shared import write_shared

CITY_PATTERN = "city_pattern"
KEYWORD_PATTERN = "keyword_pattern"

# Keywords, and bytes of them, that one scan of the descriptions looks for.
# They bound the keyword list that an executor holds at a time.
KEYWORDS_PER_SCAN = 50_000
KEYWORD_BYTES_PER_SCAN = 2 << 20

# Postings of one city and keyword that are joined to requests together, and
# matches that one task should make. They keep a much searched city from
# holding up one task.
POSTINGS_PER_PART = 1_000
MATCHES_PER_TASK = 5_000_000
MAX_TASKS = 10_000


def in_date_range(lake: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Keep lake rows whose ingest_date lies in [date_from, date_to].

    The filter is on the partition column, so a partitioned lake reads only
    the folders in the range.
    """
    if date_from is not None:
        lake = lake.where(F.col("ingest_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        lake = lake.where(F.col("ingest_date") <= F.lit(date_to).cast("date"))
    return lake


def distinct_postings(lake: DataFrame) -> DataFrame:
    """Distinct lake rows over the ten posting columns (ingest_date left out)."""
    return lake.select(*LAKE_COLUMNS).distinct()


def search_postings(
    lake: DataFrame,
    location: str,
    keyword: str,
    date_from=None,
    date_to=None,
    wildcards: bool = True,
) -> DataFrame:
    """Distinct postings whose city contains ``location`` and description ``keyword``.

    Both terms are case-insensitive substrings (see ``functions.patterns``).
    The filter runs before the distinct, so only matching rows are shuffled.
    """
    lake = in_date_range(lake, date_from, date_to)
    cond = term_matches(F.col("city"), F.lit(location), wildcards) & term_matches(
        F.col("description"), F.lit(keyword), wildcards
    )
    return distinct_postings(lake.where(cond))


def with_patterns(requests: DataFrame) -> DataFrame:
    """Add the city and keyword patterns of each request."""
    return requests.withColumn(CITY_PATTERN, search_pattern(F.col("location"))).withColumn(
        KEYWORD_PATTERN, search_pattern(F.col("description"))
    )


@dataclass
class FoundKeywords:
    """Requests and postings by the city and keyword on which they meet."""

    asked: DataFrame  # the requests without null terms, with lower-cased ``terms``
    terms: list[str]
    keys: list[str]  # keyword, city_key and, if searched for, type_key
    postings: DataFrame  # distinct postings with their ``keywords``
    met: DataFrame  # ``terms`` and ``keys`` that match, with the numbers of ``requests`` and ``postings``


def find_keywords(
    requests: DataFrame, lake: DataFrame, match_employment_type: bool, carry: tuple[str, ...], keywords_per_scan: int
) -> FoundKeywords:
    """Scan the lake for the requests' keywords and store what is found.

    The lake is read once for its cities, then once for each block of keywords.
    """
    searched = {"location": ("location_term", "city", "city_key")}
    if match_employment_type:
        searched["employment_type"] = ("type_term", "employment_type", "type_key")
    asked = requests.where(F.col("description").isNotNull()).withColumn("keyword", F.lower("description"))
    for column, (term, _, _) in searched.items():
        asked = asked.where(F.col(column).isNotNull()).withColumn(term, F.lower(column))
    terms = ["keyword", *[term for term, _, _ in searched.values()]]
    keys = ["keyword", *[key for _, _, key in searched.values()]]

    places = combinations = write_shared(asked.groupBy(*terms).agg(F.count(F.lit(1)).alias("requests")), "search-terms")
    rows = lake.where(F.col("description").isNotNull())
    for term, column, key in searched.values():
        rows = rows.where(F.col(column).isNotNull()).withColumn(key, F.lower(column))
        values = lake.where(F.col(column).isNotNull()).select(F.lower(column).alias(key)).distinct()
        matching = write_shared(matching_values(values, combinations.select(term).distinct(), key, term), "searched-" + key)
        rows = rows.join(matching.select(key).distinct(), key, "left_semi")
        places = places.join(matching, term)

    postings = _scan(rows, combinations.select("keyword").distinct(), keys[1:], carry, keywords_per_scan)
    held = postings.select(*keys[1:], F.explode("keywords").alias("keyword")).groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"))
    return FoundKeywords(asked, terms, keys, postings, write_shared(places.join(held, keys), "search-terms-by-city"))


def _scan(rows: DataFrame, keywords: DataFrame, keys: list[str], carry: tuple[str, ...], keywords_per_scan: int) -> DataFrame:
    """The distinct postings that match a keyword, stored with their keywords:
    one row for each block of keywords that has some of them."""
    spark = rows.sparkSession
    size = keywords.agg(F.count("keyword").alias("n"), F.sum(F.octet_length("keyword")).alias("bytes")).first()
    scans = max(math.ceil(size["n"] / keywords_per_scan), math.ceil((size["bytes"] or 0) / KEYWORD_BYTES_PER_SCAN), 1)
    found = run_dir(spark, "searched-postings")
    kept = [*keys, posting_key().alias("posting"), *[F.col(c).alias("p_" + c) for c in carry]]
    for scan in range(scans):
        block = keywords.where(F.pmod(F.xxhash64("keyword"), F.lit(scans)) == scan)
        listed = spark.sparkContext.broadcast([row.keyword for row in block.collect()])
        hits = rows.select(*kept, keyword_hits(F.lower("description"), listed).alias("keywords"))
        hits = hits.where(F.size("keywords") > 0).distinct()
        hits.write.mode("append").parquet(found)
        listed.destroy()
    return spark.read.schema(hits.schema).parquet(found)


def match_requests(
    requests: DataFrame,
    lake: DataFrame,
    match_employment_type: bool = False,
    carry: tuple[str, ...] = ("title", "detail_url"),
    keywords_per_scan: int = KEYWORDS_PER_SCAN,
) -> DataFrame:
    """Join each request to every distinct lake posting its terms match.

    ``requests`` needs ``location`` and ``description`` (and
    ``employment_type`` when ``match_employment_type``); all its columns are
    carried. The posting columns named in ``carry`` come out prefixed with
    ``p_``. One row per request row and matching distinct posting; a null
    term matches nothing.
    """
    found = find_keywords(requests, lake, match_employment_type, carry, keywords_per_scan)
    matches = found.met.agg(F.sum(F.col("requests").cast("double") * F.col("postings"))).first()[0] or 0
    tasks = min(math.ceil(matches / MATCHES_PER_TASK) or 1, MAX_TASKS)

    # The postings of a key are dealt to parts, and its requests go to each part.
    parts = F.ceil(F.col("postings") / POSTINGS_PER_PART).cast("int").alias("parts")
    met = found.met.select(*found.terms, *found.keys[1:], parts)
    joined = [*found.keys, "part"]
    postings = found.postings.withColumn("keyword", F.explode("keywords")).join(met.select(*found.keys, "parts").distinct(), found.keys)
    postings = postings.withColumn("part", F.pmod("posting.h1", "parts").cast("int")).drop("keywords", "posting", "parts")
    asked = found.asked.join(met, found.terms).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    both = postings.repartition(tasks, *joined).join(asked.repartition(tasks, *joined), joined)
    return both.select(*requests.columns, *["p_" + c for c in carry])


def match_counts(requests: DataFrame, lake: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each request with its number of matching distinct postings (``matches``).

    Matches are those of ``match_requests``, but postings are counted before they
    meet requests. With ``by``, a request has a row for each value of those
    posting columns (prefixed with ``p_``) among its matches. A request without
    matches has one row, with 0.
    """
    found = find_keywords(requests, lake, False, by, KEYWORDS_PER_SCAN)
    values = ["p_" + c for c in by]
    counted = found.postings.select(*found.keys[1:], *values, F.explode("keywords").alias("keyword"))
    counted = counted.groupBy(*found.keys, *values).agg(F.count(F.lit(1)).alias("matches"))
    totals = found.met.drop("postings").join(counted, found.keys).groupBy(*found.terms, *values).agg(F.sum("matches").alias("matches"))
    terms = {"keyword": F.lower("description"), "location_term": F.lower("location")}
    return requests.withColumns(terms).join(totals, found.terms, "left").select(
        *requests.columns, *values, F.coalesce("matches", F.lit(0)).alias("matches")
    )


def _contains(lowered_text: str, lowered_term: str) -> Column:
    return lowered_term_matches(F.col(lowered_text), F.col(lowered_term), search_pattern(F.col(lowered_term)))


def city_matches(cities: DataFrame, terms: DataFrame) -> DataFrame:
    """(city_key, location_term) for every lower-cased city a lower-cased term matches."""
    return matching_values(cities, terms, "city_key", "location_term")


def matching_values(values: DataFrame, terms: DataFrame, value: str, term: str) -> DataFrame:
    """(``value``, ``term``) for every lower-cased value a lower-cased term matches.

    A value that matches a term contains the term's anchor: its first run of
    three characters without a wildcard, or of two or one where it has no
    longer run. Joining anchors to the values' substrings of up to three
    characters gives every candidate. A term without any such character has
    an empty anchor, which every value contains.
    """
    runs = [F.nullif(F.regexp_extract(term, f"([^%_]{{{n}}})", 1), F.lit("")) for n in (3, 2, 1)]
    anchored = terms.withColumn("part", F.coalesce(*runs, F.lit("")))
    starts = F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1)))
    parts = F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(value, i, n) for n in range(4)])))
    by_part = values.withColumn("part", F.explode(F.array_distinct(parts)))
    return by_part.join(anchored, "part").where(_contains(value, term)).select(value, term)


def posting_key() -> Column:
    """A 128-bit key of the ten posting columns: equal rows get equal keys.

    Two seeded 64-bit hashes over the columns and a mask of which columns are
    null (a hash alone skips nulls, so rows differing only in where a null
    sits would otherwise collide). Different rows share a key with
    probability about n^2 / 2^129 for n distinct postings.
    """
    cols = [F.col(c) for c in LAKE_COLUMNS]
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(F.xxhash64(mask, *cols).alias("h1"), F.xxhash64(F.lit("jobflow-posting"), mask, *cols).alias("h2"))


def answers_for(matches: DataFrame, chat_id: str = "chat_id") -> DataFrame:
    """Keep matches with a title and url and add the formatted answer text."""
    return matches.where(F.col("p_title").isNotNull() & F.col("p_detail_url").isNotNull()).withColumn(
        "answer", format_answer(F.col(chat_id), F.col("p_title"), F.col("p_detail_url"))
    )
