"""Word relevance: postings ranked for a search, and words that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobflow.functions.text import words
from jobflow.operators.joins import broadcast_if_small
from jobflow.operators.search import city_matches, posting_key
from jobflow.sinks.shared import write_shared

# How fast repeats of a word stop adding to the score, and how much a long
# description counts against a posting.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Lake rows whose candidates one task scores, and the share of urls (one in so
# many) that first shows which scores can still make the top.
POSTINGS_PER_TASK = 10_000
FIRST_LOOK = 64
# Largest table of searches by city and word that every executor gets whole.
SEARCHED_MAX_ROWS = 2_000_000
SEARCHED_MAX_BYTES = 128 << 20


def rank_postings(searches: DataFrame, lake: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most relevant postings of each search, by BM25 over descriptions.

    ``searches`` has distinct (location, description) pairs without nulls. A
    posting is a candidate when its city matches the location and it has a
    word of the search. Searches for the same words in the same place are
    scored once; a url counts once, with its best score. Returns location,
    description, rank, title, detail_url and score.

    All postings of a url are scored in one task. Of its candidates, only those
    leave it that come no later than the last of the ``top`` among a share of the
    urls, since no other can be in the ``top`` of all.
    """
    searches = searches.withColumns(
        {"location_term": F.lower("location"), "asked": F.array_sort(F.array_distinct(words(F.col("description"))))}
    )
    searches = write_shared(searches.where(F.size("asked") > 0), "ranked-searches")
    terms = searches.select("location_term", "asked").distinct()
    terms = write_shared(terms.withColumn("search", F.monotonically_increasing_id()), "ranked-terms")
    # Every posting also holds the empty word, so that those without an asked one count.
    asked_words = terms.select(F.explode("asked").alias("word")).union(terms.select(F.lit(""))).distinct()

    filled = lake.where(F.col("title").isNotNull() & F.col("detail_url").isNotNull() & F.col("description").isNotNull())
    tasks = filled.count() // POSTINGS_PER_TASK + 1
    postings = filled.select(posting_key().alias("posting"), F.lower("city").alias("city_key"), "title", "detail_url", "description")
    found = postings.repartition(tasks, "detail_url").distinct().withColumn("words", words(F.col("description"))).drop("description")
    known = ["posting", "city_key", "title", "detail_url", "length"]
    occurrences = found.withColumn("length", F.size("words")).select(*known, F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counted = occurrences.join(broadcast_if_small(asked_words), "word").groupBy(*known, "word")
    counts = write_shared(counted.agg(F.count(F.lit(1)).alias("f")), "posting-word-counts")
    total = counts.where("word = ''").agg(F.count(F.lit(1)).alias("postings"), F.avg("length").alias("mean_length")).first()

    spread = counts.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log1p((F.lit(total["postings"]) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity")
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total["mean_length"])
    part = F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    parts = counts.join(broadcast_if_small(spread.select("word", rarity)), "word").select("posting", "city_key", "title", "detail_url", "word", part.alias("part"))

    cities = counts.where("word = '' AND city_key IS NOT NULL").select("city_key").distinct()
    places = city_matches(cities, terms.select("location_term").distinct())
    in_city = terms.join(places, "location_term").select("city_key", "search", F.explode("asked").alias("word"))
    in_city = broadcast_if_small(write_shared(in_city, "ranked-terms-by-city"), SEARCHED_MAX_ROWS, SEARCHED_MAX_BYTES)

    def best(parts: DataFrame, tasks: int, last: DataFrame | None = None) -> DataFrame:
        """Each search's candidate urls with their best score (negative, to rank by) and its title.

        Postings that come after ``last`` are left out before their urls are sorted.
        """
        candidates = parts.repartition(tasks, "detail_url").join(in_city, ["city_key", "word"])
        scored = candidates.groupBy("search", "detail_url", "posting", "title").agg((-F.round(F.sum("part"), 6)).alias("rank_by"))
        if last is not None:
            scored = scored.join(last, "search", "left").where(F.col("last").isNull() | (F.struct("rank_by", "detail_url") <= F.col("last")))
        return scored.groupBy("search", "detail_url").agg(F.min(F.struct("rank_by", "title")).alias("best"))

    order = Window.partitionBy("search").orderBy("best.rank_by", "detail_url")
    looked_at = best(parts.where(F.pmod(F.xxhash64("detail_url"), F.lit(FIRST_LOOK)) == 0), tasks // FIRST_LOOK + 1)
    last = looked_at.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == top)
    last = broadcast_if_small(write_shared(last.select("search", F.struct("best.rank_by", "detail_url").alias("last")), "ranked-so-far"))
    ranked = best(parts, tasks, last).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(terms, "search")
    return searches.join(ranked, ["location_term", "asked"]).select(
        "location", "description", "rank", "best.title", "detail_url", (-F.col("best.rank_by")).alias("score")
    )


def related_words(searched: DataFrame, lake: DataFrame, top: int = 5) -> DataFrame:
    """For each searched word, the ``top`` others that share most of its postings.

    ``searched`` has distinct ``word`` values. A posting (a detail_url) has the
    words of all its descriptions. Similarity is the share of postings with
    both words among those with either. Postings with the same searched words
    are counted together before their words are paired.
    """
    texts = lake.where(F.col("detail_url").isNotNull() & F.col("description").isNotNull())
    used = texts.select("detail_url", F.explode(F.array_distinct(words(F.col("description")))).alias("word"))
    used = used.join(broadcast_if_small(searched), "word")
    sets = used.groupBy("detail_url").agg(F.array_sort(F.collect_set("word")).alias("words"))
    sets = write_shared(sets.groupBy("words").agg(F.count(F.lit(1)).alias("n")), "searched-word-sets")

    postings = sets.select("n", F.explode("words").alias("word")).groupBy("word").agg(F.sum("n").alias("postings"))
    first = sets.select("n", "words", F.posexplode("words").alias("at", "word"))
    later = F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("related_word")
    pairs = first.select("n", "word", later).groupBy("word", "related_word").agg(F.sum("n").alias("shared"))
    both = pairs.unionByName(pairs.select(F.col("word").alias("related_word"), F.col("related_word").alias("word"), "shared"))
    others = postings.select(F.col("word").alias("related_word"), F.col("postings").alias("related_postings"))
    either = F.col("postings") + F.col("related_postings") - F.col("shared")
    compared = both.join(postings, "word").join(others, "related_word").withColumn("similarity", F.col("shared") / either)
    order = Window.partitionBy("word").orderBy(F.col("similarity").desc(), "related_word")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("word", "rank", "related_word", "postings", "shared", "similarity")
