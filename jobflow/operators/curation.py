"""The raw lake as an analysis-ready postings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.functions.text import search_key, strip_ws
from jobflow.operators.joins import broadcast_if_small
from jobflow.schemas import LAKE_COLUMNS

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SLASHED_DAY = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"
_DAYS_AGO = r"(?i)\A([0-9]+) days? ago\z"


def posting_date(text: Column, seen: Column) -> Column:
    """The date a free-text posting date names, or null.

    Reads ``YYYY-MM-DD``, ``DD/MM/YYYY`` and ``N days ago`` (counted back from
    the day ``seen``). Impossible dates and any other text give null.
    """
    text = strip_ws(text)
    days = F.regexp_extract(text, _DAYS_AGO, 1).try_cast("int")
    # Dates before year 1 don't exist.
    possible = days <= F.date_diff(seen, F.lit("0001-01-01").cast("date"))
    return (
        F.when(text.rlike(_ISO_DAY), text.try_cast("date"))
        .when(text.rlike(_SLASHED_DAY), F.regexp_replace(text, _SLASHED_DAY, "$3-$2-$1").try_cast("date"))
        .when(text.rlike(_DAYS_AGO) & possible, F.date_sub(seen, days))
    )


def posting_versions(lake: DataFrame) -> DataFrame:
    """Each distinct posting with the first and last day it was ingested.

    Rows without any value are left out. Copies merge before the shuffle.
    """
    filled = lake.where(F.coalesce(*LAKE_COLUMNS).isNotNull())
    return filled.groupBy(*LAKE_COLUMNS).agg(F.min("ingest_date").alias("first_seen"), F.max("ingest_date").alias("last_seen"))


def usual_countries(postings: DataFrame) -> DataFrame:
    """The country most postings of a place have: (place_state, place_city, usual).

    ``usual`` is struct<n, country_code, country_name>. Ties go to the
    smallest code, then to the smallest name, a missing one first.
    """
    located = postings.where(F.col("country_code").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull())
    votes = located.groupBy(
        F.col("state").alias("place_state"), search_key(F.col("city")).alias("place_city"), "country_code", "country_name"
    ).agg((-F.count(F.lit(1))).alias("n"))
    return votes.groupBy("place_state", "place_city").agg(F.min(F.struct("n", "country_code", "country_name")).alias("usual"))


def restore_countries(postings: DataFrame) -> DataFrame:
    """Fill missing countries from the postings' places and add ``country_source``.

    It is 'given', 'inferred' from the place, or 'unknown'. Only postings
    without a country are joined, so a large city's others stay where they are.
    """
    given = postings.where(F.col("country_code").isNotNull()).withColumn("country_source", F.lit("given"))
    lost = postings.where(F.col("country_code").isNull())
    places = broadcast_if_small(usual_countries(postings))
    same_place = (F.col("state") == F.col("place_state")) & (search_key(F.col("city")) == F.col("place_city"))
    inferred = F.col("usual").isNotNull()
    restored = lost.join(places, same_place, "left").withColumns(
        {
            "country_name": F.when(inferred, F.col("usual.country_name")).otherwise(F.col("country_name")),
            "country_code": F.col("usual.country_code"),
            "country_source": F.when(inferred, F.lit("inferred")).otherwise(F.lit("unknown")),
        }
    )
    return given.unionByName(restored.select(given.columns))
