"""Distinct postings in any period, estimated from small summaries of each day.

A summary is a sketch of the day's urls. Sketches can be united, and counting a
url twice changes nothing, so a period is covered by two overlapping spans whose
length is a power of two. Spans double in length from step to step. Each period
thus takes a few unions, however long it is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.sinks.shared import write_shared

# Sketches of 2^14 registers have a standard error of 0.8 %.
PRECISION = 14


def daily_reach(lake: DataFrame) -> DataFrame:
    """A sketch of the urls of each day, in all (``all``) and for each country code."""
    urls = lake.where(F.col("detail_url").isNotNull())
    sketch = F.hll_sketch_agg("detail_url", PRECISION).alias("urls")
    by_country = urls.groupBy(F.lit("country").alias("level"), "ingest_date", "country_code").agg(sketch)
    in_all = by_country.groupBy("ingest_date").agg(F.hll_union_agg("urls").alias("urls"))
    return by_country.unionByName(in_all.select(F.lit("all").alias("level"), "ingest_date", F.lit(None).cast("string").alias("country_code"), "urls"))


def _united(spans: DataFrame, shift: int, last_day: dt.date) -> DataFrame:
    """Each span joined with the one that ends ``shift`` days earlier."""
    earlier = spans.select("group", F.date_add("day", shift).alias("day"), F.col("urls").alias("more")).where(F.col("day") <= F.lit(last_day))
    both = spans.join(earlier, ["group", "day"], "full")
    return both.select("group", "day", F.coalesce(F.hll_union("urls", "more"), "urls", "more").alias("urls"))


def reach(daily: DataFrame, last_day: dt.date | None, periods: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct urls in the periods that end with each day up to ``last_day``.

    ``daily`` has the sketches of ``daily_reach``. Groups without a url in a
    period have no row for it.
    """
    # A country's group is its code after a mark, so that a missing code has one too.
    group = F.when(F.col("level") == "all", "all").otherwise(F.concat(F.lit("="), F.coalesce(F.concat(F.lit("="), "country_code"), F.lit(""))))
    spans, length, found = daily.select(group.alias("group"), F.col("ingest_date").alias("day"), "urls"), 1, []
    for days in sorted(periods):
        while 2 * length <= days:
            spans, length = _united(spans, length, last_day), 2 * length
        covered = _united(spans, days - length, last_day) if days > length else spans
        found.append(covered.withColumn("days", F.lit(days)))
        spans = write_shared(spans, "reach-spans")  # the longer spans build on them
    level = F.when(F.col("group") == "all", "all").otherwise("country").alias("level")
    code = F.when(F.startswith("group", F.lit("==")), F.substr("group", F.lit(3))).alias("country_code")
    return reduce(DataFrame.unionByName, found).select(level, "day", "days", code, F.hll_sketch_estimate("urls").cast("double").alias("postings_est"))
