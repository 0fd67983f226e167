"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target size. Documents of a source whose target is r
times its size are taken floor(r) times for certain; the rest of the target
is filled by a sample without repeats. For it, each document draws a uniform
number u and is ranked by the odds of u divided by the odds of its inclusion
probability, and documents are taken in rank order up to the remaining size.

Only SQL functions are used. The cut in a source's ranking is found from
totals over score bands, then within the one band that holds it, so no task
sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobflow.sinks.shared import write_shared
from jobflow.operators.joins import broadcast_if_small

BANDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Target size of each source: (source, source_size, target).

    ``sizes`` has one row (source, source_size) for each source. Sources in
    code point order, null last, take the weights in turn. Targets share the
    total size by weight; one that would pass ``max_copies`` times its
    source's size stops there and the others share the excess by weight.
    The common factor that results is found in one pass over the sources
    ordered by the factor at which each of them stops.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(max_copies)) * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    ranked = ranked.withColumn("factor", (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    factor = F.max(F.when(F.col("factor") * F.col("weight") <= F.col("most"), F.col("factor"))).over(everywhere)
    return ranked.withColumn("factor", factor).select("source", "source_size", F.coalesce(F.least(F.col("factor") * F.col("weight"), F.col("most")), F.col("most")).alias("target"))


def _draw(doc_id: Column, seed: int) -> Column:
    """A uniform number strictly between 0 and 1, fixed by the id and seed."""
    return (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _score(doc_id: Column, inclusion: Column, seed: int) -> Column:
    """The Pareto rank q = odds(u) / odds(inclusion) as q / (1 + q)."""
    u = _draw(doc_id, seed)
    taken, left = u * (1 - inclusion), (1 - u) * inclusion
    return taken / (taken + left)


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3, seed: int = 0) -> DataFrame:
    """How much of each source to take, from (doc_id, source, size) rows.

    Returns per source: source_size, target, whole (certain copies),
    inclusion (probability of one copy more) and the cut (score, id) up to
    which documents get that copy. A document on the cut is taken if that
    brings the source nearer to its target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(totals, weights, max_copies).withColumn("whole", F.floor(rate + 1e-12))
    targets = targets.withColumn("inclusion", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    targets = write_shared(targets, "mixing-targets")
    partial = targets.where("inclusion > 0").select(F.col("source").alias("of"), "inclusion", (F.col("inclusion") * F.col("source_size")).alias("wanted"))
    scored = sizes.where("size > 0").join(broadcast_if_small(partial), F.col("source").eqNullSafe(F.col("of")))
    scored = scored.withColumn("score", _score(F.col("doc_id"), F.col("inclusion"), seed)).withColumn("band", F.floor(F.col("score") * BANDS))
    bands = scored.groupBy("of", "wanted", "band").agg(F.sum("size").alias("band_size"))
    upto = Window.partitionBy("of").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.withColumn("before", F.coalesce(F.sum("band_size").over(upto), F.lit(0)))
    cut_band = bands.where("before < wanted and before + band_size >= wanted").select(F.col("of").alias("cut_of"), F.col("band").alias("cut_band"), "before")
    inside = scored.join(broadcast_if_small(write_shared(cut_band, "mixing-bands")), F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("band") == F.col("cut_band")))
    order = Window.partitionBy("of").orderBy("score", "doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("through", F.col("before") + F.sum("size").over(order))
    ties = Window.partitionBy("of", "score", "doc_id")
    inside = inside.withColumn("earlier", F.col("through") - F.sum("size").over(ties))
    near = F.abs(F.col("through") - F.col("wanted")) <= F.abs(F.col("wanted") - F.col("earlier"))
    cuts = inside.groupBy("of").agg(
        F.max(F.when((F.col("through") <= F.col("wanted")) | ((F.col("earlier") < F.col("wanted")) & near), F.col("score"))).alias("cut"),
        F.min("cut_band").alias("cut_band"),
    )
    cuts = cuts.select("of", F.coalesce("cut", F.col("cut_band") / F.lit(float(BANDS)) - 1e-12).alias("cut"))
    plan = targets.join(broadcast_if_small(cuts), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return write_shared(plan, "mixing-plan")


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with the plan's columns for its source and ``copies``, the times to take it.

    Added columns are named mix_source_size, mix_target and mix_copies.
    The result depends on ids and sources alone, so a rerun takes the same
    documents; repeated ids of one source are taken or left together. A null
    id is drawn like any other value.
    """
    plan = plan.select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.col("whole").alias("mix_whole"), F.col("inclusion").alias("mix_inclusion"), F.col("cut").alias("mix_cut"),
    )
    joined = docs.join(broadcast_if_small(plan), docs[f"`{source_col}`"].eqNullSafe(F.col("mix_source")), "left")
    more = (F.col("mix_inclusion") > 0) & (_score(docs[f"`{id_col}`"], F.col("mix_inclusion"), seed) <= F.col("mix_cut"))
    copies = (F.col("mix_whole") + F.when(more, 1).otherwise(0)).cast("int")
    return joined.withColumn("mix_copies", copies).drop("mix_source", "mix_whole", "mix_inclusion", "mix_cut")
