"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.sinks.shared import write_shared


def _fold_neighbours(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return both.join(lowest, "node").where("other > node").select(F.col("other").alias("high"), "low").distinct()


def _fold_parents(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    inner = links.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return inner.union(lowest).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node it reaches.

    ``links`` has two columns of one ordered type; direction, repeats and
    self-links don't matter, rows with a null are ignored. Alternating star
    contractions need a number of rounds logarithmic in the number of nodes.
    Each round stores its links, so no lineage builds up, and a hub's links
    are joined to one minimum per node, never gathered.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = write_shared(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct(), "components")
    state = _state(current)
    while state[0]:
        current = write_shared(_fold_parents(_fold_neighbours(current)), "components")
        state, before = _state(current), state
        if state == before:
            break
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return current.toDF("node", "root").union(roots)
