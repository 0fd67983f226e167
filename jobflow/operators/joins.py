"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows
    taking at most ``max_bytes`` (measured as the rows' JSON text).

    The check runs one small job over at most ``max_rows + 1`` rows, so long
    text values (search terms can be kilobytes) cannot slip a large side
    through a row bound. Beyond either bound the plain DataFrame is returned
    and the planner falls back to a shuffled join (adaptive execution can
    still switch to a broadcast at run time).
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    if probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df
