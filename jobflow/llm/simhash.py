"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's shingle
hashes have it. Two fingerprints link when they differ in at most
``max_bits`` bits, and linked fingerprints form components.

Links are found with deletion variants. The 64 bits are cut into
``max_bits // 2 + 1`` segments, so that linked fingerprints have a segment in
which they differ by one bit at most. Every fingerprint is indexed under each
of its segments with each bit of it masked out, an equality join on these
variants brings candidates together, and counting the differing bits decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.operators.components import connected_components
from jobflow.sinks.shared import write_shared
from jobflow.operators.joins import broadcast_if_small

HASH_SEED = 42
BITS = 64
# Variants shared by more fingerprints than this are linked through common
# neighbours instead of pair by pair; the links found are equivalent.
PAIRED_MAX = 64


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text; 0 when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 14):
        block = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _variants(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(bit, value, fp, segment): one row for each masked-out bit."""
    edges = np.linspace(0, BITS, max_bits // 2 + 2).astype(int)
    masks = []
    for low, high in zip(edges, edges[1:]):
        segment = (1 << int(high)) - (1 << int(low))
        masks += [F.struct(F.lit(bit).alias("bit"), F.lit(_signed(segment & ~(1 << bit))).alias("mask"), F.lit(_signed(segment)).alias("segment"), F.lit(bit == low).alias("first")) for bit in range(int(low), int(high))]
    rows = fingerprints.select("fp", F.inline(F.array(*masks)))
    return rows.select("bit", F.col("fp").bitwiseAND(F.col("mask")).alias("value"), "fp", "segment", "first")


def _common_neighbour_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``fingerprints`` without comparing pairs.

    Two values differ in at most 2r bits exactly if some value lies within r
    bits of both, and for 2r + 1 bits if such neighbours agree once one bit is
    masked out. So each fingerprint is listed under its neighbours, and all
    listed under one neighbour link to the smallest of them.
    """
    flips = [0] + [_signed(1 << bit) for bit in range(BITS)] * (max_bits // 2)
    masks = [(-1, -1)] if max_bits % 2 == 0 else [(bit, _signed(((1 << BITS) - 1) ^ (1 << bit))) for bit in range(BITS)]
    near = fingerprints.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    near = near.select("fp", "flip", F.inline(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(mask).alias("mask")) for bit, mask in masks])))
    near = near.select("fp", "bit", F.col("fp").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("value"))
    lowest = near.groupBy("bit", "value").agg(F.min("fp").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return near.join(lowest, ["bit", "value"]).where("fp != other").select("fp", "other")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (fp, other) that connect all fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one column ``fp`` of distinct values. Every returned
    link is within ``max_bits``; pairs joined through a crowded variant may be
    linked by way of others instead of directly.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    index = _variants(fingerprints, max_bits)
    shared = write_shared(index.groupBy("bit", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash-variants")
    members = write_shared(index.join(broadcast_if_small(shared), ["bit", "value"]), "simhash-members")
    few = members.where(F.col("n") <= PAIRED_MAX)
    other = few.select("bit", "value", F.col("fp").alias("other"))
    differing = F.col("fp").bitwiseXOR(F.col("other"))
    in_segment = differing.bitwiseAND(F.col("segment"))
    # A pair that agrees in the whole segment meets under all of its bits;
    # it counts under the first only.
    pairs = few.join(other, (few.bit == other.bit) & (few.value == other.value) & (F.col("fp") < F.col("other")) & (F.bit_count(differing) <= max_bits) & ((in_segment != 0) | F.col("first")))
    crowded = members.where(F.col("n") > PAIRED_MAX).select("fp").distinct()
    return pairs.select("fp", "other").union(_common_neighbour_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    fingerprint: the SimHash as a signed integer (0 for null or wordless
    texts, which link like any other); component_id: the smallest id in the
    row's component, null only if all ids in it are null. Repeated ids and rows each give
    a row. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("doc_id"), simhash(F.col(f"`{text_col}`"), shingle_words).alias("fp"))
    docs = write_shared(docs, "simhash")
    distinct = write_shared(docs.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).toDF("fp", "root")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    rooted = write_shared(rooted, "simhash-roots")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(lowest, "root").select("fp", "component_id")
    return docs.join(classes, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
