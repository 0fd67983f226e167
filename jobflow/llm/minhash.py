"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. Part of the hash picks one of ``BINS``
bins and each bin keeps its smallest hash. Empty bins copy from a bin that a
fixed random sequence of their own finds first (optimal densification), and
of each bin only ``BIN_BITS`` low bits are stored. Two fingerprints
agree in a bin with the shingle sets' Jaccard similarity, or else by chance
in one of 2 ** BIN_BITS cases, which the estimate corrects for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 512
BIN_BITS = 4
PROBES = 4096


def probe_table() -> np.ndarray:
    """For each bin, the bins it tries in turn when it is empty."""
    return np.random.Generator(np.random.PCG64(7)).integers(0, BINS, size=(PROBES, BINS), dtype=np.int16)


def text_minhash(text: str | None, probes: np.ndarray, shingle_words: int = 5) -> bytes:
    """Packed fingerprint of a text; all zero bits when it has no words.

    Words are compared in ASCII lower case. A text of fewer words than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(BINS * BIN_BITS // 8)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh3_64_intdigest
    hashes = np.sort(np.fromiter((digest(s) for s in shingles), dtype=np.uint64))
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    lowest = np.zeros(BINS, dtype=np.uint64)
    filled = np.zeros(BINS, dtype=bool)
    lowest[bins[first]] = hashes[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    source = np.full(len(empty), bins[0])
    left, start, rows = np.arange(len(empty)), 0, 8
    while len(left) and start < PROBES:
        tried = probes[start : start + rows, empty[left]]
        hit = filled[tried]
        found = hit.any(axis=0)
        source[left[found]] = tried[hit.argmax(axis=0), np.arange(len(left))][found]
        left, start, rows = left[~found], start + rows, rows * 4
    lowest[empty] = lowest[source]
    # Mixed with the bin, so that copies of one hash agree by chance one by one.
    mixed = (lowest ^ lowest >> np.uint64(29)) * (2 * np.arange(BINS, dtype=np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    values = (mixed >> np.uint64(32)).astype(np.uint8) & (2**BIN_BITS - 1)
    return (values[0::2] | values[1::2] << BIN_BITS).tobytes()


def minhash(text: Column | str, shingle_words: int = 5) -> Column:
    """Fingerprint of a text column as binary; null texts count as empty."""

    @F.arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        probes = probe_table()
        return pa.array([text_minhash(t.as_py(), probes, shingle_words) for t in texts], pa.binary())

    return fingerprints(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two fingerprints' shingle
    sets; null if either is null."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        zero = bytes(BINS * BIN_BITS // 8)
        rows = [np.frombuffer(b"".join(x.as_py() or zero for x in side), dtype=np.uint8).reshape(len(side), -1) for side in (left, right)]
        differ = rows[0] ^ rows[1]
        same = ((differ & 15) == 0).sum(axis=1) + ((differ >> BIN_BITS) == 0).sum(axis=1)
        chance = 2.0**-BIN_BITS
        found = np.clip((same / BINS - chance) / (1 - chance), 0, 1)
        missing = np.array([x is None or y is None for x, y in zip(left.to_pylist(), right.to_pylist())], dtype=bool)
        return pa.array(found, mask=missing)

    return compare(a, b)
