"""Near-duplicate postings by MinHash with banded locality-sensitive hashing.

Each distinct description becomes the set of its five-word shingles, hashed
to 64-bit values. ``bands`` x ``rows`` MinHash values are taken per
description; two descriptions become candidates when all ``rows`` values of
some band agree, which for Jaccard similarity J happens with probability
1 - (1 - J^rows)^bands (10 x 5: 0.98 at J = 0.8, 0.9998 at J = 0.9, 0.03
at J = 0.3). Every candidate is then scored exactly on its shingle sets.

The work is keyed by (company, description digest), not by url: copies of a
description (re-ingested rows, reposts under a new url) are shingled, signed
and scored once, and only the scored pairs that pass the threshold are
expanded to the urls carrying them. Candidates meet in a join on
(company, band, band hash), so descriptions are never paired per company.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.config import checkpointed

BANDS = 10
ROWS = 5
MIN_WORDS = 10
SHINGLE_WORDS = 5

# Bounds on what a task's Python holds: texts whose sets it returns together, and
# shingles of one text that it hashes together.
TEXTS_AT_ONCE = 500
SHINGLES_AT_ONCE = 1_000

_ROLL = np.uint64(0x100000001B3)


def _mix(z: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, element-wise on uint64 (wrapping arithmetic)."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _hash_params(k: int) -> tuple[np.ndarray, np.ndarray]:
    """k fixed (odd multiplier, offset) pairs, the same on every worker."""
    seeds = _mix(np.arange(1, 2 * k + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:k] | np.uint64(1), seeds[k:]


def shingle_hashes(text: str | None, min_words: int = MIN_WORDS) -> np.ndarray | None:
    """Sorted distinct 64-bit hashes of the five-word shingles of ``text``.

    Words are maximal runs of Unicode letters or digits of the lower-cased
    text. None when the text has fewer than ``min_words`` words.
    """
    if text is None:
        return None
    import regex
    import xxhash

    found = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    if len(found) < min_words:
        return None
    # Each distinct word is hashed once; shingle hashes roll over word hashes.
    codes = {word: xxhash.xxh64_intdigest(word.encode("utf-8")) for word in set(found)}
    w = np.fromiter((codes[word] for word in found), dtype=np.uint64, count=len(found))
    n = len(found) - SHINGLE_WORDS + 1
    h = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(SHINGLE_WORDS):
            h = h * _ROLL + w[k : k + n]
        return np.unique(_mix(h))


def band_keys(sh: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key per band: a hash of that band's ``rows`` MinHash values."""
    mult, add = _hash_params(bands * rows)
    with np.errstate(over="ignore"):
        signature = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
        for start in range(0, len(sh), SHINGLES_AT_ONCE):
            part = sh[start : start + SHINGLES_AT_ONCE, None]
            np.minimum(signature, _mix(part * mult[None, :] + add[None, :]).min(axis=0), out=signature)
        keys = np.zeros(bands, dtype=np.uint64)
        for r in range(rows):
            keys = _mix(keys * _ROLL + signature[r::rows])
    return keys


def description_signature(description: Column, bands: int = BANDS, rows: int = ROWS, min_words: int = MIN_WORDS) -> Column:
    """struct<sh, bands>: the shingle hash set and the band keys of a text
    (both null below ``min_words`` words), computed on Arrow batches."""

    @F.pandas_udf("sh array<bigint>, bands array<bigint>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, max(len(texts), 1), TEXTS_AT_ONCE):
                sets = [shingle_hashes(text, min_words) for text in texts.iloc[start : start + TEXTS_AT_ONCE]]
                keys = [None if sh is None else band_keys(sh, bands, rows).view(np.int64) for sh in sets]
                yield pd.DataFrame({"sh": [None if sh is None else sh.view(np.int64) for sh in sets], "bands": keys})

    return signature(description)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def description_sets(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, min_words: int = MIN_WORDS) -> DataFrame:
    """(company_name, did, sh, bands); sh and bands are null for descriptions
    with too few words.

    Callers filter on ``sh`` only after materialising the result: a filter
    on the UDF's output written above it is pushed below the projection and
    would run the UDF twice.
    """
    sig = docs.select("company_name", "did", description_signature(F.col("description"), bands, rows, min_words).alias("sig"))
    return sig.select("company_name", "did", "sig.sh", "sig.bands")


def similar_descriptions(sets: DataFrame, threshold: float) -> DataFrame:
    """(company_name, did_a, did_b, similarity), did_a < did_b, for different
    descriptions of one company that share a band and reach ``threshold``."""
    banded = sets.select("company_name", "did", F.posexplode("bands").alias("band", "bucket"))
    a = banded.select("company_name", "band", "bucket", F.col("did").alias("did_a"))
    b = banded.select("company_name", "band", "bucket", F.col("did").alias("did_b"))
    pairs = a.join(b, ["company_name", "band", "bucket"]).where(F.col("did_a") < F.col("did_b"))
    pairs = pairs.select("company_name", "did_a", "did_b").distinct()
    sa = sets.select("company_name", F.col("did").alias("did_a"), F.col("sh").alias("sh_a"))
    sb = sets.select("company_name", F.col("did").alias("did_b"), F.col("sh").alias("sh_b"))
    scored = pairs.join(sa, ["company_name", "did_a"]).join(sb, ["company_name", "did_b"])
    scored = scored.select("company_name", "did_a", "did_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


def near_duplicates(postings: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (url_a < url_b) of one company whose descriptions have Jaccard >= threshold.

    ``postings`` has detail_url, company_name and description. A url with
    several descriptions is scored by its best pair; urls sharing one
    description have similarity 1.
    """
    rows_ = postings.select("detail_url", "company_name", "description").withColumn("did", F.md5(F.col("description")))
    url_docs = rows_.select("company_name", "did", "detail_url").distinct()
    docs = rows_.select("company_name", "did", "description").dropDuplicates(["company_name", "did"])
    # The sets feed both the candidate search and the scoring, so they are
    # written once to the checkpoint folder instead of being rebuilt.
    sets = checkpointed(description_sets(docs, bands, rows)).where(F.col("sh").isNotNull())
    same = sets.select("company_name", F.col("did").alias("did_a"), F.col("did").alias("did_b"), F.lit(1.0).alias("similarity"))
    doc_pairs = similar_descriptions(sets, threshold).unionByName(same)
    ua = url_docs.select("company_name", F.col("did").alias("did_a"), F.col("detail_url").alias("u1"))
    ub = url_docs.select("company_name", F.col("did").alias("did_b"), F.col("detail_url").alias("u2"))
    urls = doc_pairs.join(ua, ["company_name", "did_a"]).join(ub, ["company_name", "did_b"])
    # Different descriptions give each url pair in both orders only if both
    # urls carry both; the same description needs one order only.
    urls = urls.where(
        ((F.col("did_a") < F.col("did_b")) & (F.col("u1") != F.col("u2"))) | ((F.col("did_a") == F.col("did_b")) & (F.col("u1") < F.col("u2")))
    )
    pairs = urls.select(
        F.least("u1", "u2").alias("url_a"), F.greatest("u1", "u2").alias("url_b"), "company_name", "similarity"
    )
    best = pairs.groupBy("url_a", "url_b").agg(F.max_by(F.struct("similarity", "company_name"), "similarity").alias("best"))
    return best.select("url_a", "url_b", "best.company_name", "best.similarity")
