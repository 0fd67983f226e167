"""Language identification with rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
edges included) of a language, in order. A document's own list is compared to
every profile: each n-gram adds the distance between its two ranks, or the
profile length if the profile lacks it, and the language with the smallest
sum is the prediction.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
EDGE = 1  # stands for the edge of a word; not a letter in Unicode
BLOCK = 1 << 20


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of a text, as integers, and their counts.

    An n-gram packs its code points 21 bits each. Texts are lower-cased, and
    anything but letters separates words. Long texts are counted in blocks.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    parts = []
    for start in range(0, len(points), BLOCK):
        # A block repeats the two code points before it, for the n-grams that span both.
        lead = min(start, 2)
        block = points[start - lead : start + BLOCK]
        codes = np.where(letters[block], block, EDGE).astype(np.int64)
        if start == 0:
            codes = np.concatenate(([EDGE], codes))
        if start + BLOCK >= len(points):
            codes = np.concatenate((codes, [EDGE]))
        one, two, three = codes[lead:], codes[max(lead - 1, 0) :], codes
        pairs = two[:-1] << 21 | two[1:]
        triples = three[:-2] << 42 | three[1:-1] << 21 | three[2:]
        grams = np.concatenate((one[one != EDGE], pairs[pairs != (EDGE << 21 | EDGE)], triples[(three[1:-1] != EDGE)]))
        parts.append(_tally(np.sort(grams)))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return parts[0] if len(parts) == 1 else merge_counts(parts)


def _tally(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.diff(first, append=len(ordered))


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


@dataclass
class Profiles:
    """The languages, their known n-grams in order, and for each n-gram its
    rank in every language (the profile length where absent)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of all languages in ``docs``, from all of its texts.

    Rows without a text or language are left out. Counting happens on the
    executors; the driver receives ``length`` rows for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        found: dict[str, list] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0), batch.column(1)):
                by_lang.setdefault(lang.as_py(), []).append(text.as_py())
            for lang, texts in by_lang.items():
                # Texts are joined for speed, a bounded number of characters at a time.
                group, size = [], 0
                for text in texts + [None]:
                    if text is None or size > BLOCK:
                        found.setdefault(lang, []).append(ngram_counts(" ".join(group), letters))
                        group, size = [], 0
                    if text is not None:
                        group.append(text)
                        size += len(text)
                found[lang] = [merge_counts(found[lang])]
        for lang, parts in found.items():
            grams, counts = parts[0]
            yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    rows = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1).where(F.col("rank") < length)
    top = ranked.select("lang", "gram", "rank").toPandas()
    languages = sorted(set(top["lang"]))
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), length, dtype=np.int32)
    ranks[np.searchsorted(grams, top["gram"].to_numpy(np.int64)), np.searchsorted(languages, top["lang"].to_numpy(str)) if languages else []] = top["rank"]
    return Profiles(languages, grams, ranks, length)


def nearest_language(text: str | None, profiles: Profiles, letters: np.ndarray) -> tuple[str, float]:
    """The language whose profile is nearest and a score from 0 (shares
    nothing with it) to 1 (same ranks); ``und`` and 0 without a letter."""
    grams, counts = ngram_counts(text or "", letters)
    if not len(grams) or not profiles.languages:
        return "und", 0.0
    top = grams[np.argsort(-counts, kind="stable")[: profiles.length]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    known = profiles.grams[at] == top
    theirs = profiles.ranks[at[known]]
    apart = np.abs(theirs - np.flatnonzero(known)[:, None])
    apart[theirs == profiles.length] = profiles.length
    total = apart.sum(axis=0) + profiles.length * int((~known).sum())
    best = int(total.argmin())
    return profiles.languages[best], 1.0 - float(total[best]) / (profiles.length * len(top))


def identify_language(text: Column | str, profiles: Profiles) -> Column:
    """struct<lang, score> for a text column."""

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        letters = letter_table()
        found = [nearest_language(t.as_py(), profiles, letters) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)
