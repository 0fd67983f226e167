"""Rank-order profiles: n-gram counts, held-out accuracy and odd texts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from jobflow.llm import language_id
from jobflow.llm.language_id import identify_language, learn_profiles, letter_table, ngram_counts
from jobflow.sources.tables import read_table


def plain_counts(text):
    codes = [1, *(ord(c) if c.isalpha() else 1 for c in text.lower()), 1]
    grams = Counter(c for c in codes if c != 1)
    grams.update(a << 21 | b for a, b in zip(codes, codes[1:]) if (a, b) != (1, 1))
    grams.update(a << 42 | b << 21 | c for a, b, c in zip(codes, codes[1:], codes[2:]) if b != 1)
    return grams


def test_counts_do_not_depend_on_blocks(monkeypatch):
    letters, text = letter_table(), "Één tekst, 😀 met 12 woorden\nß " * 40
    expected = plain_counts(text)
    for block in (3, 17, 1 << 20):
        monkeypatch.setattr(language_id, "BLOCK", block)
        grams, counts = ngram_counts(text, letters)
        assert dict(zip(grams.tolist(), counts.tolist())) == expected


def test_held_out_accuracy_and_odd_texts(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    profiles = learn_profiles(docs.where(~held))
    rows = docs.where(held & F.col("lang").isNotNull() & (F.length("text") > 50)).select("lang", identify_language("text", profiles).alias("found")).collect()
    assert np.mean([r["lang"] == r["found"]["lang"] for r in rows]) > 0.97
    texts = spark.createDataFrame([(None,), ("",), ("12 -- 😀",), ("a",)], "text string")
    found = [r[0] for r in texts.select(identify_language("text", profiles)).collect()]
    assert [f["lang"] for f in found[:3]] == ["und"] * 3 and found[3]["lang"] in profiles.languages
    assert all(0 <= f["score"] <= 1 for f in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(None, "en"), ("text", None)], "text string, lang string")
    for rows in (docs, docs.limit(0)):
        profiles = learn_profiles(rows)
        assert [r[0]["lang"] for r in docs.select(identify_language("text", profiles)).collect()] == ["und", "und"]
