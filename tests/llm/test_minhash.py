"""One-permutation MinHash fingerprints against exact set similarity."""

import random

import pytest

from jobflow.llm.minhash import BIN_BITS, BINS, likeness, minhash


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_estimates_follow_the_exact_similarity(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for n in (30, 200, 2000, 20000):
        for kept in (0.0, 0.5, 0.8, 0.95, 1.0):
            for _ in range(6):
                text = random.choices(words, k=n)
                cut = int(n * kept)
                rows.append((" ".join(text), " ".join(text[:cut] + random.choices(words, k=n - cut))))
    table = spark.createDataFrame(rows, "a string, b string")
    found = table.select("a", "b", likeness(minhash("a"), minhash("b")).alias("s")).collect()
    errors = []
    for a, b, estimate in found:
        left, right = shingles(a), shingles(b)
        errors.append(abs(estimate - len(left & right) / len(left | right)))
    assert max(errors) < 0.25 and sum(errors) / len(errors) < 0.02


def test_odd_texts(spark):
    texts = [None, "", "  \n", "one", "ONE ", "one two", "a b c d e", "a b c d e " * 30_000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in table.select(minhash("text")).collect()]
    assert {len(f) for f in found} == {BINS * BIN_BITS // 8}
    assert found[0] == found[1] == found[2] == bytes(len(found[0]))
    assert found[3] == found[4] != found[5]


@pytest.mark.parametrize("a, b, expected", [(None, b"\x00" * 256, None), (b"\x00" * 256, b"\x00" * 256, 1.0), (b"\x00" * 256, b"\x11" * 256, 0.0)])
def test_likeness_of_given_fingerprints(spark, a, b, expected):
    table = spark.createDataFrame([(a, b)], "a binary, b binary")
    assert table.select(likeness("a", "b")).first()[0] == expected
