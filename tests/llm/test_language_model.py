"""Language model scores: word statistics recounted, probabilities, learning."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobflow.llm.language_model import VOCABULARY, WIDTH, Network, class_starts, score_documents


@pytest.mark.parametrize("size", [VOCABULARY, class_starts(20_000)[-1]])
def test_probabilities_sum_to_one(size):
    network = Network(np.arange(size)[::-1].astype(float))
    state = np.random.default_rng(1).standard_normal((1, WIDTH)).astype(np.float32)
    found, _ = network.log_likelihood(np.repeat(state, size, axis=0), np.arange(size))
    assert np.exp(found.astype(np.float64)).sum() == pytest.approx(1, abs=1e-4)


def test_state_is_carried_across_windows_and_cleared_between_documents():
    random.seed(3)
    network = Network(np.ones(VOCABULARY))
    documents = [np.array([random.randrange(2, 4000) for _ in range(n)] + [0], dtype=np.int32) for n in (0, 1, 23, 24, 25, 300)]
    together = network.score(documents)
    assert together == pytest.approx([network.score([d])[0] for d in documents], rel=1e-4)


def test_scores(spark):
    random.seed(5)
    follows = {f"w{i}": [f"w{(i * 7 + k) % 60}" for k in range(3)] for i in range(60)}
    rows = []
    for i in range(900):
        text = ["w0"]
        for _ in range(random.randint(5, 120)):
            text.append(random.choice(follows[text[-1]]))
        rows.append((i, " ".join(text) + (f" rare{i} W1" if i % 3 else " once"), i % 5 != 1, "x"))
    rows += [(None, None, False, "x"), (950, "", False, "x"), (951, "unseen words only", False, "x"), (3, rows[3][1], None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean, score string")
    tokens = [(text or "").lower().split() + ["\n"] for _, text, _, _ in rows]
    counts = Counter(w for ws, row in zip(tokens, rows) if row[2] for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((str(row[0]), len(ws), sum(w in counts for w in ws), total, round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws), 4)) for ws, row in zip(tokens, rows))
    found = score_documents(docs, F.col("learn")).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in found) == expected
    held = [r for r in found if not r["training"] and r["n_tokens"] > 10]
    assert sum(r["score"] for r in held) > 0.85 * sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    found = score_documents(docs, F.lit(False)).collect()
    assert len(found) == 2 and all(math.isfinite(r["score"]) and r["n_known"] == 0 for r in found)
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("most", [50, 70_000])
def test_rows_are_summed_by_id(most):
    from jobflow.llm.neural import sum_by_id

    ids = np.array([most, 3, most, 0, 3, 3])
    seen, sums = sum_by_id(np.arange(12, dtype=np.float32).reshape(6, 2), ids)
    assert seen.tolist() == [0, 3, most] and sums.tolist() == [[6, 7], [20, 23], [4, 6]]
    assert len(sum_by_id(np.zeros((0, 2), np.float32), np.array([], int))[0]) == 0
