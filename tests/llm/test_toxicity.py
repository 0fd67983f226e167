"""The toxicity network on made-up texts, and how its windows cover texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobflow.llm.toxicity import WINDOW, Classifier, _words, toxicity, train_toxicity, window_starts
from jobflow.sources.tables import read_table


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 96, 1000])
def test_windows_cover_every_word_and_overlap(n):
    starts = window_starts(n)
    assert starts[0] == 0 and starts[-1] + WINDOW >= n
    assert all(0 < b - a < WINDOW for a, b in zip(starts, starts[1:]))


def test_gradients_agree_with_differences():
    random.seed(0)
    model = Classifier([b"a", b"b"])
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    words = [b"a", b"b", b"unknown"]
    rows = np.array([[0, 1], [2, 0], [1, 0], [0, 0]])
    present = np.array([[1, 1], [1, 1], [1, 0], [1, 0]], dtype=np.float64)
    labels, weight = np.array([1.0, 0.0]), np.ones(2)

    def loss():
        gates = (model.vectors(words)[0] @ model.weights["gates"] + model.weights["gate_bias"])[rows]
        logits = model.forward(gates, present)[0]
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    found = model.gradients(rows, present, labels, weight, words)
    for name, place in [("gates", (3, 5)), ("forward", (1, 9)), ("backward", (2, 17)), ("attention", 4), ("output", 11), ("bias", 0), ("word", (2, 3)), ("gate_bias", 20)]:
        weights, step = model.weights[name], 0.02
        before = weights[place]
        weights[place] = before + step
        high = loss()
        weights[place] = before - step
        low = loss()
        weights[place] = before
        assert found[name][place] == pytest.approx((high - low) / (2 * step), rel=0.02, abs=2e-5), name


@pytest.fixture(scope="module")
def examples():
    # Made up: a few words stand for insults.
    random.seed(3)
    plain, insults = [f"word{i}" for i in range(300)], ["grumblefink", "snotwick", "dullbrain"]
    rows = []
    for i in range(400):
        text = random.choices(plain, k=random.randint(20, 200))
        if i % 4 == 0:
            for _ in range(1 + len(text) // 40):
                text.insert(random.randrange(len(text)), random.choice(insults))
        rows.append((i, " ".join(text), int(i % 4 == 0), "x"))
    return rows


def test_learns_and_scores_whole_texts(spark, examples):
    docs = spark.createDataFrame(examples, "doc_id bigint, text string, toxic int, label string")
    labels = docs.where("doc_id % 5 != 1").select("doc_id", "toxic", F.lit("clash").alias("text"))
    labels = labels.union(labels.where("doc_id = 0")).union(spark.createDataFrame([(None, 1, ""), (2, None, "")], labels.schema))
    model = train_toxicity(docs, labels)
    scored = docs.where("doc_id % 5 = 1").select("toxic", toxicity("text", model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) > 0.9
    # An insult at the end of a very long text still counts.
    calm = " ".join(t for _, t, toxic, _ in examples if not toxic) * 3
    texts = spark.createDataFrame([(calm,), (calm + " snotwick dullbrain grumblefink snotwick",), (None,), ("",)], "text string")
    first, second, none, empty = (r[0] for r in texts.select(toxicity("text", model)).collect())
    assert second > first and none == empty and 0 <= none <= 1


@pytest.mark.parametrize("rows", [[], [(1, "some text", 0)], [(1, None, 1), (2, "", 0)]])
def test_little_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity(docs, docs)
    other = spark.createDataFrame([("any",), (None,)], "text string")
    assert all(0 <= r[0] <= 1 for r in other.select(toxicity("text", model)).collect())
    assert other.limit(0).select(toxicity("text", model)).collect() == []


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, labels.where(~held))
    found = docs.join(labels.where(held & F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id")
    rows = found.select("toxic", toxicity("text", model).alias("score")).collect()
    toxic, clean = ([r["score"] >= 0.3 for r in rows if r["toxic"] == label] for label in (1, 0))
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.04
