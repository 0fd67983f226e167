"""Source targets against step-by-step sharing, and the sampled mixture."""

import random

import pytest
from pyspark.sql import functions as F

from jobflow.llm.mixing import mix, mixing_plan, source_targets, word_count


def shared_targets(sizes, weights, most):
    """Share by weight, fix the sources above their limit, share again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, found = float(sum(sizes.values())), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        for s in above or open_:
            found[s] = most * sizes[s] if above else left * weight[s] / total
        left -= sum(found[s] for s in above)
        open_ -= above or open_
    return found


@pytest.mark.parametrize("seed", range(8))
def test_targets(spark, seed):
    random.seed(seed)
    sizes = {name: random.choice([0, 1, 10, 1000, 100_000]) for name in ["b", "a", "Z", "é", None, "", "c", "d"][: seed + 1]}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in source_targets(table).collect()}
    expected = shared_targets(sizes, (5, 2, 1), 3)
    assert found == {s: pytest.approx(t) for s, t in expected.items()}


def test_mixture_is_near_its_targets_and_repeatable(spark):
    random.seed(9)
    rows = [(i, random.choice(["hot"] * 6 + ["a", "b", "c", None]), "w " * random.randint(0, 60), 1) for i in range(6000)]
    docs = spark.createDataFrame(rows + rows[:5] + [(None, "a", "w w", 1)], "doc_id bigint, source string, text string, inclusion int")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), "inclusion")
    plan = mixing_plan(sizes.drop("inclusion"))
    mixed = mix(sizes, plan)
    per_source = mixed.groupBy("source").agg(F.sum(F.col("mix_copies") * F.col("size")), F.first("mix_target"), F.max("mix_copies"), F.sum("size"), F.first("mix_source_size")).collect()
    for _, taken, target, copies, size, stored in per_source:
        assert abs(taken - target) <= 60 and copies <= 3 and size == stored
    again = mix(sizes.repartition(7), mixing_plan(sizes.drop("inclusion").repartition(5)))
    order = lambda df: sorted(map(str, df.collect()))
    assert order(mixed) == order(again)


def test_inclusion_is_even(spark):
    """Documents of any size are taken equally often over many seeds."""
    sizes = spark.createDataFrame([(i, "s" if i < 40 else "t", 1 + i % 4) for i in range(60)], "doc_id bigint, source string, size bigint")
    taken = [0] * 60
    for seed in range(25):
        for row in mix(sizes, mixing_plan(sizes, weights=(1, 3), seed=seed), seed=seed).collect():
            taken[row["doc_id"]] += row["mix_copies"]
    small, large = (sum(taken[i] for i in range(40) if i % 4 == k) for k in (0, 3))
    assert 0.6 < small / large < 1.6


def test_words_and_no_rows(spark):
    texts = [("a b\x0bc\td\x85e f",), ("",), (None,), (" \n ",)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(word_count("t")).collect()] == [5, 0, 0, 0]
    empty = spark.createDataFrame([], "doc_id bigint, source string, size bigint")
    assert mix(empty, mixing_plan(empty)).collect() == []
    zero = spark.createDataFrame([(1, None, 0), (2, "a", 0)], empty.schema)
    assert {r["mix_copies"] * r["size"] for r in mix(zero, mixing_plan(zero)).collect()} == {0}
