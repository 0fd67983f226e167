"""Every pipeline stage on odd rows, and the whole pipeline on small tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES

# Extra columns have names that the stages use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, fp string, size int, blob string, toxic string, id int, findings int"


@pytest.fixture(scope="module")
def docs(spark):
    random.seed(12)
    words = [f"word{i}" for i in range(900)]
    texts = [" ".join(random.choices(words, k=60)) for _ in range(30)]
    # Made up: a credential for the secrets stage.
    texts += [texts[0], texts[0].upper(), "password = hunter2222 " + texts[1], "", None, " ", "w " * 100_000]
    rows = [(i, t, None, random.choice(["a", "b", None]), len(t or ""), "x", 1, "y", "z", 2, 3) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], "en", "a", None, None, None, None, None, None, None), (None,) * 11]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage(spark, sf001, docs, name, stage):
    found = stage(spark, docs, sf001)
    if (name, stage) != STAGES[-1]:
        assert found.columns == docs.columns and found.dtypes == docs.dtypes
    assert found.count() > 0
    assert stage(spark, docs.limit(0), sf001).collect() == []


def test_near_duplicates_keep_one_of_each_group(spark, sf001, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    texts = [r["text"] for r in kept.select("text").collect()]
    lowered = [(t or "").lower().strip() for t in texts]
    assert len(lowered) == len(set(lowered))
    assert {(r["text"] or "").lower().strip() for r in docs.collect()} == set(lowered)


def test_secrets_are_masked(spark, sf001, docs):
    found = corpus_pipeline.mask_secrets(spark, docs, sf001)
    assert found.count() == docs.count()
    masked = found.where(F.col("text").contains("[SECRET]")).collect()
    assert len(masked) == 1 and "hunter2222" not in masked[0]["text"] and masked[0]["n_chars"] == len(masked[0]["text"])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mask_secrets])
def test_stages_do_not_depend_on_how_files_are_split(spark, sf001, tmp_path, stage):
    """Made-up texts, a third of them with a credential and a third of them copies,
    read again with another number of cores before the result is computed."""
    words = [f"word{i}" for i in range(900)]
    pick = random.Random(3)
    texts = [" ".join(pick.choices(words, k=40)) for _ in range(200)]
    rows = [(i, texts[i % 200] + (f" password = hunter{i % 200:04}" if i % 3 == 0 else "")) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(24).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
        found = stage(spark, spark.read.parquet(f"{tmp_path}/docs"), sf001)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "11")
        kept = [r["text"] for r in found.collect()]
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        if before:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)
    if stage is corpus_pipeline.mask_secrets:
        # The key of the pair belongs to the found span.
        assert sorted(kept) == sorted(text.partition("password")[0] + "[SECRET]" if "password" in text else text for _, text in rows)
    else:
        assert {" ".join(text.split()[:40]) for text in kept} == set(texts)
        assert len(kept) < 600 and len(kept) == len(set(kept))


def test_mixing_meets_targets_without_ids(spark, sf001):
    """Sources of one size whose ids are all null or all the same, weighted 5 to 2 to 1."""
    rows = [(None if source == "c" else 7, f"{source} text {i}", source) for source in "abc" for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = dict(corpus_pipeline.mix_sources(spark, docs, sf001).groupBy("source").count().collect())
    assert found == {source: pytest.approx(1200 * weight / 8, abs=1) for source, weight in zip("abc", (5, 2, 1))}


def test_whole_pipeline(spark, sf001):
    found = corpus_pipeline.run(spark, sf001)
    assert "text" not in found.columns and {"doc_id", "token_ids", "n_tokens"} <= set(found.columns)
    assert found.where("n_tokens > 0").count() > 50
