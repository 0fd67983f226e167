"""Predicting a posting's employment type from its title and description.

A Spark ML pipeline: words and word pairs of the title and description,
hashed term frequencies, IDF weights and multinomial logistic regression.
Every training step is a distributed aggregation over the labelled
postings (IDF statistics, then one gradient pass per L-BFGS iteration), so
no step gathers the training data in one place. (Naive Bayes on the same
features trains in one pass, but its held-out accuracy swings between 0.75
and 0.83 with the hashing width and table size; logistic regression stays
at 0.80 to 0.81.)
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.config import checkpointed

NUM_FEATURES = 1 << 16
SEED = 7
# Labelled urls, about, that the model is fitted on. Every fitting pass reads
# them, and more of them no longer improve the held-out accuracy.
FIT_URLS = 20_000


def labelled_and_unlabelled(lake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled urls (label, text) and unlabelled urls (text).

    A url's label is its employment_type on the latest ingest_date that has
    one, ties to the smallest text; its text is the title and description of
    its latest row. Unlabelled urls have no row with an employment type.
    """
    rows = lake.where(F.col("detail_url").isNotNull())
    latest_first = F.struct(F.datediff(F.lit("9999-12-31"), F.col("ingest_date")), F.col("employment_type"))
    per_url = rows.groupBy("detail_url").agg(
        F.min_by("employment_type", F.when(F.col("employment_type").isNotNull(), latest_first)).alias("label"),
        F.max_by(F.concat_ws(" ", F.col("title"), F.col("description")), "ingest_date").alias("text"),
        F.count("employment_type").alias("typed"),
    )
    labelled = per_url.where(F.col("typed") > 0).select("detail_url", "label", "text")
    unlabelled = per_url.where(F.col("typed") == 0).select("detail_url", "text")
    return labelled, unlabelled


def untrained_model() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial", maxIter=15, regParam=0.01),
        ]
    )


def with_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_text.transform(scored)


def train_and_evaluate(
    labelled: DataFrame, holdout: float = 0.2, seed: int = SEED, fit_urls: int = FIT_URLS
) -> tuple[PipelineModel | None, float, float]:
    """Hold a random share out and train on about ``fit_urls`` of the rest;
    return the model, its held-out accuracy and the held-out share of the most
    frequent label.

    A held-out url whose label never occurs in training counts as wrong. No
    labelled url at all gives no model.
    """
    # The labelled set comes from an aggregation over the lake; write it once
    # so the split, the fitting passes and the evaluation do not redo it.
    labelled = checkpointed(labelled)
    train, test = labelled.randomSplit([1.0 - holdout, holdout], seed=seed)
    available = train.count()
    if available > fit_urls:
        train = train.sample(fit_urls / available, seed=seed)
    elif available == 0:  # so few urls that all were held out
        train = labelled
        if train.isEmpty():
            return None, 0.0, 0.0
    model = untrained_model().fit(train)
    scored = with_labels(model, model.transform(test))
    correct = scored.where(F.col("predicted") == F.col("label")).count()
    sizes = test.groupBy("label").count().agg(F.sum("count").alias("n"), F.max("count").alias("top")).first()
    n = sizes["n"] or 0
    if n == 0:
        return model, 0.0, 0.0
    return model, correct / n, sizes["top"] / n


def predict(model: PipelineModel, unlabelled: DataFrame) -> DataFrame:
    """The predicted label of every unlabelled url."""
    known = model.stages[0].labels[0]
    return with_labels(model, model.transform(unlabelled.withColumn("label", F.lit(known)))).select(
        "detail_url", "predicted"
    )
