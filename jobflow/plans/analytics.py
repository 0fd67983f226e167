"""Analytics over the lake and the request stream: sketches, near duplicates
and employment type prediction."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.text import search_key
from jobflow.operators import classify, reposts
from jobflow.operators.reach import daily_reach, reach
from jobflow.operators.requests import dedupe_requests
from jobflow.operators.similarity import near_duplicates
from jobflow.plans.requests import decoded_requests
from jobflow.plans.search import lake_latest_postings
from jobflow.sources.tables import path_exists, read_table

log = logging.getLogger(__name__)

# Relative standard deviation of the HyperLogLog++ distinct counts.
SKETCH_RSD = 0.01


def approx_distinct_postings_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting urls per lower-cased city (HyperLogLog++).

    Sketches merge map-side, so a city holding a large share of the lake
    adds one small sketch per task to the shuffle.
    """
    lake = read_table(spark, root, "lake_postings").where(F.col("city").isNotNull() & F.col("detail_url").isNotNull())
    return lake.groupBy(F.lower("city").alias("city_key")).agg(
        F.approx_count_distinct("detail_url", SKETCH_RSD).cast("double").alias("postings_est")
    )


def approx_distinct_searchers_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct chats per normalised location term."""
    requests = decoded_requests(spark, root).where(F.col("chat_id").isNotNull() & F.col("location").isNotNull())
    return requests.groupBy(search_key(F.col("location")).alias("location_key")).agg(
        F.approx_count_distinct("chat_id", SKETCH_RSD).cast("double").alias("searchers_est")
    )


def approx_top_keywords(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most requested keywords among distinct requests, with their counts.

    Counts are exact (a partial aggregation per keyword) and the top k is a
    bounded top-k, so no task holds more than k rows of the ranking.
    """
    distinct = dedupe_requests(decoded_requests(spark, root, ("seq", "arrival_ts"))).where(F.col("description").isNotNull())
    counts = distinct.groupBy(search_key(F.col("description")).alias("keyword")).agg(
        F.count(F.lit(1)).cast("double").alias("requests_est")
    )
    return counts.orderBy(F.col("requests_est").desc(), F.col("keyword")).limit(k)


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of urls of one company with nearly identical descriptions."""
    lake = read_table(spark, root, "lake_postings").where(
        F.col("detail_url").isNotNull() & F.col("company_name").isNotNull() & F.col("description").isNotNull()
    )
    return near_duplicates(lake)


def group_reposts(spark: SparkSession, root: str) -> DataFrame:
    """The urls under which each job is advertised, also by different companies."""
    return reposts.group_reposts(lake_latest_postings(spark, root))


def infer_employment_type(spark: SparkSession, root: str) -> DataFrame:
    """Predicted employment type for lake urls that never had one.

    The model is trained with 20% of labelled urls held out; the held-out
    accuracy is logged and saved with the model under the shared folder.
    A lake without any employment type gives no predictions.
    """
    labelled, unlabelled = classify.labelled_and_unlabelled(read_table(spark, root, "lake_postings"))
    model, accuracy, majority = classify.train_and_evaluate(labelled)
    if model is None:
        return spark.createDataFrame([], "detail_url string, predicted string")
    folder = run_dir(spark, "infer_employment_type")
    model.write().overwrite().save(f"{folder}/model")
    report = {"heldout_accuracy": accuracy, "majority_share": majority}
    spark.createDataFrame([(json.dumps(report),)], "report string").write.text(f"{folder}/report")
    log.info("employment type model: %s (saved to %s)", report, folder)
    return classify.predict(model, unlabelled)


def active_postings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct postings advertised in the 7, 30 and 90 days up to each day, in all
    and by country, within 5 %.

    The summaries of each lake day are stored below ``out``, one folder for each.
    With the folder of an earlier run only days without one are read, and
    periods are answered from the summaries alone.
    """
    folder = f"{out or run_dir(spark, 'active_postings')}/daily"
    lake = read_table(spark, root, "lake_postings")
    if path_exists(spark, folder):
        known = [row[0] for row in spark.read.parquet(folder).select("ingest_date").distinct().collect()]
        lake = lake.where(~F.col("ingest_date").isin(known))
    daily_reach(lake).repartition("ingest_date").write.mode("append").partitionBy("ingest_date").parquet(folder)
    daily = spark.read.schema("level string, country_code string, urls binary, ingest_date date").parquet(folder)
    last_day = read_table(spark, root, "lake_postings").agg(F.max("ingest_date")).first()[0]
    return reach(daily, last_day)
