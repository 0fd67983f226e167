"""Routing assembled requests to the search and subscription streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.functions.records import encode_json, partition_key, to_bytes
from jobflow.operators.subscriptions import DECLINED_USER_ID
from jobflow.sinks.outbox import write_batch, write_records

SEARCH = "search"
SUBSCRIPTION = "subscription"
REQUEST_COLUMNS = ["chat_id", "completed_seq", "name", "user_id", "description", "location", "employment_type"]


def route(requests: DataFrame, copies: int = 1) -> DataFrame:
    """``copies`` search rows per request (copy 1..copies) plus one subscription
    row for users who did not decline updates (user_id other than '0').

    Each request is expanded by one explode of its destinations, so the
    requests are computed once however many outputs they feed.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    search = F.transform(
        F.sequence(F.lit(1), F.lit(copies)), lambda n: F.struct(F.lit(SEARCH).alias("target"), n.alias("copy"))
    )
    subscribes = F.col("user_id").isNull() | (F.col("user_id") != F.lit(DECLINED_USER_ID))
    subscription = F.when(
        subscribes, F.array(F.struct(F.lit(SUBSCRIPTION).alias("target"), F.lit(1).alias("copy")))
    ).otherwise(F.array().cast("array<struct<target:string,copy:int>>"))
    routed = requests.select(F.explode(F.concat(search, subscription)).alias("to"), *REQUEST_COLUMNS)
    return routed.select(F.col("to.target").alias("target"), F.col("to.copy").alias("copy"), *REQUEST_COLUMNS)


def write_routes(routes: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write search copies as request records and subscriptions as rows, per batch.

    The routes themselves are stored first and returned. Each output goes to
    the batch's own folder, so a retried batch writes nothing twice.
    """
    routes = write_batch(routes, f"{path}/routes", batch_id)
    searches = routes.where(F.col("target") == F.lit(SEARCH))
    payload = to_bytes(encode_json("name", "user_id", "location", "employment_type", "description", "chat_id"))
    records = searches.select("completed_seq", "copy", payload.alias("data")).withColumn("partition_key", partition_key(F.col("data")))
    write_records(records, f"{path}/requests", batch_id)
    write_batch(routes.where(F.col("target") == F.lit(SUBSCRIPTION)).drop("target", "copy"), f"{path}/subscriptions", batch_id)
    return routes
