"""Streaming jobs: equal to SQL or to their batch form, and restarts add nothing."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from jobflow.sinks.outbox import write_batch
from jobflow.sources.tables import read_table
from jobflow.streaming.dialogue import start_assemble
from tests.oracle import as_multiset


def _split_copy(spark, root, table, parts, folder):
    """Copy a table into ``parts`` files, written one after another in seq order,
    so a stream reading one file per trigger sees the rows in seq order."""
    import time

    df = read_table(spark, root, table)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * step
        df.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")
        time.sleep(0.05)
    return f"{folder}/{table}"


def test_clean_payload_keeps_the_posting_fields(spark):
    from jobflow.schemas import CLEAN_POSTING_FIELDS
    from jobflow.streaming.scrape import clean_payload

    criteria = "array(named_struct('key', 'city', 'value', 'scraped'), named_struct('key', 'Seniority level', 'value', 'Mid'))"
    row = spark.range(1).select(F.lit(1).alias("seq"), F.lit(None).alias("arrival_ts"), *[F.lit(f"own {f}").alias(f) for f in CLEAN_POSTING_FIELDS], F.expr(criteria).alias("criteria"))
    found = json.loads(clean_payload(row).first()["json"])
    assert found["city"] == "own city" and found["Seniority level"] == "Mid"


@pytest.mark.parametrize("idle_timeout", [None, 1])
def test_assemble_stream_idle_timeout_drops_unfinished_dialogues(spark, idle_timeout):
    import datetime as dt

    # Made-up chat events: chat 1 stops half way, chat 2 sends something
    # else, then chat 1 comes back with its last two answers.
    t0 = dt.datetime(2026, 5, 1, 12, 0)
    files = [
        [(1, 1, "start", "/start"), (1, 2, "callback", "cb_yes"), (1, 3, "text", "000000000"), (1, 4, "text", "forklift")],
        [(2, 5, "start", "/start")],
        [(1, 6, "text", "Port Av"), (1, 7, "text", "Full-time")],
    ]
    folder = tempfile.mkdtemp(prefix="jobflow-timeout-")
    schema = "chat_id bigint, seq bigint, ts timestamp, kind string, text string"
    for rows in files:
        df = spark.createDataFrame([(c, s, t0 + dt.timedelta(minutes=s), k, x) for c, s, k, x in rows], schema)
        df.coalesce(1).write.mode("append").parquet(f"{folder}/events")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/events")
    # One file per micro-batch, a second apart, so chat 1 is idle for a batch.
    # Timeouts make the query run batches without data too, so it is stopped
    # once the batches that carried all seven events have finished.
    import time

    query = start_assemble(stream, f"{folder}/out", f"{folder}/ck", idle_timeout=idle_timeout, interval="1 second")
    try:
        deadline = time.time() + 180
        while sum(p["numInputRows"] for p in query.recentProgress) < 7 and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    got = [tuple(r) for r in spark.read.parquet(f"{folder}/out").drop("batch_id").collect()]
    if idle_timeout is None:
        assert got == [(1, 7, None, "000000000", "forklift", "Port Av", "Full-time")]
    else:
        assert got == []


def test_idle_timeout_is_refused_with_available_now(spark):
    stream = spark.readStream.schema("chat_id bigint, seq bigint, ts timestamp, kind string, text string").parquet(
        tempfile.mkdtemp(prefix="jobflow-empty-")
    )
    with pytest.raises(ValueError):
        start_assemble(stream, "unused", "unused", available_now=True, idle_timeout=1000)


def test_answers_that_repeat_postings_are_stored_small(spark):
    folder = tempfile.mkdtemp(prefix="jobflow-batch-")
    posting = F.concat(F.lit("@Forklift operator https://jobs.example/"), F.sha2(F.expr("string(id div 500)"), 256))
    answers = spark.range(0, 50_000, 1, 1).select(F.concat(F.expr("string(id % 500 + 100000)"), posting).alias("answer"))
    stored = write_batch(answers, folder, 0)
    assert as_multiset(stored.collect()) == as_multiset(answers.collect())
    assert sum(os.path.getsize(os.path.join(at, file)) for at, _, files in os.walk(folder) for file in files) < 250_000
