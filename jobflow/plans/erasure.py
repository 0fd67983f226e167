"""Erasing what is stored about chat users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.config import run_dir
from jobflow.functions.ids import is_valid_user_id
from jobflow.functions.payload import decode_object, is_usable
from jobflow.operators.joins import broadcast_if_small
from jobflow.operators.subscriptions import DECLINED_USER_ID
from jobflow.schemas import REQUEST_SCHEMA
from jobflow.sinks.shared import write_shared
from jobflow.sources.tables import read_table, table_path

# Chats whose users asked for their data to be erased.
DEFAULT_CHATS = (900000007, 1000000003, 1000000004, 1000000009)


def erase_user_data(spark: SparkSession, root: str, chat_ids: tuple[int, ...] = DEFAULT_CHATS, out: str | None = None) -> DataFrame:
    """Write the user tables to the new folder ``out`` without the rows of ``chat_ids``.

    Erased are the rows of these chats, and requests and saved searches that
    name no chat but a personal ID that was used in one of them. Everything
    else is kept as it is, records that can't be decoded included. Returns
    each table's row counts. The tables in ``root`` stay; their owner replaces
    them by those in ``out``.
    """
    out = out or run_dir(spark, "erase_user_data")
    events = read_table(spark, root, "chat_events")
    records = read_table(spark, root, "request_records")
    searches = read_table(spark, root, "saved_searches")
    typed = F.when((F.col("kind") == "text") & is_valid_user_id(F.col("text")), F.col("text"))
    request = F.when(is_usable(F.col("data")), decode_object(F.col("data"), REQUEST_SCHEMA))
    # Each row's chat, and the personal ID that it gives away.
    owned = {
        "chat_events": events.withColumn("owner", F.struct("chat_id", typed.alias("user_id"))),
        "request_records": records.withColumn("owner", request),
        "saved_searches": searches.withColumn("owner", F.struct("chat_id", "user_id")),
    }
    listed = F.coalesce(F.col("owner.chat_id").isin(list(chat_ids)), F.lit(False))
    used = [rows.where(listed).select(F.col("owner.user_id").alias("erased_id")) for rows in owned.values()]
    ids = used[0].unionByName(used[1]).unionByName(used[2]).where(F.col("erased_id") != DECLINED_USER_ID).distinct()
    ids = broadcast_if_small(write_shared(ids, "erased-ids"))

    counts = []
    for name, rows in owned.items():
        kept = rows.where(~listed)
        if name != "chat_events":
            kept = kept.join(ids, F.col("owner.chat_id").isNull() & (F.col("owner.user_id") == F.col("erased_id")), "left_anti")
        kept.drop("owner").write.parquet(table_path(out, name))
        before, after = rows.count(), read_table(spark, out, name).count()
        counts.append((name, before, before - after, after))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_kept long")


ERASE_USER_DATA_SQL = """
WITH chats AS (SELECT unnest([900000007, 1000000003, 1000000004, 1000000009]) AS chat_id),
r AS (SELECT o->>'$.user_id' AS user_id, TRY_CAST(o->>'$.chat_id' AS BIGINT) AS chat_id
      FROM (SELECT CASE WHEN json_valid(j) THEN CASE WHEN json_type(j) = 'OBJECT' THEN j END END AS o
            FROM (SELECT try(decode(data)) AS j FROM request_records))),
ids AS (
  SELECT user_id FROM r JOIN chats USING (chat_id) WHERE user_id <> '0'
  UNION SELECT user_id FROM saved_searches JOIN chats USING (chat_id) WHERE user_id <> '0'
  UNION SELECT text FROM chat_events JOIN chats USING (chat_id)
        WHERE kind = 'text' AND regexp_full_match(text, '[0-9]{9}')
          AND list_sum([CASE WHEN i % 2 = 1 THEN CAST(text[i] AS INTEGER)
                             ELSE CAST(text[i] AS INTEGER) * 2 - CASE WHEN text[i] > '4' THEN 9 ELSE 0 END END
                        FOR i IN range(1, 10)]) % 10 = 0),
t AS (
  SELECT 'chat_events' AS table_name, chat_id IN (FROM chats) AS erased FROM chat_events
  UNION ALL
  SELECT 'request_records', chat_id IN (FROM chats) OR (chat_id IS NULL AND user_id IN (FROM ids)) FROM r
  UNION ALL
  SELECT 'saved_searches', chat_id IN (FROM chats) OR (chat_id IS NULL AND user_id IN (FROM ids)) FROM saved_searches)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(*) - count(*) FILTER (erased) AS rows_kept
FROM t GROUP BY table_name
"""
