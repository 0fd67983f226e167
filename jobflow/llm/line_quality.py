"""Quality rules on repeated text, inside a document and across a host.

A line that many different documents of one host carry is boilerplate. Lines
are normalised and hashed, the distinct documents of each are counted per
host, lines in more than a share of the host's texts are removed, and documents of which too little is
left are rejected, as are very short ones and those that mostly repeat
themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.sinks.shared import write_shared
from jobflow.operators.joins import broadcast_if_small

SPACES = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
# Letters in lower case and digits as 0, so that dates and counters don't tell lines apart.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    ids = defaultdict(count().__next__)
    codes = np.fromiter((ids[w] for w in words), dtype=np.int64, count=len(words))
    pairs = np.unique(codes[:-1] * len(ids) + codes[1:], return_inverse=True)[1] if len(ids) > 1 << 20 else codes[:-1] * len(ids) + codes[1:]
    windows = pairs[:-1] * len(ids) + codes[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= starts
    return int(covered.sum())


def text_measures(text: str) -> tuple[int, int, int, int, int, list[int], list[int]]:
    """Words, characters in words, symbols, repeated lines, repeated window
    words, and the hash and word count of each distinct normalised line."""
    words = text.encode().split()
    seen, repeats, lines = set(), 0, {}
    for line in text.split("\n"):
        parts = line.encode().translate(NORMAL).split()
        if parts:
            repeats += line in seen
            seen.add(line)
            key = xxhash.xxh3_64_intdigest(b" ".join(parts)) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(parts)
    word_chars = len(text) - sum(map(text.count, SPACES))
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), repeats, repeated_window_words(words), list(lines), list(lines.values())


MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int64()), pa.list_(pa.int32())]
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(2)]
        found = list(zip(*map(text_measures, texts))) or [()] * 7
        digest = pa.array([xxhash.xxh3_64_intdigest(t.encode()) - (1 << 63) for t in texts], pa.int64())
        columns = [batch.column(0), batch.column(1), digest, *(pa.array(list(x), kind) for x, kind in zip(found, kinds))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", "content", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines", "line_words"])


def quality_verdicts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    max_documents: int = 5, max_share: float = 0.01, min_left: float = 0.3, min_words: int = 50, max_repeat: float = 0.5,
) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, removed_words (words in lines that more than
    ``max_share`` of the host's different texts carry, and more than
    ``max_documents`` of them; exact copies count once), base_failed (fewer than ``min_words`` words or a larger share than
    ``max_repeat`` in repeated windows) and kept (not base_failed, and at
    least ``min_left`` of the words left). Null texts have no words; rows
    with a null host share one host. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{host_col}`").cast("string").alias("host"), F.col(f"`{text_col}`").alias("text"))
    schema = f"doc_id {id_type}, host string, content bigint, {MEASURES}, lines array<bigint>, line_words array<int>"
    measured = write_shared(texts.mapInArrow(_measure, schema).withColumn("row", F.monotonically_increasing_id()), "line-measures")
    host = F.coalesce(F.concat(F.lit("h"), "host"), F.lit(""))
    lines = measured.select("row", "content", host.alias("at"), F.inline(F.arrays_zip("lines", "line_words"))).withColumnRenamed("lines", "line")
    hosts = write_shared(measured.groupBy(host.alias("at")).agg(F.count_distinct("content").alias("n_texts")), "host-sizes")
    common = lines.groupBy("at", "line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > max_documents)
    common = common.join(broadcast_if_small(hosts), "at").where(F.col("n") > max_share * F.col("n_texts")).select("at", "line")
    common = broadcast_if_small(write_shared(common, "common-lines"))
    removed = lines.join(common, ["at", "line"]).groupBy("row").agg(F.sum("line_words").alias("removed_words"))
    result = measured.drop("lines", "line_words").join(removed, "row", "left").withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("bigint"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    result = result.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("n_words") - F.col("removed_words") >= min_left * F.col("n_words"))
    return result.withColumn("kept", kept).drop("row", "host", "content")
