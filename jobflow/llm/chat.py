r"""Chat transcripts as one training text with a loss mask.

A turn becomes ``<turn ROLE>TEXT</turn>`` and a line end. Within roles and
texts a backslash goes before every ``\``, ``<`` and ``>``, so nothing a user
writes reads as a marker and everything can be read back. The mask marks the
assistant's texts, without their markers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SHUT, CLOSE = (np.frombuffer(s, dtype=np.uint8) for s in (b"<turn ", b">", b"</turn>\n"))
ESCAPE = ord("\\")
CONTROL = np.isin(np.arange(256), list(b"\\<>"))
TURN = r"<turn ((?:[^\\<>]+|\\.)*+)>((?:[^\\<>]+|\\.)*+)</turn>\n"
CHUNK_BYTES = 1 << 27


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its values."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class _Escaped:
    """Values to be written with their control characters escaped."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = _buffer(column)
        self.control = CONTROL[self.data]
        self.added = np.concatenate(([0], np.cumsum(self.control)))
        self.lengths = np.diff(self.offsets) + np.diff(self.added[self.offsets])

    def scatter(self, out: np.ndarray, starts: np.ndarray) -> None:
        shift = starts - self.offsets[:-1] - self.added[self.offsets[:-1]]
        at = np.repeat(shift, np.diff(self.offsets)) + np.arange(len(self.data)) + self.added[1:]
        out[at] = self.data
        out[at[self.control] - 1] = ESCAPE


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted texts and loss spans of conversations given as lists of
    (turn, role, text), all written into one buffer."""
    flat = turns.flatten()
    roles, texts = (_Escaped(flat.field(name).fill_null("")) for name in ("role", "text"))
    lengths = len(OPEN) + roles.lengths + len(SHUT) + texts.lengths + len(CLOSE)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    role_at = starts[:-1] + len(OPEN)
    shut_at = role_at + roles.lengths
    text_at = shut_at + len(SHUT)
    text_end = text_at + texts.lengths
    out = np.empty(int(starts[-1]), dtype=np.uint8)
    for mark, at in ((OPEN, starts[:-1]), (SHUT, shut_at), (CLOSE, text_end)):
        out[at[:, None] + np.arange(len(mark))] = mark
    roles.scatter(out, role_at)
    texts.scatter(out, text_at)

    counts = np.fromiter((0 if t is None else t for t in turns.value_lengths().to_pylist()), dtype=np.int64, count=len(turns))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    formatted = pa.StringArray.from_buffers(len(turns), pa.py_buffer(starts[bounds].astype(np.int32)), pa.py_buffer(out))
    # Spans count characters, from the start of their conversation.
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    conversation = np.repeat(np.arange(len(turns)), counts)
    learned = np.array(flat.field("role").fill_null("").to_pylist(), dtype=object) == "assistant"
    origin = characters[starts[bounds[conversation]]][learned]
    spans = pa.StructArray.from_arrays(
        [pa.array((characters[at[learned]] - origin).astype(np.int32)) for at in (text_at, text_end)], ["start", "end"]
    )
    span_bounds = np.concatenate(([0], np.cumsum(learned)))[bounds].astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(span_bounds), spans)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            formatted, spans = assemble(part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), formatted, spans], ["conv_id", "formatted", "loss"])
            start = stop


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row (conv_id, formatted, loss) for each conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are ordered by turn, null first, then by role and text; repeated
    rows stay. Null roles and texts become empty. ``loss`` lists the spans of
    ``formatted`` (characters, end exclusive) to learn from: the assistant's
    texts in order. A conversation is one value and so has to fit in a task.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 32).cast("long")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"), size.alias("size"))
    return grouped.mapInArrow(_format, f"conv_id {id_type}, formatted string, loss array<struct<start:int,end:int>>")


def read_turns(formatted: Column | str) -> Column:
    """array<struct<role, text>>: the turns of a formatted conversation."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def parse(texts: pa.Array) -> pa.Array:
        turn, plain = re.compile(TURN, re.DOTALL), re.compile(r"\\(.)", re.DOTALL)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([None if t.as_py() is None else [{"role": plain.sub(r"\1", r), "text": plain.sub(r"\1", x)} for r, x in turn.findall(t.as_py())] for t in texts], kind)

    return parse(formatted)


def masked_text(formatted: Column | str, loss: Column | str) -> Column:
    """The text under the loss mask, unescaped, with nothing between spans."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        plain = re.compile(r"\\(.)", re.DOTALL)
        return pa.array([None if t is None else "".join(plain.sub(r"\1", t[s["start"] : s["end"]]) for s in found or []) for t, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return cut(formatted, loss)
