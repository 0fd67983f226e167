"""SentencePiece encoding and decoding for BPE models with byte fallback.

Such a model joins two neighbouring pieces whenever the text of both is a piece
itself, the best scored first. Encoding a word takes the longest piece at each
position instead. A sequence of pieces equals the result of merging exactly if
merging the text of every two neighbours gives these two again, so a piece that
fails this gives way to its next shorter prefix, and a position from which
nothing fits is marked and never tried again. The work grows with the length of
the word, however long it is.
"""

from __future__ import annotations

import codecs
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
# Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NEVER = float("inf")
CACHED_WORDS = 400_000
CACHED_PAIRS = 500_000
# Characters encoded at a time and rows decoded at a time, so that no step
# holds the results of a whole input batch of long texts.
CHUNK_CHARS = 1 << 20
CHUNK_ROWS = 500


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, message[at : at + size]
            at += size


class PieceBpe:
    """Encoder and decoder for the bytes of a model file.

    The model has to leave texts as they are but for a space put before them,
    as models with byte fallback usually do.
    """

    def __init__(self, model: bytes):
        import ahocorasick

        pieces = [dict(message_fields(value)) for field, value in message_fields(model) if field == 1]
        rules = dict(message_fields(next(value for field, value in message_fields(model) if field == 3)))
        if rules.get(2) or rules.get(4, 1) or not rules.get(3, 1):
            raise ValueError("the model changes texts before encoding them, which this encoder doesn't")
        self.pieces = [piece[1].decode() for piece in pieces]
        kinds = [piece.get(3, NORMAL) for piece in pieces]
        if not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(kinds) or kinds.count(BYTE) != 256:
            raise ValueError("the model has other pieces than plain, control and byte pieces")
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i, kind in enumerate(kinds) if kind == BYTE}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if kinds[i] == NORMAL}
        self.cost = {piece: -struct.unpack("<f", pieces[i].get(2, bytes(4)))[0] for piece, i in self.ids.items()}
        self.control = {i for i, kind in enumerate(kinds) if kind == CONTROL}
        self.decoded = [(UNKNOWN_TEXT if kind == UNKNOWN else piece.replace(SPACE, " ")).encode() for piece, kind in zip(self.pieces, kinds)]
        for byte, i in self.bytes.items():
            self.decoded[i] = bytes([byte])

        # Only pieces that merging can reach take part.
        reached = {piece: i for piece, i in self.ids.items() if self.merge(piece) == [i]}
        self.prefix = [-1] * len(pieces)
        self.matches = ahocorasick.Automaton()
        for piece, i in reached.items():
            self.matches.add_word(piece, i)
            self.prefix[i] = next((reached[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reached), -1)
        self.matches.make_automaton()
        # Where no piece holds a space after other characters, or a line end beside
        # them, no merge crosses these places, and words are encoded by themselves.
        apart = "".join(c for c in "\n\t" if not any(c in piece for piece in self.ids))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            self.words = lambda text: [text]
        else:
            self.words = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[{apart}{SPACE}]").findall
        self.known = {piece for piece in self.ids if len(piece) == 1}
        self.size = [len(piece) for piece in self.pieces]
        self.reach = max(map(len, self.ids))
        self.cache: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of a short text by merging step by step: the best piece first, of
        equals the left one."""
        parts, cost = list(text), self.cost.get
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], NEVER)
        return [self.ids[part] for part in parts]

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the text of two pieces gives these pieces again."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            found = self.pairs[a, b] = self.merge(self.pieces[a] + self.pieces[b]) == [a, b]
        return found

    def backtrack(self, word: str) -> list[int]:
        """Ids of a word whose characters are all pieces."""
        found = [piece for _, piece in self.matches.iter_long(word)]
        if all(map(self.compatible, found, found[1:])):
            return found  # the longest pieces fit as they are
        size, reach = self.size, self.reach
        failed = bytearray(len(word) // 8 + 1)  # one bit for each position
        at, piece, found = 0, found[0], []
        while True:
            end = at + size[piece]
            if not failed[end >> 3] >> (end & 7) & 1 and (not found or self.compatible(found[-1], piece)):
                found.append(piece)
                if end == len(word):
                    return found
                at, piece = end, next(self.matches.iter_long(word[end : end + reach]))[1]
            elif self.prefix[piece] >= 0:
                piece = self.prefix[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= size[piece]

    def learn(self, word: str) -> bytes:
        """The packed ids of a word. Characters outside the model become their bytes."""
        if self.known.issuperset(word):
            return array("i", self.backtrack(word)).tobytes()
        ids = []
        for known, part in groupby(word, self.known.__contains__):
            part = "".join(part)
            ids += self.backtrack(part) if known else [self.bytes[byte] for byte in part.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as 32-bit integers."""
        if not text:
            return b""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        words = self.words(SPACE + text.replace(" ", SPACE))
        for word in set(words).difference(self.cache):
            self.cache[word] = self.learn(word)
        return b"".join(map(self.cache.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts before it."""
        # Bytes with a control piece between them don't make up one character.
        runs = (map(self.decoded.__getitem__, run) for hidden, run in groupby(ids, self.control.__contains__) if not hidden)
        text = "".join(as_text(b"".join(run)) for run in runs)
        first = next((i for i in ids if i not in self.control), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


def as_text(data: bytes) -> str:
    """UTF-8 text; each byte that is not part of it becomes a replacement character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        codecs.register_error("each-byte", lambda error: ("\ufffd", error.start + 1))
        return data.decode(errors="each-byte")


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """The model file at ``path`` on this machine, sent to every executor once."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoder(model: Broadcast) -> PieceBpe:
    """The encoder of a model, built once in each Python worker."""
    if not hasattr(model, "_piece_bpe"):
        model._piece_bpe = PieceBpe(model.value)
    return model._piece_bpe


def encode_pieces(docs: DataFrame, model: Broadcast, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``: the piece ids of each text as an array.

    Whole texts are encoded, without begin or end ids; a null text counts as an
    empty one and has no ids. A column of the same name is replaced.
    """

    def lists(packed: list[bytes]) -> pa.Array:
        stops = pa.array(accumulate((len(ids) // 4 for ids in packed), initial=0), pa.int32())
        return pa.ListArray.from_arrays(stops, pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _encoder(model)
        for texts in batches:
            group, size = [], 0
            for text in texts:
                text = text.as_py() or ""
                group.append(bpe.encode(text))
                size += len(text)
                if size > CHUNK_CHARS:
                    yield lists(group)
                    group, size = [], 0
            yield lists(group)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(ids_col, F.arrow_udf(encode, "array<int>")(F.col(f"`{text_col}`")))


def decode_pieces(ids: Column | str, model: Broadcast) -> Column:
    """The text that an array of piece ids stands for; null for null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _encoder(model)
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                rows = batch[start : start + CHUNK_ROWS]
                yield pa.array([bpe.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in rows], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(ids)
