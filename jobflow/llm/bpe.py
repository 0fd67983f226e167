"""BPE encoding and decoding for vocabularies with word ends.

Each distinct word is encoded once. Greedy longest matching proposes tokens.
A proposal equals the result of merging exactly if each of its tokens encodes
to itself and no merge would cross from one token into the next, and both can
be checked from the merge ranks for many pairs at once. Only words that fail
the check are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 400_000
# Characters encoded at a time, and rows decoded at a time. Results leave in
# batches of this size, so that no step holds a whole input batch of long texts twice.
CHUNK_CHARS = 1 << 20
CHUNK_ROWS = 500


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte: itself where the byte
    is printable in Latin-1, else the next free one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder for a tokenizer file of this kind: NFC and lower case, split
    by a pattern, byte-level symbols, BPE with a word-end suffix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if self.added else None
        self.symbols = byte_symbols()
        self.longest = max(map(len, self.vocab))
        self.tokens = [""] * (max(*self.vocab.values(), *self.added.values()) + 1)
        for token, number in (*self.vocab.items(), *self.added.items()):
            self.tokens[number] = token
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([self.vocab[a] for a, _ in merges])
        right = np.array([self.vocab[b] for _, b in merges])
        merged = np.array([self.vocab[a + b] for a, b in merges])
        self.merges = {pair: (rank, into) for rank, (pair, into) in enumerate(zip(zip(left.tolist(), right.tolist()), merged.tolist()))}
        order = np.argsort(left * len(self.tokens) + right)
        self.pairs, self.pair_ranks = (left * len(self.tokens) + right)[order], order
        # How each token comes about: the rank of its merge and the two parts.
        self.rank = np.full(len(self.tokens), -1)
        self.left, self.right = np.zeros_like(self.rank), np.zeros_like(self.rank)
        self.rank[merged], self.left[merged], self.right[merged] = np.arange(len(merges)), left, right
        ranks = np.arange(len(merges))
        intact = self.compatible(left, right, ranks)
        self.sound = np.ones(len(self.tokens), dtype=bool)
        for token, a, b, ok in zip(merged.tolist(), left.tolist(), right.tolist(), intact.tolist()):
            self.sound[token] = ok and self.sound[a] and self.sound[b]
        self.cache: dict[str, bytes] = {}

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses from token a into the token b after it.

        Goes back in time from the finished tokens, undoing the later of the
        two last merges at the boundary each time. A merge of the two symbols
        that met there happened if it ranks before the merges that took them
        away; of equal merges the left one comes first. ``before`` limits the
        check to merges ranked before it.
        """
        fine = np.ones(len(a), dtype=bool)
        live = np.arange(len(a))
        gone_a = np.full(len(a), NEVER) if before is None else before.copy()
        gone_b = gone_a - (before is not None)
        while len(live):
            keys = a * len(self.tokens) + b
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            crossing = np.where(self.pairs[at] == keys, self.pair_ranks[at], NEVER)
            crosses = (crossing < gone_a) & (crossing <= gone_b) & (crossing != NEVER)
            fine[live[crosses]] = False
            undo_a = self.rank[a] > self.rank[b]
            more = ~crosses & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            gone_a, gone_b = np.where(undo_a, self.rank[a], gone_a)[more], np.where(undo_a, gone_b, self.rank[b])[more]
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            live = live[more]
        return fine

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; the last token carries the word end."""
        get, end, found, at = self.vocab.get, self.end, [], 0
        while True:
            token = get(word[at:] + end) if len(word) - at <= self.longest else None
            if token is not None:
                found.append(token)
                return found
            for stop in range(min(len(word) - 1, at + self.longest), at, -1):
                token = get(word[at:stop])
                if token is not None:
                    break
            found.append(token)
            at = stop

    def merge(self, word: str) -> list[int]:
        """Exact BPE: always apply the first merge in rank, leftmost first."""
        parts = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        after, ahead = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(*self.merges[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
        queue = [(rank, i, into, pair) for rank, into, i, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, i, into, pair = heapq.heappop(queue)
            j = after[i]
            if j >= len(parts) or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = into, -1
            after[i] = after[j]
            if after[i] < len(parts):
                ahead[after[i]] = i
            for first in (ahead[i], i):
                if first >= 0 and after[first] < len(parts):
                    pair = parts[first], parts[after[first]]
                    if pair in self.merges:
                        rank, into = self.merges[pair]
                        heapq.heappush(queue, (rank, first, into, pair))
        return [p for p in parts if p >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words into the cache, as little-endian 32-bit ids."""
        spelled = [w if w.isascii() and w.isprintable() else "".join(map(self.symbols.__getitem__, w.encode())) for w in words]
        proposals = [self.propose(w) for w in spelled]
        lengths = np.fromiter(map(len, proposals), dtype=np.int64, count=len(words))
        flat = np.fromiter((t for p in proposals for t in p), dtype=np.int64, count=int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        failed = np.zeros(len(words), dtype=bool)
        failed[owner[~self.sound[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        kinds, which = np.unique(flat[inner] * len(self.tokens) + flat[inner + 1], return_inverse=True)
        failed[owner[inner[~self.compatible(kinds // len(self.tokens), kinds % len(self.tokens))[which]]]] = True
        packed, stops = flat.astype("<u4").tobytes(), (4 * np.cumsum(lengths)).tolist()
        for word, spelling, start, stop, wrong in zip(words, spelled, [0, *stops], stops, failed.tolist()):
            self.cache[word] = np.array(self.merge(spelling), dtype="<u4").tobytes() if wrong else packed[start:stop]

    def pieces(self, text: str) -> list[str]:
        """The words of a text; added tokens stand for themselves."""
        if self.split_added and any(t in text for t in self.added):
            parts = self.split_added(text)
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.pieces(part))]
        if not text.isascii():
            # Lower case letter by letter, so a final sigma isn't special.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.words(text.lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        for token, number in self.added.items():
            self.cache[token] = np.array([number], dtype="<u4").tobytes()
        split = [self.pieces(t) for t in texts]
        self.learn(list({w for words in split for w in words}.difference(self.cache)))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings joined by spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``ids_col``: each text's token ids, packed as
    little-endian unsigned 32-bit integers.

    Whole texts are encoded, a null text as an empty one. A column of the
    same name is replaced.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(definition)
        for texts in batches:
            group, size = [], 0
            for text in texts:
                group.append(text.as_py() or "")
                size += len(group[-1])
                if size > CHUNK_CHARS:
                    yield pa.array(bpe.encode(group), pa.binary())
                    group, size = [], 0
            yield pa.array(bpe.encode(group), pa.binary())

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(ids_col, F.arrow_udf(encode, "binary")(F.col(f"`{text_col}`")))


def decode_ids(ids: Column | str, definition: str) -> Column:
    """The text that packed token ids decode to; null for null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(definition)
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                rows = batch[start : start + CHUNK_ROWS]
                yield pa.array([None if r.as_py() is None else bpe.decode(r.as_py()) for r in rows], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(ids)
