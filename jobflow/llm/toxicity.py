"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words. A word enters the network as
the sum of a vector of its own and the mean vector of its letter triples, so
that unknown spellings still say something. Two recurrent layers read each
window from both ends, attention weighs the positions, and a logistic output
scores the window. The document's score is a calibrated function of its
highest and its mean window, over all of its windows.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.llm.neural import Adam, gru_backward, gru_forward, sum_rows

WINDOW, STRIDE = 64, 32
WIDTH, INPUT = 8, 16
TRIPLES = 1 << 12
KNOWN_WORDS = 30_000
BLOCK_WINDOWS = 2048
HELD_WORDS = 200_000
UPDATES, BATCH = 250, 128
LEANING = 0.3
EDGES = b".,;:!?\"'()[]{}#*$%&|<>-_=+~`/\\@^"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of all words in turn, and each word's count.

    A word has as many triples as bytes, the first starting at its edge."""
    data = np.frombuffer(b" " + b" ".join(words) + b"  ", dtype=np.uint8).astype(np.int64)
    hashed = (data[:-2] * 7919 + data[1:-1] * 104729 + data[2:] * 1299709) >> 3
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
    at = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)))[:-1], lengths) + np.arange(lengths.sum())
    return hashed[at] % TRIPLES, lengths


def window_starts(n_words: int) -> list[int]:
    """Starts of windows that cover all words, each overlapping the next."""
    last = max(n_words - WINDOW, 0)
    return [*range(0, last, STRIDE), last]


class Classifier:
    """The network, its known words and the calibration of its scores."""

    def __init__(self, words: list[bytes]):
        random = np.random.default_rng(5)
        start = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.known = {w: i + 1 for i, w in enumerate(words)}
        self.weights = {
            "word": start(len(words) + 1, INPUT), "triple": start(TRIPLES, INPUT),
            "gates": start(INPUT, 6 * WIDTH) * 3, "gate_bias": np.zeros(6 * WIDTH, np.float32),
            "forward": start(WIDTH, 3 * WIDTH) * 3, "backward": start(WIDTH, 3 * WIDTH) * 3,
            "attention": start(2 * WIDTH), "output": start(2 * WIDTH) * 3, "bias": np.zeros(1, np.float32),
        }
        self.weights["word"][0] = 0
        self.slopes, self.offset = np.array([1.0, 0.0]), 0.0
        self.forget()

    def forget(self) -> None:
        """Drop the inputs computed so far; row 0 stands for no word."""
        self.rows: dict[bytes, int] = {b"": 0}
        self.inputs = np.zeros((1024, 6 * WIDTH), dtype=np.float32)

    def vectors(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of words, and the positions they were made from."""
        words = [w.strip(EDGES) or w for w in words]
        ids = np.fromiter((self.known.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        triples, lengths = _triples(words)
        starts = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        mean = np.add.reduceat(self.weights["triple"][triples], starts, axis=0) / lengths[:, None]
        return (self.weights["word"][ids] + mean).astype(np.float32), ids, triples, lengths

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Rows of ``inputs`` for words, computing those not met before."""
        new = list({*words}.difference(self.rows))
        if new:
            start = len(self.rows)
            self.rows.update(zip(new, range(start, start + len(new))))
            while len(self.inputs) < len(self.rows):
                self.inputs = np.concatenate((self.inputs, np.zeros_like(self.inputs)))
            self.inputs[start : start + len(new)] = self.vectors(new)[0] @ self.weights["gates"] + self.weights["gate_bias"]
        return np.fromiter(map(self.rows.__getitem__, words), dtype=np.int32, count=len(words))

    def forward(self, gates: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of windows from their input gates (steps, windows, 6 * width).

        ``present`` marks the steps that hold a word; they come first."""
        w, half = self.weights, 3 * WIDTH
        none = np.zeros((gates.shape[1], WIDTH), dtype=np.float32)
        ahead, saved_ahead = gru_forward(gates[:, :, :half], w["forward"], none)
        # From the end, the state stays empty until the first word.
        back, saved_back = gru_forward(gates[::-1, :, half:], w["backward"], none, present[::-1])
        states = np.concatenate((ahead, back[::-1]), axis=2)
        attention = np.where(present > 0, states @ w["attention"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", attention, states)
        return pooled @ w["output"] + w["bias"][0], (states, attention, pooled, saved_ahead, saved_back)

    def gradients(self, rows: np.ndarray, present: np.ndarray, labels: np.ndarray, weight: np.ndarray, words: list[bytes]) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss; ``rows`` are positions in ``words``."""
        w, half = self.weights, 3 * WIDTH
        vectors, ids, triples, lengths = self.vectors(words)
        gates = (vectors @ w["gates"] + w["gate_bias"])[rows]
        logits, (states, attention, pooled, saved_ahead, saved_back) = self.forward(gates, present)
        d_logits = ((1 / (1 + np.exp(-logits)) - labels) * weight / weight.sum()).astype(np.float32)
        d_pooled = d_logits[:, None] * w["output"]
        d_attention = np.einsum("nk,tnk->tn", d_pooled, states)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = attention[:, :, None] * d_pooled + d_scores[:, :, None] * w["attention"]
        d_ahead, d_forward = gru_backward(d_states[:, :, :WIDTH], saved_ahead, w["forward"])
        d_back, d_backward = gru_backward(d_states[::-1, :, WIDTH:], saved_back, w["backward"], present[::-1])
        d_gates = np.concatenate((d_ahead, d_back[::-1]), axis=2) * present[:, :, None]
        by_word = sum_rows(d_gates.reshape(-1, 2 * half), rows.ravel(), len(words))
        d_vectors = by_word @ w["gates"].T
        d_word = sum_rows(d_vectors, ids, len(w["word"]))
        d_word[0] = 0
        return {
            "word": d_word, "triple": sum_rows(np.repeat(d_vectors / lengths[:, None], lengths, axis=0), triples, TRIPLES),
            "gates": vectors.T @ by_word, "gate_bias": by_word.sum(axis=0), "forward": d_forward, "backward": d_backward,
            "attention": np.einsum("tn,tnk->k", d_scores, states), "output": d_logits @ pooled, "bias": np.array([d_logits.sum()], np.float32),
        }

    def summaries(self, documents: list[list[bytes]]) -> np.ndarray:
        """The highest and the mean logit of each document's windows."""
        if len(self.rows) > HELD_WORDS:
            self.forget()
        lengths = np.array([len(d) for d in documents])
        rows = np.concatenate((self.look_up([w for d in documents for w in d]), np.zeros(WINDOW, np.int32)))
        offsets = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        starts = [window_starts(n) for n in lengths]
        owner = np.repeat(np.arange(len(documents)), [len(s) for s in starts])
        first = np.concatenate(starts).astype(np.int64)
        count = np.minimum(lengths[owner] - first, WINDOW)
        logits = np.empty(len(owner), dtype=np.float32)
        for at in range(0, len(owner), BLOCK_WINDOWS):
            part = slice(at, at + BLOCK_WINDOWS)
            present = np.arange(WINDOW)[:, None] < count[part]
            where = np.where(present, (offsets[owner[part]] + first[part]) + np.arange(WINDOW)[:, None], 0)
            logits[part] = self.forward(self.inputs[np.where(present, rows[where], 0)], present.astype(np.float32))[0]
        bounds = np.searchsorted(owner, np.arange(len(documents)))
        means = np.add.reduceat(logits, bounds) / np.bincount(owner)
        return np.stack((np.maximum.reduceat(logits, bounds), means), axis=1).astype(np.float64)

    def score(self, documents: list[list[bytes]]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.summaries(documents) @ self.slopes + self.offset)))

    def calibrate(self, summaries: np.ndarray, labels: np.ndarray) -> None:
        """Fit the label by a logistic curve that rises in both summaries."""
        centre, spread = summaries.mean(axis=0), summaries.std(axis=0) + 1e-6
        x, slopes, offset = (summaries - centre) / spread, np.ones(2), float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        for _ in range(2000):
            wrong = 1 / (1 + np.exp(-(x @ slopes + offset))) - labels
            slopes = np.maximum(slopes - 0.5 * (x.T @ wrong / len(x) + 0.001 * slopes), 0)
            offset -= 0.5 * wrong.mean()
        self.slopes, self.offset = slopes / spread, float(offset - (slopes * centre / spread).sum())


def word_leaning(positive: np.ndarray, total: np.ndarray, rate: float) -> np.ndarray:
    """How far each word's number of positive texts lies above what their
    general rate gives it, in standard deviations (one text added)."""
    expected = total * rate
    return (positive - expected) / np.sqrt(expected * (1 - rate) + 1)


def fit(texts: list[str], labels: list[int]) -> Classifier:
    """Train on four fifths of the texts, calibrate on the others.

    The first entry of a known word's vector starts from its leaning, which
    a few hundred texts would not teach the network otherwise."""
    documents, labels = [_words(t) for t in texts], np.array(labels, dtype=np.float64)
    held = np.arange(len(documents)) % 5 == 4
    distinct = [{w.strip(EDGES) for w in d} for d, h in zip(documents, held) if not h]
    frequent, toxic = Counter(), Counter()
    for words, label in zip(distinct, labels[~held]):
        frequent.update(words)
        if label:
            toxic.update(words)
    known = [w for w, n in sorted(frequent.items(), key=lambda x: (-x[1], x[0]))[:KNOWN_WORDS] if n > 2 and w]
    model = Classifier(known)
    if known:
        positive, total = (np.array([c[w] for w in known], dtype=np.float64) for c in (toxic, frequent))
        model.weights["word"][1:, 0] = LEANING * word_leaning(positive, total, float(labels[~held].mean()))
    windows = [(i, s) for i, d in enumerate(documents) if d and not held[i] for s in window_starts(len(d))]
    positive = [x for x in windows if labels[x[0]] == 1]
    negative = [x for x in windows if labels[x[0]] == 0]
    if positive and negative:
        random, optimiser = np.random.default_rng(3), Adam(model.weights, 0.01)
        for step in range(UPDATES):
            picked = [side[i] for side in (positive, negative) for i in random.integers(0, len(side), BATCH // 2)]
            parts = [documents[i][s : s + WINDOW] for i, s in picked]
            place: dict[bytes, int] = {}
            rows = np.zeros((WINDOW, len(parts)), dtype=np.int64)
            for column, part in enumerate(parts):
                rows[: len(part), column] = [place.setdefault(w, len(place)) for w in part]
            present = (np.arange(WINDOW)[:, None] < np.array([len(p) for p in parts])).astype(np.float32)
            target = np.array([labels[i] for i, _ in picked], dtype=np.float32)
            optimiser.update(model.weights, model.gradients(rows, present, target, np.ones(len(parts), np.float32), list(place)), 0.01 * (1 - step / UPDATES) + 0.0005)
    if held.any():
        model.calibrate(model.summaries([d for d, h in zip(documents, held) if h]), labels[held])
    model.forget()
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 8000) -> bytes:
    """A packed classifier learned from labelled documents.

    At most ``max_rows`` labels are used, picked evenly by a hash of their
    id; the one task that trains holds no more texts than that. ``labels``
    with a null id or label are left out, null texts count as empty. Without
    both labels present, every document gets the same score.
    """
    picked = labels.where(F.col(f"`{label_col}`").isNotNull() & F.col(f"`{id_col}`").isNotNull())
    picked = picked.select(F.col(f"`{id_col}`").alias("of"), F.col(f"`{label_col}`").cast("int").alias("label")).orderBy(F.xxhash64("of"), "of", "label").limit(max_rows)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = texts.join(F.broadcast(picked), F.col("id") == F.col("of")).select("id", "text", "label")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in zip(*(batch.column(i).to_pylist() for i in range(3)))), key=lambda r: (xxhash.xxh64_intdigest(str(r[0]).encode()), r[1] or "", r[2]))
        if rows:
            yield pa.record_batch([pa.array([pickle.dumps(fit([r[1] or "" for r in rows], [r[2] for r in rows]).__dict__)], pa.binary())], ["model"])

    row = sample.repartition(1).mapInArrow(train, "model binary").first()
    return row["model"] if row else pickle.dumps(fit([], []).__dict__)


def toxicity(text: Column | str, model: bytes) -> Column:
    """Score (0 to 1) of a text column: likelihood of the label 1."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier([])
        classifier.__dict__.update(pickle.loads(model))
        for texts in batches:
            found, group, size = [np.empty(0)], [], 0
            for text in texts:
                group.append(_words(text.as_py()))
                size += len(group[-1])
                if size > 1 << 19:
                    found.append(classifier.score(group))
                    group, size = [], 0
            if group:
                found.append(classifier.score(group))
            yield pa.array(np.concatenate(found))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)
