"""Scoring documents with a gated recurrent language model.

Words are counted over all training documents. The most frequent ones form
the model's vocabulary; its output is factored into classes, so that a word's
probability takes one softmax over classes and one over a class. Other words
share one entry, divided among them by their counts. The network is trained
by truncated backpropagation: every partition of the corpus continues from a
common start on all of its documents, and the resulting weights are averaged.
Documents are scored whole, with the state carried from window to window.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobflow.llm.neural import Adam, gru_backward, gru_forward, sum_by_id
from jobflow.sinks.shared import write_shared

END = "\n"  # no word contains it
END_ID, OTHER_ID = 0, 1
# Word ids are in order of frequency and later classes are larger, so a frequent
# word has few others in its class to be told from.
CLASSES = 32  # at least; a larger vocabulary has more
VOCABULARY = 4 * CLASSES**2
WIDTH = 16
WINDOW = 24
LANES = 384
# More lanes than this no longer fit the processor cache.
SCORING_LANES = 768
# Targets whose classes are told apart together; their chances stay in the cache.
TARGETS_TOGETHER = 512
# A word is frequent if it makes up at least this share of all tokens, so
# there can be no more than its inverse; these are the model's vocabulary.
FREQUENT_SHARE = 2.0**-18
WARM_UP_TOKENS, WARM_UP_PASSES = 1_500_000, 8
CHUNK_TOKENS = 1 << 22
HELD_WORDS = 500_000
FAN_IN = 8


def class_starts(words: int) -> np.ndarray:
    """First word id of each class, and the size of a vocabulary that holds ``words`` ids."""
    return 4 * np.arange(max(CLASSES, math.ceil(math.sqrt(words / 4))) + 1) ** 2


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts of ``docs``, in ASCII lower case; the end of
    each document counts as the word ``\\n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def batch_of(counts: Counter) -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(_words(text.as_py()))
                if len(found) > HELD_WORDS:
                    yield batch_of(found)
                    found = Counter()
            found[END.encode()] += len(batch)
        yield batch_of(found)

    rows = docs.select(F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(count, "word string, n bigint").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def _bounded(table: np.ndarray) -> bool:
    """Whether exp() of a logit stays in range for every state, whose values lie between -1 and 1."""
    return float((np.abs(table) @ np.ones(table.shape[1], dtype=np.float32)).max()) < 60


def _softmax(table: np.ndarray, columns: np.ndarray, chosen: np.ndarray, weight: np.ndarray | None, bounded: bool) -> tuple:
    """Log chance of the chosen row of ``table`` for each column and, with
    weights, the gradients of the weighted loss for the table and the columns.

    The last row of ``columns`` is 1, so the last column of the table is its bias.
    """
    logits, places = table @ columns, np.arange(len(chosen))
    if not bounded:
        logits -= logits.max(axis=0)
    own = logits[chosen, places]
    np.exp(logits, out=logits)
    total = np.ones(len(table), dtype=np.float32) @ logits
    own -= np.log(total)
    if weight is None:
        return own, None, None
    # Chances are left undivided; the far smaller columns are scaled instead.
    logits[chosen, places] -= total
    scale = weight / total
    d_columns = table[:, :-1].T @ logits
    d_columns *= scale
    return own, logits @ (columns * scale).T, d_columns


class Network:
    """Weights of the model and the passes over batches of word ids."""

    def __init__(self, counts: np.ndarray, weights: dict[str, np.ndarray] | None = None):
        self.starts = class_starts(len(counts))
        self.class_of = np.repeat(np.arange(len(self.starts) - 1, dtype=np.uint16), np.diff(self.starts))
        if weights is None:
            random = np.random.default_rng(11)
            share = counts + 0.1
            of_class = np.add.reduceat(share, self.starts[:-1])
            start = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
            biased = lambda bias: np.column_stack([start(len(bias), WIDTH), bias]).astype(np.float32)
            weights = {
                "inputs": start(len(counts), 3 * WIDTH),
                "recurrent": start(WIDTH, 3 * WIDTH) * 2,
                "to_class": biased(np.log(of_class / of_class.sum())),
                "to_word": biased(np.log(share / of_class[self.class_of])),
            }
        self.weights = weights

    def run(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
        keep = (inputs != END_ID).astype(np.float32)
        states, saved = gru_forward(self.weights["inputs"][inputs], self.weights["recurrent"], state, keep)
        return states, saved, keep

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target after its state; with
        ``gradients``, fills in those of the output weights for the weighted
        loss and returns that of the states too."""
        to_class, to_word = self.weights["to_class"], self.weights["to_word"]
        classes = self.class_of[targets]
        order = np.argsort(classes, kind="stable")
        classes = classes[order]
        members = targets[order] - self.starts[classes]
        # One column per target, in order of its class: sums run down the columns.
        columns = np.ones((WIDTH + 1, len(order)), dtype=np.float32)
        columns[:-1] = states[order].T
        found = np.empty(len(order), dtype=np.float32)
        if gradients is not None:
            weight, d_columns = weight[order], np.empty((WIDTH, len(order)), dtype=np.float32)
            gradients["to_class"], gradients["to_word"] = np.zeros_like(to_class), np.zeros_like(to_word)
        bounded = _bounded(to_class)
        for start in range(0, len(order), TARGETS_TOGETHER):
            at = slice(start, start + TARGETS_TOGETHER)
            found[at], d_table, d_states = _softmax(to_class, columns[:, at], classes[at], None if gradients is None else weight[at], bounded)
            if gradients is not None:
                gradients["to_class"] += d_table
                d_columns[:, at] = d_states
        bounds = np.searchsorted(classes, np.arange(len(self.starts)))
        bounded = _bounded(to_word)
        for number in np.flatnonzero(np.diff(bounds)):
            at, words = slice(bounds[number], bounds[number + 1]), slice(self.starts[number], self.starts[number + 1])
            log_chance, d_table, d_states = _softmax(to_word[words], columns[:, at], members[at], None if gradients is None else weight[at], bounded)
            found[at] += log_chance
            if gradients is not None:
                gradients["to_word"][words] = d_table
                d_columns[:, at] += d_states
        unsorted = np.empty_like(found)
        unsorted[order] = found
        if gradients is None:
            return unsorted, None
        d_states = np.empty_like(states)
        d_states[order] = d_columns.T
        return unsorted, d_states

    def train(self, documents: list[np.ndarray], optimiser: Adam, lanes: int = LANES) -> None:
        stream, filled, _ = into_lanes(documents, lanes)
        state = np.zeros((stream.shape[1], WIDTH), dtype=np.float32)
        for start in range(0, len(stream) - 1, WINDOW):
            inputs, targets = stream[start : start + WINDOW], stream[start + 1 : start + 1 + WINDOW]
            inputs = inputs[: len(targets)]
            weight = (np.arange(start, start + len(targets))[:, None] < filled).astype(np.float32).ravel()
            states, saved, keep = self.run(inputs, state)
            gradients: dict[str, np.ndarray] = {}
            weight /= max(weight.sum(), 1.0)
            _, d_states = self.log_likelihood(states.reshape(-1, WIDTH), targets.ravel(), gradients, weight)
            d_gates, gradients["recurrent"] = gru_backward(d_states.reshape(states.shape), saved, self.weights["recurrent"], keep)
            seen, gradients["inputs"] = sum_by_id(d_gates.reshape(-1, 3 * WIDTH), inputs.ravel())
            optimiser.update(self.weights, gradients, rows={"inputs": seen})
            state = states[-1]

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each whole document."""
        stream, _, places = into_lanes(documents, SCORING_LANES)
        steps, lanes = len(stream) - 1, stream.shape[1]
        found = np.zeros((steps, lanes))
        state = np.zeros((lanes, WIDTH), dtype=np.float32)
        for start in range(0, steps, WINDOW):
            targets = stream[start + 1 : start + 1 + WINDOW]
            states, _, _ = self.run(stream[start : start + len(targets)], state)
            found[start : start + len(targets)] = self.log_likelihood(states.reshape(-1, WIDTH), targets.ravel())[0].reshape(targets.shape)
            state = states[-1]
        return np.array([found[start : start + len(d), lane].sum() for d, (lane, start) in zip(documents, places)])


def into_lanes(documents: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Whole documents one after another in parallel lanes of like length.

    Returns the ids (one more step than the longest lane; the first row is
    the end before the first documents), each lane's length and the lane and
    start of each document. Every document is expected to finish with an end.
    """
    lengths = [len(d) for d in documents]
    count = max(1, min(most, len(documents), sum(lengths) // max(lengths)))
    lanes = [(0, lane) for lane in range(count)]
    places = [(0, 0)] * len(documents)
    for i in sorted(range(len(documents)), key=lengths.__getitem__, reverse=True):
        used, lane = lanes[0]
        places[i] = (lane, used)
        heapq.heapreplace(lanes, (used + lengths[i], lane))
    stream = np.full((max(lanes)[0] + 1, count), END_ID, dtype=np.int32)
    for document, (lane, start) in zip(documents, places):
        stream[start + 1 : start + 1 + len(document), lane] = document
    return stream, np.array([used for used, _ in sorted(lanes, key=lambda x: x[1])]), places


def _documents(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[list[np.ndarray]]:
    """Documents' ids in groups of a bounded number of tokens."""
    group, size = [], 0
    for batch in batches:
        for ids in batch.column(column):
            group.append(np.frombuffer(ids.as_py(), dtype="<i4"))
            size += len(group[-1])
            if size > CHUNK_TOKENS:
                yield group
                group, size = [], 0
    if group:
        yield group


def _average(rows: Iterator[tuple[int, bytes]]) -> tuple[int, bytes] | None:
    total, tokens = None, 0
    for n, packed in rows:
        weights = pickle.loads(packed)
        total = {k: v * float(n) + (total[k] if total else 0.0) for k, v in weights.items()}
        tokens += n
    return (tokens, pickle.dumps({k: (v / tokens).astype(np.float32) for k, v in total.items()})) if total else None


def train_network(encoded: DataFrame, counts: np.ndarray, tokens: int, rate: float = 0.01) -> Network:
    """Train on every document of ``encoded`` (one column of packed ids).

    One task makes the common start from about ``WARM_UP_TOKENS`` tokens; it
    goes over a smaller corpus up to ``WARM_UP_PASSES`` times. Averages are taken in groups, so neither a task nor the
    driver holds more than one set of weights besides its own.
    """

    def training(start: dict | None, rate: float, passes: int = 1):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network = Network(counts, None if start is None else {k: v.copy() for k, v in start.items()})
            optimiser, seen = Adam(network.weights, rate), 0
            for group in _documents(batches):
                for _ in range(passes):
                    network.train(group, optimiser)
                seen += sum(map(len, group))
            if seen:
                yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([pickle.dumps(network.weights)], pa.binary())], ["n", "weights"])

        return train

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _average((n.as_py(), w.as_py()) for batch in batches for n, w in zip(batch.column(0), batch.column(1)))
        if found:
            yield pa.record_batch([pa.array([found[0]], pa.int64()), pa.array([found[1]], pa.binary())], ["n", "weights"])

    schema = "n bigint, weights binary"
    share = min(1.0, WARM_UP_TOKENS / max(tokens, 1))
    passes = min(max(WARM_UP_TOKENS // max(tokens, 1), 1), WARM_UP_PASSES)
    first = encoded.where(F.pmod(F.xxhash64("ids"), F.lit(1 << 30)) < share * (1 << 30))
    row = first.repartition(1).mapInArrow(training(None, rate, passes), schema).first()
    start = pickle.loads(row["weights"]) if row else Network(counts).weights
    replicas = write_shared(encoded.mapInArrow(training(start, rate / 4), schema), "language-model")
    groups = replicas.count()
    while groups > 1:
        groups = math.ceil(groups / FAN_IN)
        replicas = replicas.repartition(groups).mapInArrow(average, schema)
    row = replicas.first()
    return Network(counts, pickle.loads(row["weights"]) if row else start)


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text of ``docs``.

    The model and the counts come from rows where ``training`` is true.
    Returns doc_id, training, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (by word counts alone, each
    plus a half) and score (by the network). A null text is empty. Repeated
    rows each get a row; other columns are not read. Words are matched to
    their counts by 64-bit hashes, except the frequent ones.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(f"`{text_col}`").alias("text"))
    words = write_shared(count_words(texts.where("training")), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    least = max(2, math.ceil(total["n"] * FREQUENT_SHARE))
    frequent = [(r["word"], r["n"]) for r in words.where((F.col("n") >= least) & (F.col("word") != END)).orderBy(F.desc("n"), "word").collect()]
    ends = words.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    others = total["n"] - ends - sum(n for _, n in frequent)
    counts = np.zeros(class_starts(len(frequent) + 2)[-1])
    counts[: len(frequent) + 2] = [ends, others, *(n for _, n in frequent)]
    table = spark.sparkContext.broadcast((pa.array([w for w, _ in frequent], pa.string()), np.array([n for _, n in frequent], dtype=np.int64)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, numbers = table.value
        place = {w.encode(): i for i, w in enumerate(listed.to_pylist())}.get
        logs = np.log10(np.append(numbers, 0) + 0.5)
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for text in batch.column(2):
                tokens = _words(text.as_py())
                at = np.fromiter(map(place, tokens, repeat(-1)), dtype=np.int64, count=len(tokens))
                ids = np.append(np.where(at >= 0, at + 2, OTHER_ID), END_ID)
                listed_here = at[at >= 0]
                rare = np.fromiter(map(digest, compress(tokens, at < 0), repeat(42)), dtype=np.uint64).view(np.int64)
                keys, times = np.unique(rare, return_counts=True)
                row = (ids.astype("<i4").tobytes(), len(listed_here), logs[listed_here].sum(), keys, times)
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = [pa.binary(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns, kinds)], names)

    names = ["doc_id", "training", "ids", "n_listed", "listed_log", "keys", "times"]
    schema = f"doc_id {id_type}, training boolean, ids binary, n_listed bigint, listed_log double, keys array<bigint>, times array<bigint>"
    encoded = write_shared(texts.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "encoded-documents")
    network = train_network(encoded.where("training").select("ids"), counts, total["n"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [network.score(group) for group in _documents(iter([batch]), 1)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found) / math.log(10))], ["row", "network_score"])

    scores = encoded.select("row", "ids").mapInArrow(score, "row bigint, network_score double")
    rare = words.where((F.col("n") < least) & (F.col("word") != END)).select(F.xxhash64("word").alias("key"), F.col("n").alias("count"))
    found = encoded.select("row", F.inline(F.arrays_zip("keys", "times"))).withColumnRenamed("keys", "key").join(rare, "key")
    found = found.groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("count") + 0.5)).alias("rare_log"))
    n_rare, unseen = F.coalesce("n_rare", F.lit(0)), math.log10(0.5)
    all_tokens, known_end = total["n"] + 0.5 * (total["v"] + 1), int(ends > 0)
    other_tokens = others + 0.5 * (max(total["v"] - len(frequent) - known_end, 0) + 1)
    meta = encoded.select("row", "doc_id", "training", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "n_listed", "listed_log")
    n_tokens = F.col("n_tokens")
    rare_log = F.coalesce("rare_log", F.lit(0.0)) + unseen * (n_tokens - 1 - F.col("n_listed") - n_rare)
    return meta.join(scores, "row").join(found, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("n_listed") + n_rare + known_end).cast("bigint").alias("n_known"),
        F.lit(int(total["n"])).cast("bigint").alias("train_tokens"),
        (F.col("listed_log") + rare_log + math.log10(ends + 0.5) - n_tokens * math.log10(all_tokens)).alias("base_score"),
        (F.col("network_score") + rare_log - (n_tokens - 1 - F.col("n_listed")) * math.log10(other_tokens)).alias("score"),
    )
