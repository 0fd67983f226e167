"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobflow.llm.bpe import WordBpe, decode_ids, encode_texts, read_tokenizer
from jobflow.sources.tables import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    exact = Tokenizer.from_file(path)
    exact.no_padding()
    exact.no_truncation()
    return exact


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, dtype="<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)


def odd_texts(tokenizer):
    random.seed(4)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    letters = "abcdefghijklmnopqrstuvwxyz"
    pieces = [*letters, *"ABCÀÉßøΣσςİıǅﬁ", "é", "İ", " ", " ", "‍", "😀", "👩‍💻", "漢字", "안녕", "नमस्ते", "\x00", "\x1c", "\x85", "﻿", "'s", "'LL", "1", "٣", "½", "_", "--", "...", " ", "  ", "\n", "\t", *special, *(s.upper() for s in special)]
    yield from ["", " ", "\n\n", None, "a" * 3000, "ab" * 2000, "".join(random.choices(letters, k=5000)), "word " * 50_000, *special, "x".join(special), "ΟΔΟΣ ΟΔΟΣ.", "İstanbul"]
    for _ in range(3000):
        yield "".join(random.choices(pieces, k=random.randint(1, 30)))
    for _ in range(3000):
        yield "".join(random.choices(letters, k=random.randint(1, 25)))


def test_odd_texts_encode_and_decode_alike(path, tokenizer):
    bpe = WordBpe(read_tokenizer(path))
    texts = list(odd_texts(tokenizer))
    found = bpe.encode([t or "" for t in texts])
    wrong = [t for t, ids in zip(texts, found) if (ids, bpe.decode(ids)) != expected(tokenizer, t)]
    assert not wrong, wrong[:5]


def test_greedy_proposals_are_verified(path):
    """Accepting what passes the check equals merging every word."""
    bpe = WordBpe(read_tokenizer(path))
    random.seed(5)
    known = [t.removesuffix(bpe.end) for t in random.sample(sorted(bpe.vocab), 4000)]
    words = [w for w in {a + b for a, b in zip(known, reversed(known))} if w.isascii() and w.isalpha()]
    assert bpe.encode([words[0]])
    bpe.learn(words)
    assert all(bpe.cache[w] == np.array(bpe.merge(w), dtype="<u4").tobytes() for w in words)


def test_documents_round_trip(spark, sf001, path, tokenizer):
    definition = read_tokenizer(path)
    docs = read_table(spark, sf001, "documents").withColumn("token_ids", F.lit("replaced"))
    encoded = encode_texts(docs, definition)
    rows = encoded.select("text", "token_ids", decode_ids("token_ids", definition)).collect()
    assert len(rows) == docs.count()
    assert all((bytes(r[1]), r[2]) == expected(tokenizer, r[0]) for r in rows)


def test_null_and_no_rows(spark, path):
    definition = read_tokenizer(path)
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert [bytes(r["token_ids"]) for r in encode_texts(docs, definition).collect()] == [b"", b""]
    assert encode_texts(docs.limit(0), definition).collect() == []
    assert spark.createDataFrame([(None,)], "ids binary").select(decode_ids("ids", definition)).first()[0] is None
