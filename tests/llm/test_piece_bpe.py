"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobflow.llm.piece_bpe import PieceBpe, decode_pieces, encode_pieces, load_model
from jobflow.sources.tables import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def exact(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def bpe(path):
    with open(path, "rb") as f:
        return PieceBpe(f.read())


def odd_texts(bpe):
    pick = random.Random(4)
    letters, pieces = "abcdefghijklmnopqrstuvwxyz", [p.replace("▁", " ") for p in bpe.ids]
    marks = [*" \n\t\r.,;()/*{}\"'é▁<>-=_\x00\x85 ", "😀", "👩‍💻", "漢", "   ", " " * 7, "<s>", "<unk>", "<0x41>"]
    yield from ["", " ", "  ", " " * 100 + "x", "\n\n", "a" * 50_000, "ab" * 30_000, "".join(pick.choices(letters, k=50_000)), "word " * 50_000, "�", "İstanbul", "안녕 नमस्ते"]
    for choices, longest in ((letters, 30), (pieces, 8), (marks, 20)):
        for _ in range(4000):
            yield "".join(pick.choices(choices, k=pick.randint(1, longest)))


def test_odd_texts_encode_and_decode_alike(bpe, exact):
    for text in odd_texts(bpe):
        ids = exact.encode(text)
        assert (array("i", bpe.encode(text)).tolist(), bpe.decode(ids)) == (ids, exact.decode(ids)), text[:100]


def test_any_ids_decode_alike(bpe, exact):
    """Also bytes that are no text, and control pieces."""
    pick = random.Random(5)
    for _ in range(4000):
        ids = [pick.randrange(pick.choice([4, 260, 32_000])) for _ in range(pick.randint(0, 9))]
        assert bpe.decode(ids) == exact.decode(ids), ids


def test_documents_round_trip(spark, sf001, path, exact):
    model = load_model(spark, path)
    docs = read_table(spark, sf001, "documents").withColumn("token_ids", F.lit("replaced"))
    rows = encode_pieces(docs, model).select("text", "token_ids", decode_pieces("token_ids", model)).collect()
    assert len(rows) == docs.count()
    for text, ids, decoded in rows:
        assert (ids, decoded) == (exact.encode(text or ""), text or "")


def test_null_and_no_rows(spark, path):
    model = load_model(spark, path)
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert [r["token_ids"] for r in encode_pieces(docs, model).collect()] == [[], []]
    assert encode_pieces(docs.limit(0), model).collect() == []
    assert spark.createDataFrame([(None,)], "ids array<int>").select(decode_pieces("ids", model)).first()[0] is None
