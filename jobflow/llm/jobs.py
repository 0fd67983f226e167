"""Corpus jobs over the ``documents`` and ``labels`` tables of a folder.

Jobs that learn and predict hold out a part of the documents, chosen by a
checksum of the id, and say in ``held_out`` which.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.llm import bpe, language_id, language_model, line_quality, mixing, piece_bpe, secret_scan, simhash, toxicity
from jobflow.sinks.shared import write_shared
from jobflow.sources.tables import read_table

TOXIC_SCORE = 0.3
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def fold(id_col: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of all documents: fingerprint and class id."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by word counts and by the network."""
    docs = read_table(spark, root, "documents")
    found = language_model.score_documents(docs, fold("doc_id", 5) != 1)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the known ones."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line and repetition measures of every document and whether to keep it."""
    return line_quality.quality_verdicts(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, digests of its ids and decoded text."""
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    encoded = bpe.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), definition)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(bpe.decode_ids("token_ids", definition), 256).alias("decoded_sha256"),
    )


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of pieces of every document, digests of their ids and decoded text."""
    model = piece_bpe.load_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    encoded = piece_bpe.encode_pieces(read_table(spark, root, "documents").select("doc_id", "text"), model)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2(piece_bpe.decode_pieces("token_ids", model), 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mixture takes."""
    docs = read_table(spark, root, "documents")
    sizes = write_shared(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "document-sizes")
    mixed = mixing.mix(sizes, mixing.mixing_plan(sizes))
    return mixed.select(
        "doc_id", "size", F.col("mix_source_size").cast("bigint").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("size")).cast("bigint").alias("taken"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = toxicity.train_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    scored = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds and all spans."""
    found = secret_scan.scan_documents(read_table(spark, root, "documents"), secret_scan.ledger_dir(spark))
    basic = F.filter("findings", lambda f: f["kind"].isin(secret_scan.BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size("findings") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
