"""From raw documents to token ids for training a language model.

Each stage takes (spark, docs, tables folder) and reads what the stage before
it wrote. All but the last return the columns of ``docs``, whatever they are;
``doc_id``, ``text`` and ``source`` are used. Ids may be null or repeated:
stages that look documents up again store them with numbers or go by their text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobflow.llm import bpe, jobs, mixing, secret_scan, simhash, toxicity
from jobflow.operators.joins import broadcast_if_small
from jobflow.sinks.shared import write_shared
from jobflow.sources.tables import read_table

ROW = "_pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold; the model learns from
    the labels table. Null and empty texts are scored like any other."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity("text", model) < jobs.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first stored document of each near-duplicate class. Texts without
    a word form one class."""
    # Stored with their numbers, since a second reading may number rows in another way.
    numbered = write_shared(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    classes = simhash.near_duplicates(numbered, id_col=ROW, shingle_words=3, max_bits=2)
    copies = write_shared(classes.where("doc_id != component_id").select(F.col("doc_id").alias(ROW)), "copies")
    return numbered.join(broadcast_if_small(copies), ROW, "left_anti").select(*_names(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret in their texts;
    ``n_chars`` follows the text."""
    found = secret_scan.contents_with_secrets(docs, secret_scan.ledger_dir(spark)).toDF(ROW, "_findings")
    addressed = docs.withColumn(ROW, secret_scan.content_address("text"))
    masked = addressed.join(broadcast_if_small(found), ROW, "left").withColumn("text", secret_scan.mask_spans("text", "_findings"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("_findings").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return masked.select(*_names(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mixture of sources, repeated as often as it takes them.
    They are drawn by id and text, since ids alone may be null or repeated."""
    keyed = docs.withColumn(ROW, F.xxhash64("doc_id", "text"))
    sizes = write_shared(keyed.select(F.col(ROW).alias("doc_id"), "source", mixing.word_count("text").alias("size")), "document-sizes")
    mixed = mixing.mix(keyed, mixing.mixing_plan(sizes), id_col=ROW)
    return mixed.withColumn(ROW, F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).select(*_names(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with token ids (packed 32-bit integers) in place of texts."""
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))
    encoded = bpe.encode_texts(docs, definition)
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def _names(docs: DataFrame) -> list[str]:
    return [f"`{name}`" for name in docs.columns]


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the stored output
    of the last stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
