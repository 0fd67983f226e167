"""Postings: decoding feed records, country enrichment and lake rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobflow.functions.payload import decode_object, is_usable
from jobflow.operators.joins import broadcast_if_small
from jobflow.schemas import CLEAN_POSTING_FIELDS, EMPLOYMENT_TYPE_HEADING, LAKE_COLUMNS, string_struct


def usable_records(records: DataFrame, stream: str | None = None) -> DataFrame:
    """Feed records of one stream ('raw' or 'clean') whose payload is a JSON object."""
    if stream is not None:
        records = records.where(F.col("stream") == F.lit(stream))
    return records.where(is_usable(F.col("data")))


def decode_postings(records: DataFrame, fields: list[str], keep: tuple[str, ...] = ("seq",), renames: dict[str, str] | None = None) -> DataFrame:
    """Decode each record's JSON object into string columns by exact key.

    A missing key or JSON null gives null; numbers and nested objects give
    their JSON text; other keys are dropped. ``renames`` maps JSON keys to
    column names (for keys such as 'Employment type').
    """
    renames = renames or {}
    decoded = records.select(*keep, decode_object(F.col("data"), string_struct(fields)).alias("p"))
    return decoded.select(*keep, *[F.col("p").getField(f).alias(renames.get(f, f)) for f in fields])


def decode_clean_postings(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Clean posting records as columns, 'Employment type' read into employment_type."""
    fields = CLEAN_POSTING_FIELDS + [EMPLOYMENT_TYPE_HEADING]
    return decode_postings(records, fields, keep, {EMPLOYMENT_TYPE_HEADING: "employment_type"})


def country_dimension(codes: DataFrame) -> DataFrame:
    """The dimension as join input: (country_code, country_name)."""
    return codes.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))


def enrich_country(postings: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join postings to every dimension row whose code equals ``country``.

    Matching is exact and case-sensitive and a null country matches nothing.
    Unmatched postings keep one row with null name and code; a code listed
    twice doubles the posting. ``country`` is kept so misses can be audited.
    The dimension is broadcast when it is small, which it is in practice.
    """
    dim = broadcast_if_small(country_dimension(codes))
    return postings.join(dim, postings["country"] == dim["country_code"], "left")


def to_lake_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten lake columns by name (country dropped), then ``ingest_date``."""
    return enriched.select(*keep, *LAKE_COLUMNS, "ingest_date")
