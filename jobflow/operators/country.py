"""The country dimension: parsing the country CSV and merging it in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a CSV line on commas that are outside double quotes: a comma is a
# separator when an even number of quotes follows it.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'(?s)\A"(.*)"\z'


def _unquote(field):
    """A quoted field loses its quotes and a doubled quote becomes one quote."""
    inner = F.regexp_extract(field, _QUOTED, 1)
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Parse (line_no, line) rows of the country CSV.

    Line 1 is the header and blank lines are skipped. Returns line_no, name,
    code and reject_reason (null for a usable line): field 1 is the name as
    written, field 2 the code with surrounding spaces removed, further fields
    are ignored, and a line with fewer than two fields is rejected.
    """
    body = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != F.lit("")))
    fields = F.split(F.col("line"), _OUTSIDE_QUOTES_COMMA)
    parsed = body.select("line_no", fields.alias("fields"))
    return parsed.select(
        "line_no",
        _unquote(F.get(F.col("fields"), 0)).alias("name"),
        F.trim(_unquote(F.get(F.col("fields"), 1))).alias("code"),
        F.when(F.size("fields") < 2, F.lit("too_few_fields")).alias("reject_reason"),
    )


def country_rows(parsed: DataFrame) -> DataFrame:
    """One row per code; when a code is on several lines the last line wins."""
    usable = parsed.where(F.col("reject_reason").isNull())
    return usable.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull()).select("line_no", F.col("reject_reason").alias("reason"))


def upsert_countries(existing: DataFrame, new: DataFrame) -> DataFrame:
    """The file's rows plus every distinct existing row whose code it lacks.

    Codes compare exactly (case-sensitive). Rerunning with the same file
    gives the same table, and existing rows are never duplicated.
    """
    incoming = new.select("code", "name", F.lit("file").alias("origin"))
    kept = (
        existing.select("code", "name")
        .distinct()
        .join(new.select("code"), "code", "left_anti")
        .select("code", "name", F.lit("existing").alias("origin"))
    )
    return incoming.unionByName(kept)
