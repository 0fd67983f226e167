"""Country dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobflow.config import run_dir, shared_dir
from jobflow.operators import country as ctry
from jobflow.sinks.catalog import DATABASE, ensure_database
from jobflow.sinks.dimension import replace_dimension
from jobflow.sinks.outbox import write_batch
from jobflow.sources.tables import read_table


def parsed_country_file(spark: SparkSession, root: str) -> DataFrame:
    return ctry.parse_country_lines(read_table(spark, root, "country_file"))


def rejected_country_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the country CSV with fewer than two fields."""
    return ctry.rejected_lines(parsed_country_file(spark, root))


def load_country_dimension(spark: SparkSession, root: str, table: str = "countries", out: str | None = None) -> DataFrame:
    """Replace the dimension table with the country CSV, one (code, name) row per code."""
    return _replace(spark, root, ctry.country_rows(parsed_country_file(spark, root)), table, out)


def upsert_country_dimension(spark: SparkSession, root: str, table: str = "merged_countries", out: str | None = None) -> DataFrame:
    """Replace the dimension table with its rows and the country CSV's, which win for equal codes."""
    new = ctry.country_rows(parsed_country_file(spark, root))
    return _replace(spark, root, ctry.upsert_countries(read_table(spark, root, "country_codes"), new), table, out)


def _replace(spark: SparkSession, root: str, rows: DataFrame, table: str, out: str | None) -> DataFrame:
    """Switch ``table`` to a complete new version and return that version.

    Lines of the file that give no row are stored with their line_no in
    ``<out>/rejects``.
    """
    out = out or run_dir(spark, table)
    ensure_database(spark, DATABASE, f"{shared_dir(spark)}/jobflow/warehouse/{DATABASE}.db")
    write_batch(rejected_country_lines(spark, root), f"{out}/rejects", 0)
    version = replace_dimension(spark, rows, DATABASE, table, out)
    return spark.read.schema(rows.schema).parquet(version)
