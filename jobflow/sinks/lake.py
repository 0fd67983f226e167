"""The posting lake: files partitioned by ingestion day."""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITION_COLUMN = "ingest_date"


# Rows per file, so that a busy day is split into files of bounded size.
MAX_RECORDS_PER_FILE = 2_000_000


def write_lake(rows: DataFrame, path: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Append lake rows under ``path``, one folder per ingest_date.

    Parquet is the default; ``fmt="json"`` writes JSON lines, which omit null
    fields (read them back with the lake schema).
    """
    (
        rows.write.mode(mode)
        .format(fmt)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(PARTITION_COLUMN)
        .save(path)
    )
