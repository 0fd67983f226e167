"""A local session with the settings the jobs are tuned for.

On a cluster, build the session with the cluster's own settings instead and
keep adaptive execution on; the jobs only read from the session they are given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None, memory: str = "8g") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("jobflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Descriptions and pages run to tens of kilobytes, so Arrow batches
        # sent to Python workers are bounded by bytes as well as by rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
