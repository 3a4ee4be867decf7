"""Materialize intermediate tables in shared storage so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paceline.scratch import new_scratch_path
from paceline.session import ARROW_BATCH_BYTES_KEY, cap_size_settings, session_settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS_PER_SUMMARY_FILE = 16
_PYTHON_BATCH_BYTES = 2 << 20


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back.

    Shuffle files are not needed after the write, so Spark is configured to clean them up
    immediately. A multi-step job then keeps only one step's shuffle files at a time. Arrow batches
    are kept small because both the JVM and the Python worker buffer them off-heap.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    arrow_batch_conf = cap_size_settings(
        spark, _PYTHON_BATCH_BYTES, ARROW_BATCH_BYTES_KEY
    )
    with session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true", **arrow_batch_conf}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_summary(df: DataFrame, label: str) -> DataFrame:
    """Coalesce and :func:`materialize` an aggregate that is much smaller than the corpus.

    Shuffle partitions are sized for the corpus, so writing one file each would create tiny files.
    """
    spark = df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SUMMARY_FILE
    )
    return materialize(
        df.coalesce(max(num_files, spark.sparkContext.defaultParallelism)), label
    )
