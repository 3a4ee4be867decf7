"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, a local session falls back to a temporary directory. On a cluster this
    raises an error instead, because local disk is lost along with its executor.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paceline-")
    if not current_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame that reads the stored result."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
