"""Top-N selection and deduplication per group.

Spark limits each group to ``limit`` rows per map task before the shuffle, so a hot key has the
same per-task bound on shuffled rows as any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

Order = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).where(
            col(rank_col) <= limit
        )

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        # Spark does not push down limits this large, so apply one per input partition first.
        df = rank_and_limit(
            df.withColumn("_source", spark_partition_id()), *keys, "_source"
        )
    return rank_and_limit(df, *keys).drop("_source")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "_first").drop("_first")


def get_latest_records(df: DataFrame, key: str, *recency_cols: str) -> DataFrame:
    """Return the latest record for each ``key``, comparing ``recency_cols`` in order."""
    return first_per_group(df, [key], [desc(column) for column in recency_cols])
