"""Evenly spaced grids for evaluating fitted curves: one row per point, with ``i`` and ``x``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, sequence, when


def expand_linspace_grid(
    df: DataFrame, start_col: str, stop_col: str, num_points: int = 100
) -> DataFrame:
    """Explode each row into ``num_points`` points from ``start_col`` to ``stop_col``, inclusive."""
    exploded_df = df.withColumn("i", explode(sequence(lit(0), lit(num_points - 1))))
    width = col(stop_col) - col(start_col)
    return exploded_df.withColumn(
        "x", col(start_col) + col("i") * width / max(num_points - 1, 1)
    )


def expand_step_grid(
    df: DataFrame, start_col: str, stop_col: str, step: float = 0.1
) -> DataFrame:
    """Explode each row into points ``step`` apart from ``start_col`` to ``stop_col`` (excluded)."""
    num_points = ceil((col(stop_col) - col(start_col)) / step).cast("int")
    exploded_df = df.withColumn(
        "i", explode(when(num_points > 0, sequence(lit(0), num_points - 1)))
    )
    return exploded_df.withColumn("x", col(start_col) + step * col("i"))


def rounded_x() -> Column:
    """Round ``x`` to nine decimal places to remove floating-point noise from grid construction."""
    return F.round("x", 9).alias("x")
