"""Exact quantiles and box plot statistics.

Both are computed from ranks in sorted order, because Spark's ``percentile`` would hold all the
distinct values of a group in the memory of one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from paceline.operators.groups import count_of, max_of, order_groups, sum_of

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values this close to a fence are inliers, so that rounding errors never produce an outlier.
_FENCE_TOLERANCE = 1e-9


def quantiles_from_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated quantiles from a frequency table with a ``count`` column.

    Returns the keys, the total count ``n`` and one column per entry of ``probabilities``.
    """
    ranked_df = (
        order_groups(counts_df.where(isnotnull(value_col)), keys, [value_col])
        .with_running(_through=sum_of("count"))
        .with_totals(n=sum_of("count"))
        .to_frame()
    )
    first_rank = col("_through") - col("count")

    def quantile(probability: float) -> Column:
        lower, upper = _neighbours(probability, first_rank, value_col)
        return _interpolate(probability, F.max(lower), F.max(upper))

    return ranked_df.groupBy(*keys, "n").agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def with_fences(
    df: DataFrame, keys: Sequence[str], value_col: str, whis: float = 1.5
) -> DataFrame:
    """Drop null values and add the group's ``n`` and quartiles, and the outlier flag ``side``.

    ``side`` is ``low`` or ``high`` for values more than ``whis`` interquartile ranges below Q1 or
    above Q3, and null otherwise.
    """
    aggregates, quartiles = {}, {}
    for name, probability in QUARTILES.items():
        lower, upper = _neighbours(probability, col("_place"), value_col)
        aggregates |= {f"_below_{name}": max_of(lower), f"_above_{name}": max_of(upper)}
        quartiles[name] = _interpolate(
            probability, col(f"_below_{name}"), col(f"_above_{name}")
        )
    fence_offset = whis * (col("q3") - col("q1")) + _FENCE_TOLERANCE
    outlier_side = when(col(value_col) < col("q1") - fence_offset, "low").when(
        col(value_col) > col("q3") + fence_offset, "high"
    )
    return (
        order_groups(df.where(isnotnull(value_col)), keys, [value_col], index="_place")
        .with_totals(n=count_of())
        .with_totals(**aggregates)
        .with_columns(**quartiles)
        .with_columns(side=outlier_side)
        .to_frame()
        .drop("_place", *aggregates)
    )


def box_stats(flagged_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Aggregate the output of :func:`with_fences` into box plot statistics for each group.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """
    inlier_value = when(isnull("side"), col(value_col))
    return flagged_df.groupBy(*keys, "n", *QUARTILES).agg(
        least(F.min(inlier_value), "q1").alias("whisker_lo"),
        greatest(F.max(inlier_value), "q3").alias("whisker_hi"),
        count("side").alias("outliers"),
    )


def _neighbours(
    probability: float, rank: Column, value_col: str
) -> tuple[Column, Column]:
    """Return two columns whose maxima are the order statistics that bracket the quantile."""
    target_rank = probability * (col("n") - 1)
    return when(rank <= floor(target_rank), col(value_col)), when(
        rank <= ceil(target_rank), col(value_col)
    )


def _interpolate(probability: float, lower: Column, upper: Column) -> Column:
    target_rank = probability * (col("n") - 1)
    return lower + (upper - lower) * (target_rank - floor(target_rank))
