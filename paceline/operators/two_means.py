"""One-dimensional k-means (k=2) that splits each group's values into a low and a high cluster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from paceline.operators.iterative import GroupData, solve_groups
from paceline.operators.skew import HotKeys

# A value must exceed the threshold by this much, so that rounding never splits equal values.
_TOLERANCE = 1e-9


def fit_two_means(
    df: DataFrame, keys: Sequence[str], value: str, hot: HotKeys | None = None
) -> DataFrame:
    """Find the threshold that separates each group's low and high clusters.

    The threshold starts at the group mean and is set to the midpoint of the two cluster means
    until it converges. A group with no high values keeps its mean as the threshold and has a null
    ``high_mean``.
    """
    result_schema = (
        "n long, high_n long, low_mean double, high_mean double, threshold double"
    )
    return solve_groups(df, keys, [value], _solve_threshold, result_schema, hot)


def _solve_threshold(data: GroupData) -> list[np.ndarray]:
    n, total = data.reduce(lambda value: (np.ones_like(value), value)).T
    threshold, low_mean = total / n, total / n
    high_n = np.zeros(data.size)
    high_mean = np.full(data.size, np.nan)
    active = np.arange(data.size)
    while active.size:
        new_high_n, high_total = data.reduce(
            _high_cluster_terms, threshold[active, None], active
        ).T
        changed = (
            (new_high_n != high_n[active]) & (new_high_n > 0) & (new_high_n < n[active])
        )
        active = active[changed]
        new_high_n = new_high_n[changed]
        high_total = high_total[changed]
        high_n[active] = new_high_n
        high_mean[active] = high_total / new_high_n
        low_mean[active] = (total[active] - high_total) / (n[active] - new_high_n)
        threshold[active] = (low_mean[active] + high_mean[active]) / 2
    return [n, high_n, low_mean, high_mean, threshold]


def _high_cluster_terms(
    value: np.ndarray, threshold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_high = value > threshold + _TOLERANCE
    return is_high, is_high * value
