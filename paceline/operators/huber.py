"""Per-group robust linear regression using the Huber loss."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from paceline.operators.iterative import GroupData, solve_groups

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-13


def fit_huber_line(
    df: DataFrame, keys: Sequence[str], x: str, y: str, delta: float
) -> DataFrame:
    """Minimise each group's Huber loss: quadratic in residuals up to ``delta``, linear beyond.

    Returns the keys, ``n``, ``slope``, ``intercept`` and ``loss``; the last three are null for
    groups with fewer than two distinct ``x`` values.

    Iteratively reweighted least squares always reduces the loss, but converges slowly. Newton's
    method converges in a few steps, but can overshoot. They differ only in the curvature assigned
    to outliers, so a damping factor between 0 and 1 interpolates between them: it decreases after
    an accepted step and increases after a rejected one.
    """
    result_ddl = "n long, slope double, intercept double, loss double"
    return solve_groups(df, keys, [x, y], partial(_fit, delta=delta), result_ddl)


def _fit(data: GroupData, delta: float) -> list[np.ndarray]:
    n, x_sum, y_sum = data.reduce(lambda x, y: (np.ones_like(x), x, y)).T
    has_distinct_x = data.reduce(lambda x, y: (x, -x), how=np.maximum).sum(axis=1) > 0
    terms = partial(_loss_and_derivatives, delta=delta)
    params = np.column_stack([x_sum / n, y_sum / n, np.zeros(data.size)])
    sums = data.reduce(terms, params)
    damping = np.ones(data.size)
    active = np.flatnonzero(has_distinct_x)
    for _ in range(_MAX_ITERATIONS):
        if not active.size:
            break
        trial = params[active] + _compute_step(sums[active], damping[active])
        trial_sums = data.reduce(terms, trial, active)
        improvement = sums[active, 0] - trial_sums[:, 0]
        accepted = improvement > 0
        params[active[accepted]], sums[active[accepted]] = (
            trial[accepted],
            trial_sums[accepted],
        )
        stalled = ~accepted & (damping[active] == 1)
        damping[active] = np.clip(
            damping[active] * np.where(accepted, 0.2, 8.0), 1e-10, 1.0
        )
        active = active[
            ~stalled
            & ~(np.abs(improvement) <= _CONVERGENCE_TOLERANCE * sums[active, 0])
        ]
    if active.size:
        log.warning(
            "%d lines had not settled after %d iterations", active.size, _MAX_ITERATIONS
        )
    x_mean, centred_intercept, slope = params.T
    fitted = (slope, centred_intercept - slope * x_mean, sums[:, 0])
    return [n, *(np.where(has_distinct_x, column, np.nan) for column in fitted)]


def _loss_and_derivatives(*columns: np.ndarray, delta: float) -> list[np.ndarray]:
    """Return the per-row loss, negative gradient, and inlier and outlier curvature terms.

    The line passes through ``(x_mean, centred_intercept)``.
    """
    x, y, x_mean, centred_intercept, slope = columns
    x_centred = x - x_mean
    residual = y - centred_intercept - slope * x_centred
    clipped = np.clip(residual, -delta, delta)
    inlier_weight = (clipped == residual).astype(float)
    outlier_weight = (1 - inlier_weight) * delta / np.maximum(np.abs(residual), delta)
    curvature = [
        weight * x_centred**power
        for weight in (inlier_weight, outlier_weight)
        for power in range(3)
    ]
    return [
        clipped * (residual - clipped / 2),
        clipped,
        clipped * x_centred,
        *curvature,
    ]


def _compute_step(sums: np.ndarray, damping: np.ndarray) -> np.ndarray:
    neg_grad_intercept, neg_grad_slope = sums[:, 1:3].T
    h00, h01, h11 = (sums[:, 3:6] + damping[:, None] * sums[:, 6:9]).T
    determinant = h00 * h11 - h01 * h01
    intercept_step = (h11 * neg_grad_intercept - h01 * neg_grad_slope) / determinant
    slope_step = (h00 * neg_grad_slope - h01 * neg_grad_intercept) / determinant
    return np.column_stack([np.zeros(len(sums)), intercept_step, slope_step])
