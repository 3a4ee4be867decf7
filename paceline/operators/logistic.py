"""Per-group four-parameter logistic curve fitting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from paceline.operators.iterative import GroupData, solve_groups

PARAMETERS = ("amplitude", "x0", "k", "base")

# Initial guesses: midpoints as fractions of a group's x range, steepness in units of 1 / range.
_INITIAL_MIDPOINTS = np.linspace(0.05, 0.95, 10)
_INITIAL_STEEPNESS = np.array([6.0, 25.0, 150.0])

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-11
_UPPER_TRIANGLE_INDICES = np.triu_indices(len(PARAMETERS))


def logistic_value(
    x: Column, amplitude: Column, x0: Column, k: Column, base: Column
) -> Column:
    """Evaluate ``amplitude / (1 + exp(-k * (x - x0))) + base``."""
    return amplitude / (1 + exp(-k * (x - x0))) + base


def fit_logistic(
    points_df: DataFrame, keys: Sequence[str], x: str, y: str, weight: str
) -> DataFrame:
    """Fit a logistic curve per group by weighted least squares. ``x`` must be unique in a group.

    Returns the keys, the count ``points``, the :data:`PARAMETERS` with ``k >= 0``, the sum of
    squared errors ``sse`` and ``converged``, which is true if perturbing any one parameter by 0.1%
    gives only a negligible improvement. Groups with fewer than four points get null parameters.

    The error has local minima, so Levenberg-Marquardt (Marquardt, 1963) runs from several initial
    guesses: a shallow curve spanning the range of ``y``, and the best candidate for each steepness.
    """
    params_ddl = ", ".join(f"{name} double" for name in PARAMETERS)
    result_ddl = f"points long, {params_ddl}, sse double, converged boolean"
    return solve_groups(points_df, keys, [x, y, weight], _fit, result_ddl)


def _fit(data: GroupData) -> list[np.ndarray]:
    num_points = data.reduce(lambda x, y, w: [np.ones_like(x)])[:, 0]
    params = np.full((data.size, len(PARAMETERS)), np.nan)
    sse = np.full(data.size, np.nan)
    converged = np.zeros(data.size, dtype=bool)
    groups = np.flatnonzero(num_points >= len(PARAMETERS))
    if groups.size:
        initial = _initial_parameters(data, groups)
        fitted, errors = _run_levenberg_marquardt(
            data, np.vstack(initial), np.repeat(groups, initial.shape[1])
        )
        best = np.arange(groups.size) * initial.shape[1] + errors.reshape(
            groups.size, -1
        ).argmin(1)
        params[groups] = _normalize_slope_sign(fitted[best])
        sse[groups] = data.reduce(_squared_error, params[groups], groups)[:, 0]
        converged[groups] = _is_minimum(data, params[groups], groups, sse[groups])
    return [num_points, *params.T, sse, converged]


def _initial_parameters(data: GroupData, groups: np.ndarray) -> np.ndarray:
    """Return initial parameters, indexed by group and then by initial guess.

    For fixed ``x0`` and ``k``, ``amplitude`` and ``base`` come from a linear least-squares fit.
    """
    bounds = data.reduce(lambda x, y, w: (-x, x, -y, y), groups=groups, how=np.maximum)
    x_min, x_max, y_min, y_max = (bounds * [-1, 1, -1, 1]).T
    x_range = (x_max - x_min)[:, None, None]
    x0, k = np.broadcast_arrays(
        x_min[:, None, None] + x_range * _INITIAL_MIDPOINTS,
        _INITIAL_STEEPNESS[:, None] / x_range,
    )
    shape_params = np.column_stack([x0.ravel(), k.ravel()])
    sums = data.reduce(_linear_fit_terms, shape_params, np.repeat(groups, x0[0].size))
    w, ws, wy, wss, wsy = sums.T.reshape(-1, *x0.shape)
    covariance = wsy - ws * wy / w
    amplitude = np.nan_to_num(covariance / (wss - ws * ws / w))
    candidates = np.stack([amplitude, x0, k, (wy - amplitude * ws) / w], axis=-1)
    best = (amplitude * covariance).argmax(axis=2)[:, :, None, None]
    shallow_guess = np.stack(
        np.broadcast_arrays(y_max - y_min, 0.0, 0.1, y_min), axis=-1
    )
    return np.concatenate(
        [shallow_guess[:, None], np.take_along_axis(candidates, best, 2)[:, :, 0]],
        axis=1,
    )


def _run_levenberg_marquardt(
    data: GroupData, params: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise all parameter sets in one batch, accepting only steps that reduce the error."""
    sums = data.reduce(_normal_equations, params, groups)
    damping = np.full(len(params), 1e-3)
    active = np.arange(len(params))
    for _ in range(_MAX_ITERATIONS):
        trial = params[active] + _damped_step(sums[active], damping[active])
        trial_sums = data.reduce(_normal_equations, trial, groups[active])
        improvement = sums[active, 0] - trial_sums[:, 0]
        accepted = (improvement > 0) & np.isfinite(trial_sums).all(axis=1)
        params[active[accepted]], sums[active[accepted]] = (
            trial[accepted],
            trial_sums[accepted],
        )
        damping[active] = np.maximum(
            damping[active] * np.where(accepted, 0.25, 6.0), 1e-12
        )
        converged = (
            np.abs(improvement) <= _CONVERGENCE_TOLERANCE * sums[active, 0] + 1e-14
        )
        active = active[~converged & (damping[active] < 1e12)]
        if not active.size:
            break
    return params, np.nan_to_num(sums[:, 0], nan=np.inf)


def _damped_step(sums: np.ndarray, damping: np.ndarray) -> np.ndarray:
    num_params = len(PARAMETERS)
    gradient = sums[:, 1 : 1 + num_params]
    upper_triangle = sums[:, 1 + num_params :]
    hessian = np.zeros((len(sums), num_params, num_params))
    hessian[:, _UPPER_TRIANGLE_INDICES[0], _UPPER_TRIANGLE_INDICES[1]] = hessian[
        :, _UPPER_TRIANGLE_INDICES[1], _UPPER_TRIANGLE_INDICES[0]
    ] = upper_triangle
    scale = np.sqrt(np.einsum("gii->gi", hessian) + 1e-12)
    scaled = np.nan_to_num(hessian / scale[:, :, None] / scale[:, None, :])
    damped = scaled + damping[:, None, None] * np.eye(num_params)
    return np.linalg.solve(damped, (gradient / scale)[:, :, None])[:, :, 0] / scale


def _normalize_slope_sign(params: np.ndarray) -> np.ndarray:
    """Return equivalent curve parameters with ``k >= 0``."""
    amplitude, x0, k, base = params.T
    return np.where(
        k[:, None] < 0, np.column_stack([-amplitude, x0, -k, base + amplitude]), params
    )


def _is_minimum(
    data: GroupData, params: np.ndarray, groups: np.ndarray, sse: np.ndarray
) -> np.ndarray:
    perturbations = 1 + 0.001 * np.vstack(
        [np.eye(len(PARAMETERS)), -np.eye(len(PARAMETERS))]
    )
    perturbed_params = np.vstack(params[:, None] * perturbations)
    errors = data.reduce(
        _squared_error, perturbed_params, np.repeat(groups, len(perturbations))
    )
    return sse - errors.reshape(len(groups), -1).min(axis=1) <= 1e-4 * sse + 1e-6


def _sigmoid(x: np.ndarray, x0: np.ndarray, k: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-k * (x - x0)))


def _linear_fit_terms(*columns: np.ndarray) -> list[np.ndarray]:
    x, y, w, x0, k = columns
    s = _sigmoid(x, x0, k)
    return [w, w * s, w * y, w * s * s, w * s * y]


def _squared_error(*columns: np.ndarray) -> list[np.ndarray]:
    x, y, w, amplitude, x0, k, base = columns
    return [w * (y - (amplitude * _sigmoid(x, x0, k) + base)) ** 2]


def _normal_equations(*columns: np.ndarray) -> list[np.ndarray]:
    x, y, w, amplitude, x0, k, base = columns
    s = _sigmoid(x, x0, k)
    residual = y - (amplitude * s + base)
    slope = amplitude * s * (1 - s)
    jacobian = [s, -k * slope, (x - x0) * slope, np.ones_like(x)]
    weighted_jacobian = [w * derivative for derivative in jacobian]
    return [
        w * residual * residual,
        *(derivative * residual for derivative in weighted_jacobian),
        *(weighted_jacobian[i] * jacobian[j] for i, j in zip(*_UPPER_TRIANGLE_INDICES)),
    ]
