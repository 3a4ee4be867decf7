"""Per-group linear and polynomial least-squares regression using only Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from paceline.operators.groups import GroupedRows, count_of, sum_of


def line_fit(x_col: str, y_col: str) -> list[Column]:
    """Return the aggregates ``n``, ``slope`` and ``intercept`` of a linear regression.

    The slope and intercept are null if ``x_col`` has fewer than two distinct values.
    """
    has_distinct_x = F.min(x_col) < F.max(x_col)
    return [
        count("*").alias("n"),
        when(has_distinct_x, regr_slope(y_col, x_col)).alias("slope"),
        when(has_distinct_x, regr_intercept(y_col, x_col)).alias("intercept"),
    ]


def with_polynomials(
    groups: GroupedRows, x_col: str, y_col: str, weight: Column, max_degree: int
) -> GroupedRows:
    """Fit polynomials of degree 0 to ``max_degree`` to each group by weighted least squares.

    For each degree ``d``, adds ``residual_d`` and ``coefficients_d``, an array in ascending powers
    of x. Both are null if the group has at most ``d`` rows with positive weight. Those rows must
    have distinct ``x_col`` values. Rows with weight 0 get predictions but do not affect the fit.

    Each pass builds the next orthogonal polynomial over the group's points (Forsythe, 1957) and
    projects the remaining residual onto it. The normal equations would need only one pass, but are
    ill-conditioned when the x values are close together. All passes share one shuffle.
    """
    x = col(x_col)
    groups = groups.with_columns(_basis=lit(1.0), _lower=lit(0.0), _left=col(y_col))
    basis_coeffs = [lit(1.0)]
    prev_basis_coeffs = []
    fit_coeffs = []
    temp_cols = ["_basis", "_lower", "_left", "_moment", "_share", "_points"]
    for degree in range(max_degree + 1):
        norm_col, gain_col, shift_col, decay_col = (
            f"_{name}_{degree}" for name in ("norm", "gain", "shift", "decay")
        )
        temp_cols += [norm_col, gain_col, shift_col, decay_col]
        basis = col("_basis")
        aggregates = {
            norm_col: sum_of(weight * basis * basis),
            "_moment": sum_of(weight * basis * basis * x),
            "_share": sum_of(weight * basis * col("_left")),
        }
        if degree == 0:
            aggregates["_points"] = count_of(weight > 0)
        recurrence = {
            gain_col: when(col("_points") > degree, try_divide("_share", norm_col)),
            shift_col: try_divide("_moment", norm_col),
            decay_col: (
                try_divide(norm_col, f"_norm_{degree - 1}") if degree else lit(0.0)
            ),
        }
        residual = col("_left") - col(gain_col) * basis
        fit_coeffs = _add_polynomials(
            fit_coeffs, _scale_polynomial(basis_coeffs, col(gain_col))
        )
        results = {
            f"residual_{degree}": residual,
            f"coefficients_{degree}": when(isnotnull(gain_col), array(*fit_coeffs)),
            "_left": residual,
            "_basis": (x - col(shift_col)) * basis - col(decay_col) * col("_lower"),
            "_lower": basis,
        }
        groups = (
            groups.with_totals(**aggregates)
            .with_columns(**recurrence)
            .with_columns(**results)
        )
        correction = _add_polynomials(
            _scale_polynomial(basis_coeffs, -col(shift_col)),
            _scale_polynomial(prev_basis_coeffs, -col(decay_col)),
        )
        basis_coeffs, prev_basis_coeffs = (
            _add_polynomials([lit(0.0), *basis_coeffs], correction),
            basis_coeffs,
        )
    return groups.drop(*temp_cols)


def evaluate_polynomial(coefficients: Sequence[Column], x: Column) -> Column:
    """Evaluate a polynomial at ``x``. Coefficients are in ascending powers; nulls count as 0."""
    descending_coeffs = [
        coalesce(coefficient, lit(0.0)) for coefficient in reversed(coefficients)
    ]
    return reduce(lambda acc, coefficient: acc * x + coefficient, descending_coeffs)


def _scale_polynomial(polynomial: list[Column], factor: Column) -> list[Column]:
    return [factor * coefficient for coefficient in polynomial]


def _add_polynomials(left: list[Column], right: list[Column]) -> list[Column]:
    sums = [a + b for a, b in zip(left, right)]
    return sums + left[len(sums) :] + right[len(sums) :]
