"""Fit curves of power against grade, one per profile (athlete and category).

Polynomials model typical power and are fitted to all of ``study_efforts``. Logarithmic and logistic
curves model peak power and are fitted to ``best_power``, the maximum power at each grade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    log,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    pmod,
    sqrt,
    struct,
    var_pop,
    when,
)

from paceline.functions.grades import STUDY_GRADE_BOUNDS
from paceline.operators.grids import expand_linspace_grid, rounded_x, expand_step_grid
from paceline.operators.groups import GroupedRows, group_rows, order_groups
from paceline.operators.huber import fit_huber_line
from paceline.operators.logistic import fit_logistic, logistic_value
from paceline.operators.polynomial import evaluate_polynomial, with_polynomials
from paceline.rides.power import (
    ALL_CATEGORIES,
    PROFILE_KEYS,
    filter_by_grade,
    filter_has_power,
    with_shifted_grade,
)
from paceline.scratch import materialize

DEGREES = (1, 2, 3)
LOGISTIC_COLUMNS = ("amplitude", "x0", "k", "base_power")

# A higher degree must lower the cross-validated error by more than this to be chosen.
_ERROR_TOLERANCE = 1e-6


def fit_polynomial_models(
    study_efforts: DataFrame, degrees: Sequence[int] = DEGREES
) -> DataFrame:
    """Fit a polynomial of each degree, returning coefficients ``c0``, ``c1``, ... and ``rmse``.

    A model with more coefficients than its profile has distinct grades is null. ``min_grade`` and
    ``max_grade`` give the range on which it was fitted.
    """
    grade_stats = group_rows(
        _aggregate_by_grade(study_efforts, PROFILE_KEYS), PROFILE_KEYS
    )
    fitted = with_polynomials(
        grade_stats, "avg_grade", "mean_power", col("efforts"), max(degrees)
    )

    def build_model_struct(degree: int) -> Column:
        squared_error = _squared_error("efforts", f"residual_{degree}", "scatter")
        exponents = range(max(degrees) + 1)
        return struct(
            lit(degree).alias("degree"),
            F.sum("efforts").alias("n"),
            *(
                F.max(get(f"coefficients_{degree}", p)).alias(f"c{p}")
                for p in exponents
            ),
            sqrt(F.sum(squared_error) / F.sum("efforts")).alias("rmse"),
            F.min("avg_grade").alias("min_grade"),
            F.max("avg_grade").alias("max_grade"),
        )

    models = (
        fitted.to_frame()
        .groupBy(*PROFILE_KEYS)
        .agg(array(*map(build_model_struct, degrees)).alias("models"))
    )
    return models.select(*PROFILE_KEYS, inline("models"))


def evaluate_polynomial_curves(models: DataFrame, step: float = 0.1) -> DataFrame:
    """Evaluate each polynomial at every ``step`` of its range, as model ``poly<degree>``."""
    coefficients = [
        col(name) for name in models.columns if name[0] == "c" and name[1:].isdigit()
    ]
    grid = expand_step_grid(
        models.where(isnotnull("c0")), "min_grade", "max_grade", step
    )
    model_name = concat(lit("poly"), col("degree").cast("string"))
    y = evaluate_polynomial(coefficients, col("x"))
    return grid.select(
        *PROFILE_KEYS, model_name.alias("model"), "i", rounded_x(), y.alias("y")
    )


def cross_validate_degrees(
    study_efforts: DataFrame, degrees: Sequence[int] = DEGREES, num_folds: int = 5
) -> DataFrame:
    """Cross-validate each degree and mark the lowest within tolerance of the best as ``chosen``.

    Efforts from one ride are correlated through wind and rider form, so whole rides are held out:
    a ride's fold is its id modulo ``num_folds``. Profiles where any fold cannot fit the highest
    degree are dropped.
    """
    power = col("avg_power")
    is_test = pmod("activity_id", lit(num_folds)) == col("fold")
    train_power = when(~is_test, power)
    test_power = when(is_test, power)
    grade_stats = materialize(
        filter_has_power(study_efforts)
        .withColumn("fold", explode(lit(list(range(num_folds)))))
        .groupBy(*PROFILE_KEYS, "fold", "avg_grade")
        .agg(
            count(train_power).alias("fitted"),
            coalesce(avg(train_power), lit(0.0)).alias("fitted_mean"),
            count(test_power).alias("tested"),
            avg(test_power).alias("tested_mean"),
            (var_pop(test_power) * count(test_power)).alias("scatter"),
        )
    )
    fold_groups = group_rows(grade_stats, [*PROFILE_KEYS, "fold"])
    fits = with_polynomials(
        fold_groups, "avg_grade", "fitted_mean", col("fitted"), max(degrees)
    )

    def cv_rmse(degree: int) -> Column:
        test_residual = (
            col(f"residual_{degree}") + col("tested_mean") - col("fitted_mean")
        )
        return sqrt(
            F.sum(_squared_error("tested", test_residual, "scatter")) / F.sum("tested")
        )

    errors = col("errors")
    within_tolerance = map_filter(
        errors, lambda _, e: e <= col("lowest_error") + _ERROR_TOLERANCE
    )
    return (
        fits.to_frame()
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.sum("tested").alias("n"),
            every(isnotnull(f"residual_{max(degrees)}")).alias("always_fitted"),
            map_from_arrays(lit([*degrees]), array(*map(cv_rmse, degrees))).alias(
                "errors"
            ),
        )
        .where("always_fitted")
        .withColumn("lowest_error", array_min(map_values(errors)))
        .withColumn("choice", array_min(map_keys(within_tolerance)))
        .select(
            *PROFILE_KEYS, "n", "choice", explode(errors).alias("degree", "cv_rmse")
        )
        .withColumn("chosen", col("degree") == col("choice"))
        .select(*PROFILE_KEYS, "degree", "n", "cv_rmse", "chosen")
    )


def fit_log_models(best_power: DataFrame) -> DataFrame:
    """Fit ``a + b * ln(grade - x_min + 1)``; null for a profile with a single point."""
    return _log_coefficients(_with_log_fit(group_rows(best_power, PROFILE_KEYS)))


def fit_log_curves(best_power: DataFrame) -> DataFrame:
    """Evaluate each logarithmic fit at the observed grades, as model ``log``."""
    return _log_predictions(
        _with_log_fit(order_groups(best_power, PROFILE_KEYS, ["avg_grade"], index="i"))
    )


def fit_log_models_and_curves(best_power: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of :func:`fit_log_models` and :func:`fit_log_curves` from a single fit."""
    fitted = materialize(
        _with_log_fit(order_groups(best_power, PROFILE_KEYS, ["avg_grade"], index="i"))
    )
    return _log_coefficients(fitted), _log_predictions(fitted)


def fit_logistic_models(best_power: DataFrame) -> DataFrame:
    """Fit ``amplitude / (1 + exp(-k * (grade - x0))) + base_power`` to each profile."""
    points = best_power.withColumn("weight", lit(1.0))
    models = fit_logistic(points, PROFILE_KEYS, "avg_grade", "avg_power", "weight")
    return models.withColumnsRenamed({"points": "n", "base": "base_power"})


def evaluate_logistic_curves(
    models: DataFrame, bounds: DataFrame, num_points: int = 100
) -> DataFrame:
    """Evaluate each logistic model across the athlete's full grade range in ``bounds``."""
    overall_bounds = bounds.where(col("category") == ALL_CATEGORIES)
    models_with_bounds = models.where(isnotnull("amplitude")).join(
        overall_bounds.select("athlete_id", "min_grade", "max_grade"), "athlete_id"
    )
    y = logistic_value(col("x"), *map(col, LOGISTIC_COLUMNS))
    grid = expand_linspace_grid(
        models_with_bounds, "min_grade", "max_grade", num_points
    ).withColumn("x", rounded_x())
    return grid.select(*PROFILE_KEYS, "i", "x", y.alias("y"), *LOGISTIC_COLUMNS)


def fit_pooled_logistic_models(study_efforts: DataFrame) -> DataFrame:
    """Fit one logistic curve per category, pooling the efforts of all athletes."""
    grade_stats = _aggregate_by_grade(study_efforts, ["category"])
    totals = grade_stats.groupBy("category").agg(
        F.sum("efforts").alias("n"), F.sum("scatter").alias("scatter")
    )
    rmse = sqrt((col("sse") + col("scatter")) / col("n"))
    return (
        fit_logistic(grade_stats, ["category"], "avg_grade", "mean_power", "efforts")
        .withColumnRenamed("base", "base_power")
        .join(totals, "category")
        .select("category", "n", *LOGISTIC_COLUMNS, rmse.alias("rmse"))
    )


def fit_robust_lines(efforts: DataFrame, delta_watts: float = 25.0) -> DataFrame:
    """Fit a Huber regression line per profile. Takes raw efforts, as it is robust to outliers."""
    efforts_with_power = filter_has_power(filter_by_grade(efforts, STUDY_GRADE_BOUNDS))
    return fit_huber_line(
        efforts_with_power, PROFILE_KEYS, "avg_grade", "avg_power", delta_watts
    )


def score_efforts(efforts: DataFrame, models: DataFrame) -> DataFrame:
    """Score efforts as the ratio of actual power to the :func:`fit_log_models` prediction.

    A ``score`` above 1 exceeds the athlete's predicted best power at that grade. The prediction is
    null below the lowest grade a model was fitted on.
    """
    grade_offset = col("avg_grade") - col("x_min")
    expected_watts = when(
        grade_offset >= 0, col("a") + col("b") * log(grade_offset + 1)
    )
    score = when(col("expected_watts") > 0, col("avg_power") / col("expected_watts"))
    # Materialize the models so AQE can split partitions skewed by athletes with many efforts.
    model_params = materialize(models.select(*PROFILE_KEYS, "x_min", "a", "b"))
    return (
        filter_has_power(filter_by_grade(efforts, STUDY_GRADE_BOUNDS))
        .join(model_params, list(PROFILE_KEYS), "left")
        .withColumn("expected_watts", expected_watts)
        .withColumn("score", score)
        .select(
            "effort_id",
            *PROFILE_KEYS,
            "avg_grade",
            "avg_power",
            "expected_watts",
            "score",
        )
    )


def _with_log_fit(profiles: GroupedRows) -> DataFrame:
    """Add a linear fit of power against log-transformed grade to each profile's points."""
    points = with_shifted_grade(profiles).with_columns(log_grade=log("shifted_grade"))
    return with_polynomials(points, "log_grade", "avg_power", lit(1.0), 1).to_frame()


def _log_coefficients(fitted: DataFrame) -> DataFrame:
    return fitted.groupBy(*PROFILE_KEYS).agg(
        count("*").alias("n"),
        F.min("avg_grade").alias("x_min"),
        F.max(get("coefficients_1", 0)).alias("a"),
        F.max(get("coefficients_1", 1)).alias("b"),
        sqrt(avg(col("residual_1") ** 2)).alias("rmse"),
    )


def _log_predictions(fitted: DataFrame) -> DataFrame:
    return (
        fitted.withColumns(
            {"x": col("avg_grade"), "y": col("avg_power") - col("residual_1")}
        )
        .where(isnotnull("y"))
        .select(
            *PROFILE_KEYS,
            lit("log").alias("model"),
            col("i").cast("int"),
            rounded_x(),
            "y",
        )
    )


def _aggregate_by_grade(
    study_efforts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Pre-aggregate efforts by grade. Least squares on count-weighted means gives the same fit."""
    return materialize(
        filter_has_power(study_efforts)
        .groupBy(*group_keys, "avg_grade")
        .agg(
            count("*").alias("efforts"),
            avg("avg_power").alias("mean_power"),
            (var_pop("avg_power") * count("*")).alias("scatter"),
        )
    )


def _squared_error(
    count_col: str, mean_residual: Column | str, within_ss_col: str
) -> Column:
    """Compute a group's total squared error from its mean residual and within-group sum of squares."""
    return col(count_col) * F.pow(mean_residual, 2) + col(within_ss_col)
