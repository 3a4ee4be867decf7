"""Classify points as work or rest with a model trained on device lap labels.

Variation between runners exceeds the variation between one runner's intervals, so every feature is
computed relative to the surrounding minutes of the same recording.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from paceline.functions.geo import DistanceModel
from paceline.functions.times import utc_date
from paceline.operators.groups import order_groups
from paceline.operators.linear_model import Weights, train_weights, weighted_sum
from paceline.tracks.clock import build_lag_columns, compute_step_speed, classify_step
from paceline.tracks.points import compute_step_length

FEATURES = ("speed_now", "speed_near", "cadence_near", "pulse_ahead", "pulse_trend")
LABELS = ("work", "rest")

# Days of the month divisible by this number are held out of training for model evaluation.
HOLDOUT_DAY = 4

_CONTEXT_POINTS = 150
_SIGNAL_COLUMNS = ("speed_mm_s", "hr", "cad")


def build_point_features(points: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` for each distinct timestamp of a recording.

    ``lap_kind`` and ``held_out`` are included for training but are not used by any feature.
    """
    if "lap_kind" not in points.columns:
        points = points.withColumn("lap_kind", lit(None).cast("string"))
    value_cols = ("lat", "lon", "hr", "cad", "ele", "lap_kind")
    series = order_groups(
        points.where(isnotnull("point_time")).select(
            "activity", "point_time", *value_cols
        ),
        ["activity"],
        ["point_time", *map(asc_nulls_last, value_cols)],
        lookback=_CONTEXT_POINTS + 1,
        lookahead=_CONTEXT_POINTS,
        distinct_on=["point_time"],
    )
    window = series.window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def mean(signal: str, preceding: int, following: int) -> Column:
        return _moving_mean(signal, window, preceding, following)

    def baseline(signal: str) -> Column:
        return mean(signal, _CONTEXT_POINTS, _CONTEXT_POINTS)

    def relative_speed(half_width: int) -> Column:
        return (
            try_divide(
                mean("speed_mm_s", half_width, half_width), baseline("speed_mm_s")
            )
            - 1
        )

    features = {
        "speed_now": _scale_feature(relative_speed(2), 0.2),
        "speed_near": _scale_feature(relative_speed(7), 0.2),
        "cadence_near": _scale_feature(mean("cad", 3, 3) - baseline("cad"), 4),
        "pulse_ahead": _scale_feature(mean("hr", 0, 20) - baseline("hr"), 10),
        "pulse_trend": _scale_feature(mean("hr", 0, 6) - mean("hr", 6, 0), 4),
    }
    speed = when(classify_step() == "ok", floor(compute_step_speed() * 1000))
    return (
        series.with_columns(**build_lag_columns(window))
        .with_columns(step=compute_step_length(DistanceModel.HAVERSINE))
        .with_columns(speed_mm_s=speed)
        .with_columns(
            **{
                f"{signal}_sum": F.sum(zeroifnull(signal)).over(cumulative_window)
                for signal in _SIGNAL_COLUMNS
            },
            **{
                f"{signal}_count": count(signal).over(cumulative_window)
                for signal in _SIGNAL_COLUMNS
            },
        )
        .with_columns(
            **features, held_out=dayofmonth(utc_date("point_time")) % HOLDOUT_DAY == 0
        )
        .to_frame()
        .select("activity", "point_time", "held_out", "lap_kind", *FEATURES)
    )


def train_classifier(point_features: DataFrame) -> Weights:
    """Fit a logistic regression to the labelled points that are not held out."""
    training_set = point_features.where(
        ~col("held_out") & col("lap_kind").isin(*LABELS)
    )
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial")
    return train_weights(training_set, FEATURES, col("lap_kind") == "work", estimator)


def classify_points(point_features: DataFrame, weights: Weights) -> DataFrame:
    """Add the probability ``p_work`` (0.5 for an untrained model) and the ``predicted`` label."""
    p_work = coalesce(1 / (1 + exp(-weighted_sum(weights))), lit(0.5))
    predicted = when(col("p_work") >= 0.5, "work").otherwise("rest")
    return (
        point_features.withColumn("p_work", p_work)
        .withColumn("predicted", predicted)
        .drop(*FEATURES)
    )


def compute_holdout_recall(predictions: DataFrame) -> DataFrame:
    """Compute recall per label on the holdout set."""
    is_correct = (col("predicted") == col("lap_kind")).cast("double")
    return (
        predictions.where(col("held_out") & col("lap_kind").isin(*LABELS))
        .groupBy("lap_kind")
        .agg(count("*").alias("moments"), avg(is_correct).alias("recall"))
    )


def _moving_mean(
    signal: str, window: WindowSpec, preceding: int, following: int
) -> Column:
    """Compute a moving mean from cumulative sums, so the cost is independent of window size."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def moving_sum(cumulative_col: str) -> Column:
        end_value = coalesce(
            lead(cumulative_col, following).over(window),
            last(cumulative_col).over(unbounded_window),
        )
        return end_value - lag(cumulative_col, preceding + 1, 0).over(window)

    return try_divide(moving_sum(f"{signal}_sum"), moving_sum(f"{signal}_count"))


def _scale_feature(difference: Column, scale: float) -> Column:
    """Scale a feature to [-1, 1] with tanh to limit the effect of outliers. Nulls become 0."""
    return coalesce(tanh(difference / scale), lit(0.0))
