"""Estimate segment grades from effort data to validate stored grades and impute missing ones.

Steep roads are ridden slowly and at high power, so grade is regressed on each segment's mean log
speed, power and time.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from paceline.functions.grades import STUDY_GRADE_BOUNDS, grade_between
from paceline.operators import linear_model
from paceline.rides.extract import RideTables
from paceline.scratch import materialize

# Segments whose id is divisible by this value are held out as the test set.
TEST_SEGMENT_MODULUS = 5


def audit_grades(tables: RideTables, tolerance: float = 10.0) -> DataFrame:
    """Compute each ridden segment's ``estimated_grade`` and flag ``suspect`` stored grades.

    ``role`` is ``missing`` or ``out_of_range`` for an invalid stored grade, otherwise ``test`` or
    ``train``. The model is fitted on ``train`` rows only; if there are none, estimates are null.
    """
    grade = col("average_grade")
    role = (
        when(grade.isNull(), "missing")
        .when(~grade_between("average_grade", STUDY_GRADE_BOUNDS), "out_of_range")
        .when(col("segment_id") % TEST_SEGMENT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = _build_features()
    segment_stats = _segment_effort_stats(tables).join(
        tables.segments, "segment_id", "left"
    )
    segments = materialize(segment_stats.withColumns({"role": role, **features}))
    weights = linear_model.train_weights(
        segments.where("role = 'train'"),
        list(features),
        grade,
        LinearRegression(regParam=0.001),
    )
    estimate = linear_model.weighted_sum(weights)
    return segments.select(
        "segment_id",
        "efforts",
        "average_grade",
        "role",
        estimate.alias("estimated_grade"),
        (F.abs(estimate - grade) > tolerance).eqNullSafe(True).alias("suspect"),
    )


def _segment_effort_stats(tables: RideTables) -> DataFrame:
    distances = (
        tables.details.select(inline("segment_efforts"))
        .groupBy(col("id").alias("effort_id"))
        .agg(F.max("distance").alias("distance"))
    )

    def mean_log(value: Column, lower: float, upper: float) -> Column:
        clipped = greatest(least(value, lit(upper)), lit(lower))
        return F.round(avg(when(value > 0, log(clipped))), 6)

    return (
        tables.efforts.where(isnotnull("segment_id"))
        .join(distances, "effort_id", "left")
        .groupBy("segment_id")
        .agg(
            count("*").alias("efforts"),
            mean_log(try_divide("distance", "elapsed_time"), 0.5, 30).alias("speed"),
            mean_log(col("average_watts") / 200, 0.1, 5).alias("power"),
            mean_log(col("elapsed_time") / 120, 0.01, 100).alias("time"),
        )
    )


def _build_features() -> dict[str, Column]:
    speed, power, time = map(col, ("speed", "power", "time"))
    terms = [speed, speed**2, speed**3, power, power**2, speed * power, time]
    terms += [column.isNull().cast("double") for column in (speed, power)]
    return {f"term_{i}": zeroifnull(term) for i, term in enumerate(terms)}
