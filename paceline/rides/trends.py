"""Per-ride trends of power against grade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paceline.functions.grades import RIDE_GRADE_BOUNDS
from paceline.operators.bootstrap import bootstrap_confidence_band
from paceline.operators.grids import rounded_x
from paceline.operators.polynomial import line_fit
from paceline.rides.power import filter_by_grade, filter_has_power


def power_bars(
    efforts: DataFrame, grade_bounds: tuple[float, float] = RIDE_GRADE_BOUNDS
) -> DataFrame:
    """Return one chart bar per effort within ``grade_bounds``. Equal grades are not aggregated."""
    return filter_by_grade(efforts, grade_bounds).select(
        "athlete_id", "activity_id", "effort_id", "avg_grade", "avg_power"
    )


def ride_points(
    efforts: DataFrame, grade_bounds: tuple[float, float] = RIDE_GRADE_BOUNDS
) -> DataFrame:
    """Return the efforts used to fit ride lines: those within ``grade_bounds`` that have power."""
    return filter_has_power(filter_by_grade(efforts, grade_bounds))


def fit_ride_lines(
    efforts: DataFrame, grade_bounds: tuple[float, float] = RIDE_GRADE_BOUNDS
) -> DataFrame:
    """Fit a least-squares regression line of power on grade for each ride."""
    points = ride_points(efforts, grade_bounds)
    return points.groupBy("activity_id").agg(*line_fit("avg_grade", "avg_power"))


def ride_confidence_bands(
    efforts: DataFrame,
    replicates: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each ride's regression line and its bootstrap confidence band at 100 grades.

    Columns in ``labels`` must be constant within a ride and are passed through to the output.
    """
    options = {
        "replicates": replicates,
        "confidence": confidence,
        "seed": seed,
        "labels": labels,
    }
    bands = bootstrap_confidence_band(
        ride_points(efforts), "activity_id", "avg_grade", "avg_power", **options
    )
    return bands.withColumn("x", rounded_x())


def compare_rides(efforts: DataFrame, dates: DataFrame) -> DataFrame:
    """Join each ride's regression line to its ``activity_date``, dropping rides not in ``dates``."""
    lines = fit_ride_lines(efforts).join(dates, "activity_id")
    return lines.select("activity_id", "activity_date", "n", "slope", "intercept")
