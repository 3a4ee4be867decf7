"""Column expressions for road grade and effort categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from paceline.functions.numbers import as_column

# Exclusive grade bounds in percent, for per-ride charts and for the power study. Steeper values
# are segment measurement errors, and riders do not pedal on steeper descents.
RIDE_GRADE_BOUNDS = (-3.0, 24.0)
STUDY_GRADE_BOUNDS = (-5.0, 25.0)

# At or above this grade, an effort must exceed this power to count as ridden rather than walked.
STEEP_GRADE = 7.0
MIN_STEEP_WATTS = 100.0

ANAEROBIC_BELOW_S = 120


def grade_between(grade: Column | str, bounds: tuple[float, float]) -> Column:
    """Return whether the grade is strictly between the bounds."""
    return (as_column(grade) > bounds[0]) & (as_column(grade) < bounds[1])


def round_grade(grade: Column | str) -> Column:
    """Round the grade to the nearest integer, with ties to even."""
    return rint(grade).try_cast("int")


def effort_category(
    duration: Column | str, anaerobic_below_s: int = ANAEROBIC_BELOW_S
) -> Column:
    """Return ``anaerobic`` for durations below the threshold, else ``aerobic`` (including null)."""
    return when(as_column(duration) < anaerobic_below_s, "anaerobic").otherwise(
        "aerobic"
    )
