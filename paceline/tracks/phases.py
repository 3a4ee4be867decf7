"""Segment workouts into phases using change-point detection on pace."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    isnull,
    lag,
    lit,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
    when,
)

from paceline.functions.geo import format_pace_min_km, to_metres
from paceline.functions.times import MICROS_PER_SECOND, to_seconds
from paceline.operators.groups import (
    count_of,
    group_rows,
    max_of,
    min_of,
    order_groups,
    sum_of,
)
from paceline.operators.skew import find_hot_keys, lookup_join
from paceline.operators.two_means import fit_two_means
from paceline.scratch import materialize
from paceline.tracks.clock import SESSION_GAP_S, build_fix_series, compute_step_speed

_WORKOUT_KEYS = ("activity", "session")

# A shift in speed must exceed this many standard errors, or it is treated as GPS noise.
_MIN_STANDARD_ERRORS = 4


def detect_pace_phases(
    points: DataFrame, min_steps: int = 10, min_change: float = 0.15
) -> DataFrame:
    """Split each workout into phases at pace change points and label each phase.

    A workout is one ``session`` of an activity, so a continuous log yields many. A change point is
    a local maximum of the difference in mean speed between the ``min_steps`` steps before and after
    a point. The difference must exceed both ``min_change`` times the workout's mean speed and its
    noise threshold.

    Each workout's phases are then clustered into slow and fast by speed. Fast phases are labelled
    ``repetition``. Slow phases are ``warm-up`` before the first repetition, ``recovery`` between
    two and ``cool-down`` after the last. A workout without clearly fast phases is ``steady``.
    ``recurrences`` counts the workout's phases of the same ``kind``.
    """
    phases = materialize(
        _split_at_change_points(_get_workout_steps(points), min_steps, min_change)
    )
    hot_keys = find_hot_keys(phases, _WORKOUT_KEYS)
    speed_clusters = materialize(
        fit_two_means(phases, _WORKOUT_KEYS, "speed_m_s", hot_keys)
    )
    has_distinct_clusters = col("high_mean") > (1 + min_change) * col("low_mean")
    is_fast = has_distinct_clusters & (col("speed_m_s") > col("threshold"))
    phase = col("phase")
    kind_rules = {
        "steady": isnull("first_fast"),
        "repetition": is_fast,
        "warm-up": phase < col("first_fast"),
        "cool-down": phase > col("last_fast"),
        "recovery": lit(True),
    }
    kind = coalesce(*(when(condition, name) for name, condition in kind_rules.items()))
    kind_counts = {
        f"count_{i}": count_of(col("kind") == name) for i, name in enumerate(kind_rules)
    }
    recurrences = map_from_arrays(lit(list(kind_rules)), array(*kind_counts))[
        col("kind")
    ]
    return (
        group_rows(
            lookup_join(phases, speed_clusters, _WORKOUT_KEYS, hot=hot_keys),
            _WORKOUT_KEYS,
            hot_keys,
        )
        .with_totals(
            first_fast=min_of(when(is_fast, phase)),
            last_fast=max_of(when(is_fast, phase)),
        )
        .with_columns(kind=kind, pace_min_km=format_pace_min_km("dist_m", "time_s"))
        .with_totals(**kind_counts)
        .to_frame()
        .select(
            *phases.columns, "pace_min_km", "kind", recurrences.alias("recurrences")
        )
    )


def _get_workout_steps(points: DataFrame) -> DataFrame:
    is_session_start = coalesce(
        col("micros") > SESSION_GAP_S * MICROS_PER_SECOND, lit(True)
    )
    steps = (
        build_fix_series(points)
        .with_running(session=count_of(is_session_start))
        .to_frame()
    )
    moving_steps = steps.where(col("status") == "ok")
    return materialize(
        moving_steps.select(*_WORKOUT_KEYS, "point_time", "step", "micros")
    )


def _split_at_change_points(
    steps: DataFrame, span: int, min_change: float
) -> DataFrame:
    """Return one row per phase. Speeds are compared as integer mm/s so that ties are exact."""
    series = order_groups(
        steps, _WORKOUT_KEYS, ["point_time"], lookback=2 * span, lookahead=2 * span
    )
    window = series.window()
    speed = col("speed")
    shift = col("shift")
    window_before = window.rowsBetween(-span, -1)
    window_after = window.rowsBetween(0, span - 1)
    has_full_windows = col("position").between(span, col("steps") - span)
    mean_shift = (
        F.abs(F.sum(speed).over(window_after) - F.sum(speed).over(window_before)) / span
    )
    # With Gaussian noise, consecutive speeds differ on average by 2 / sqrt(pi) standard deviations.
    standard_error = col("all_jitter") / col("steps") * math.sqrt(math.pi / (2 * span))
    is_change_point = (
        (shift > min_change * col("all_speed") / col("steps"))
        & (shift > _MIN_STANDARD_ERRORS * standard_error)
        & (shift > F.max(shift).over(window_before))
        & (shift >= F.max(shift).over(window_after))
    )
    step_start_time = timestamp_micros(unix_micros("point_time") - col("micros"))
    return (
        series.with_columns(speed=floor(compute_step_speed() * 1000))
        .with_columns(jitter=F.abs(speed - lag(speed).over(window)))
        .with_totals(
            steps=count_of(), all_speed=sum_of(speed), all_jitter=sum_of("jitter")
        )
        .with_columns(shift=when(has_full_windows, mean_shift).otherwise(0))
        .with_columns(opens=(col("position") == 0) | is_change_point)
        .with_running(phase=count_of(col("opens")))
        .to_frame()
        .groupBy(*_WORKOUT_KEYS, "phase")
        .agg(
            F.min(step_start_time).alias("started"),
            F.max("point_time").alias("ended"),
            to_metres(F.sum("step")).alias("dist_m"),
            to_seconds(F.sum("micros")).alias("time_s"),
        )
        .withColumn("speed_m_s", col("dist_m") / col("time_s"))
    )
