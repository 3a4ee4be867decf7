"""Timestamp-based step measurement and metrics derived from valid steps.

Only GPS fixes (points with a timestamp and a position) are used, deduplicated by timestamp. A step
is a ``pause`` if it exceeds ``MAX_STEP_S``, a ``jump`` if it exceeds ``MAX_SPEED_M_S``, and
otherwise ``ok``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from paceline.functions.geo import (
    UNITS_PER_METRE,
    DistanceModel,
    tuned_latitude_angle,
    format_pace_min_km,
    to_metres,
    tuned_radius,
)
from paceline.functions.grades import STUDY_GRADE_BOUNDS, grade_between, round_grade
from paceline.functions.numbers import int_div
from paceline.functions.times import MICROS_PER_SECOND, to_seconds
from paceline.operators.groups import OrderedGroups, order_groups, sum_of
from paceline.operators.quantiles import QUARTILES, quantiles_from_counts
from paceline.operators.two_means import fit_two_means
from paceline.scratch import materialize
from paceline.tracks.points import compute_step_length

MAX_STEP_S = 10
MAX_SPEED_M_S = 30
LATE_THRESHOLD_S = 3600
SESSION_GAP_S = 300

FIX_ORDER = ("point_time", "lat", "lon", "ele")

# Segments are searched in distance buckets, each about this many times the longest target.
_TARGETS_PER_BATCH = 10


def has_fix() -> Column:
    """Return whether a point has a timestamp and a position."""
    return isnotnull("point_time") & isnotnull("lat") & isnotnull("lon")


def is_late() -> Column:
    """Return whether a feed point arrived late; false if either timestamp is null."""
    delay = unix_micros("received_at") - unix_micros("point_time")
    return coalesce(delay > LATE_THRESHOLD_S * MICROS_PER_SECOND, lit(False))


def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
    """Build columns for the previous fix's position and the ``micros`` and ``rise_m`` deltas."""
    point_micros = unix_micros("point_time")
    return {
        "from_lat": lag("lat").over(window),
        "from_lon": lag("lon").over(window),
        "micros": point_micros - lag(point_micros).over(window),
        "rise_m": F.round(col("ele") - lag("ele").over(window), 4),
    }


def classify_step() -> Column:
    """Derive a step's status from ``step`` and ``micros``; null for an activity's first fix."""
    exceeds_max_speed = (
        col("step") * MICROS_PER_SECOND
        > col("micros") * MAX_SPEED_M_S * UNITS_PER_METRE
    )
    return (
        when(col("micros") > MAX_STEP_S * MICROS_PER_SECOND, "pause")
        .when(exceeds_max_speed, "jump")
        .when(isnotnull("step"), "ok")
    )


def compute_step_speed() -> Column:
    """Return the speed of a step in metres per second."""
    return to_metres("step") / to_seconds("micros")


def build_fix_series(points: DataFrame) -> OrderedGroups:
    """Order and deduplicate each activity's fixes, and add the step from the previous fix."""
    fixes = points.where(has_fix()).select("activity", *FIX_ORDER)
    series = order_groups(
        fixes, ["activity"], FIX_ORDER, lookback=1, distinct_on=["point_time"]
    )
    return (
        series.with_columns(**build_lag_columns(series.window()))
        .with_columns(step=compute_step_length(DistanceModel.HAVERSINE))
        .with_columns(status=classify_step())
    )


def clean_steps(points: DataFrame) -> DataFrame:
    """Return every step with its duration, great-circle distance, elevation change and status."""
    steps = build_fix_series(points).to_frame().where(isnotnull("micros"))
    metric_cols = (
        to_seconds("micros").alias("dt_s"),
        to_metres("step").alias("dist_m"),
    )
    return steps.select("activity", "point_time", *metric_cols, "rise_m", "status")


def build_quality_report(feed: DataFrame) -> DataFrame:
    """Count missing values, duplicate timestamps, late points, pauses and jumps per activity."""
    status = col("status")
    point_stats = feed.groupBy("activity").agg(
        count("*").alias("points"),
        count_if(isnull("point_time")).alias("untimed"),
        count_if(isnull("lat") | isnull("lon")).alias("unlocated"),
        (count("point_time") - count_distinct("point_time")).alias("repeated_times"),
        count_if(is_late()).alias("late"),
    )
    steps = build_fix_series(feed).to_frame()
    step_stats = steps.groupBy("activity").agg(
        count_if(status == "pause").alias("pauses"),
        count_if(status == "jump").alias("jumps"),
        to_seconds(F.sum(when(status == "ok", col("micros")))).alias("moving_s"),
    )
    return point_stats.join(step_stats, "activity", "left").fillna(0)


def kilometre_splits(points: DataFrame) -> DataFrame:
    """Compute moving time, climb and pace per kilometre, assigning steps by where they start."""
    start_distance = col("so_far") - col("step")
    splits = (
        _get_moving_steps(points)
        .with_running(so_far=sum_of("step"))
        .to_frame()
        .groupBy(
            "activity",
            (int_div(start_distance, 1000 * UNITS_PER_METRE) + 1)
            .cast("int")
            .alias("km"),
        )
        .agg(
            to_metres(F.sum("step")).alias("dist_m"),
            to_seconds(F.sum("micros")).alias("time_s"),
            F.round(F.sum(greatest("rise_m", lit(0.0))), 4).alias("climb_m"),
        )
    )
    return splits.withColumn("pace_min_km", format_pace_min_km("dist_m", "time_s"))


def fastest_stretches(
    points: DataFrame, targets_m: Sequence[int] = (400, 1000, 5000)
) -> DataFrame:
    """Find the shortest moving time in which each activity covered each target distance.

    Each distinct cumulative distance is a ``mark``, with arrival and departure in moving time.
    The fastest segment ending at a mark starts on departure from the last mark at least the target
    distance before it, which a range frame finds in one pass. Marks are partitioned into
    overlapping distance buckets (``leg``), so a very long recording is spread across tasks.
    """
    overlap = (max(targets_m) + MAX_STEP_S * MAX_SPEED_M_S) * UNITS_PER_METRE
    bucket_length = _TARGETS_PER_BATCH * overlap
    is_moving = col("status") == "ok"
    mark = col("mark")
    bucket_ids = sequence(
        int_div(mark, bucket_length), int_div(mark + overlap, bucket_length)
    )
    distance_marks = (
        build_fix_series(points)
        .with_running(
            mark=sum_of(when(is_moving, col("step")).otherwise(0)),
            clock=sum_of(when(is_moving, col("micros")).otherwise(0)),
        )
        .to_frame()
        .groupBy("activity", "mark")
        .agg(
            F.min("clock").alias("arrived"),
            F.max("clock").alias("departed"),
            F.min("point_time").alias("end_time"),
        )
        .withColumn("leg", explode(bucket_ids))
    )
    bucket_window = Window.partitionBy("activity", "leg").orderBy("mark")
    time_cols, fastest_aggs = {}, []
    for target in dict.fromkeys(targets_m):
        start_window = bucket_window.rangeBetween(
            Window.unboundedPreceding, -target * UNITS_PER_METRE
        )
        col_name = f"time_{target}"
        time_cols[col_name] = to_seconds(
            col("arrived") - F.max("departed").over(start_window)
        )
        segment = struct(
            lit(target).alias("target_m"), col(col_name).alias("time_s"), "end_time"
        )
        fastest_aggs.append(F.min(when(isnotnull(col_name), segment)))
    return (
        distance_marks.withColumns(time_cols)
        .groupBy("activity")
        .agg(array(*fastest_aggs).alias("bests"))
        .select("activity", inline(array_compact("bests")))
    )


def calibrate_radius(points: DataFrame) -> DataFrame:
    """Find, per 1-degree grid cell, the radius at which the tuned formula matches haversine."""
    angle = tuned_latitude_angle(col("from_lat"), col("lat"))
    true_m = to_metres(F.sum(col("step").cast("decimal(8,0)")))
    cell_keys = [
        floor(f"from_{axis}").cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]
    steps = _get_moving_steps(points).with_columns(angle=angle).to_frame()
    return steps.groupBy(*cell_keys).agg(
        count("*").alias("steps"),
        count_distinct("activity").alias("activities"),
        true_m.alias("true_m"),
        F.sum(col("angle") * tuned_radius(col("from_lon"))).alias("tuned_m"),
        try_divide(true_m, F.sum("angle")).alias("radius_m"),
    )


def speed_by_grade(
    points: DataFrame, grade_bounds: tuple[float, float] = STUDY_GRADE_BOUNDS
) -> DataFrame:
    """Compute exact speed quartiles per rounded grade across all activities."""
    slope = try_divide(100 * col("rise_m"), to_metres("step"))
    counts = materialize(
        _get_moving_steps(points)
        .to_frame()
        .where(grade_between(slope, grade_bounds))
        .select(
            "activity",
            round_grade(slope).alias("grade"),
            compute_step_speed().alias("speed"),
        )
        .groupingSets(
            [["grade", "speed"], ["grade", "activity"]], "grade", "speed", "activity"
        )
        .count()
    )
    grade_activity_pairs = counts.where(isnull("speed"))
    activity_counts = grade_activity_pairs.groupBy("grade").agg(
        count("*").alias("activities")
    )
    return (
        quantiles_from_counts(counts.drop("activity"), ["grade"], "speed", QUARTILES)
        .join(activity_counts, "grade")
        .select("grade", col("n").alias("steps"), "activities", *QUARTILES)
    )


def compute_pace_clusters(points: DataFrame) -> DataFrame:
    """Cluster each activity's speeds into slow and fast, with the midpoint as the threshold."""
    steps = _get_moving_steps(points).with_columns(speed=compute_step_speed())
    return fit_two_means(steps.to_frame(), ["activity"], "speed", hot=steps.hot).toDF(
        "activity", "steps", "fast_steps", "slow_m_s", "fast_m_s", "threshold_m_s"
    )


def _get_moving_steps(points: DataFrame) -> OrderedGroups:
    return build_fix_series(points).where(col("status") == "ok")
