"""Order track points and measure the steps between them.

A point's index, ``tot_s``, approximates seconds since the start because devices record at 1 Hz. It
counts duplicate points and ignores pauses. See :mod:`paceline.tracks.clock` for timestamp-based
measurements.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, try_divide, when

from paceline.functions.geo import (
    DistanceModel,
    step_distance_units,
    to_metres,
    widen_units,
)
from paceline.operators.groups import (
    OrderedGroups,
    add_row_number,
    order_groups_by_index,
    order_groups,
    sum_of,
)

# Value columns break ties between points with the same timestamp. Distances depend only on the
# first three columns, so jobs that need nothing else can prune the rest.
PATH_ORDER = ("point_time", "lat", "lon")
POINT_ORDER = (*PATH_ORDER, "ele", "hr", "cad")


def parse_feed_points(feed: DataFrame) -> DataFrame:
    """Convert device feed rows to points by flattening the sensor values in ``extensions``."""
    return feed.select("*", "extensions.hr", "extensions.cad").drop("extensions")


def union_points(**sources: DataFrame) -> DataFrame:
    """Union point DataFrames by column name, tagging each row with its ``source``."""
    tagged = (
        points.select(lit(name).alias("source"), "*")
        for name, points in sources.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def index_points(points: DataFrame) -> DataFrame:
    """Add ``tot_s``, a zero-based row number within each activity, sorting nulls first."""
    projected = points.select("activity", *POINT_ORDER)
    indexed = add_row_number(projected, ["activity"], POINT_ORDER, "tot_s")
    return indexed.select("activity", "tot_s", *POINT_ORDER)


def build_point_series(
    points: DataFrame, order_by: Sequence[str] = PATH_ORDER, lookback: int = 1
) -> OrderedGroups:
    """Order each activity's points and add ``tot_s`` and the previous point's position.

    If the input already has ``tot_s``, as in the raw zone, the existing index is reused.
    """
    if "tot_s" in points.columns:
        projected = points.select("activity", "tot_s", *order_by)
        series = order_groups_by_index(
            projected, ["activity"], "tot_s", lookback=lookback
        )
    else:
        projected = points.select("activity", *order_by)
        series = order_groups(
            projected, ["activity"], order_by, index="tot_s", lookback=lookback
        )
    return with_previous_position(series)


def with_previous_position(series: OrderedGroups) -> OrderedGroups:
    """Add the previous point's coordinates as ``from_lat`` and ``from_lon``."""
    window = series.window()
    return series.with_columns(
        from_lat=lag("lat").over(window), from_lon=lag("lon").over(window)
    )


def compute_step_length(model: DistanceModel | str) -> Column:
    """Return the step length from ``from_lat``/``from_lon`` to the point, in distance units."""
    return step_distance_units(
        col("from_lat"), col("from_lon"), col("lat"), col("lon"), model
    )


def build_point_pairs(points: DataFrame) -> DataFrame:
    """Pair each point with the previous position, dropping each activity's first point."""
    steps = build_point_series(points, POINT_ORDER).to_frame().where(col("tot_s") > 0)
    return steps.select(
        "activity", "tot_s", "from_lat", "from_lon", "lat", "lon", "ele", "hr", "cad"
    )


def compute_step_distances(points: DataFrame) -> DataFrame:
    """Compute each step's distance with the tuned (``dist_m``) and haversine (``true_m``) models."""
    return build_point_pairs(points).select(
        "activity",
        "tot_s",
        to_metres(compute_step_length(DistanceModel.TUNED)).alias("dist_m"),
        to_metres(compute_step_length(DistanceModel.HAVERSINE)).alias("true_m"),
        "ele",
        "hr",
        "cad",
    )


def distance_windows(
    points: DataFrame,
    window_steps: int = 3,
    model: DistanceModel | str = DistanceModel.TUNED,
) -> DataFrame:
    """Downsample to every ``window_steps``-th point, with window and cumulative distances.

    Null steps are ignored, and a sum of only null steps is null. The origin has zero distances and
    is dropped if it is the activity's only point.
    """
    series = build_point_series(points, lookback=window_steps).with_columns(
        step=compute_step_length(model)
    )
    window_distance = F.sum("step").over(
        series.window().rowsBetween(1 - window_steps, 0)
    )
    distances = series.with_columns(recent=window_distance).with_running(
        total=sum_of(widen_units("step"))
    )
    # The origin row is emitted with the first step, so a single-point activity produces no rows.
    point_index = col("tot_s")
    origin_row = struct(
        lit(0).alias("tot_s"), *(lit(0.0).alias(n) for n in ("dist_m", "tot_m"))
    )
    current_row = struct(
        point_index,
        to_metres("recent").alias("dist_m"),
        to_metres("total").alias("tot_m"),
    )
    output_rows = when(point_index == 1, array(origin_row, current_row)).when(
        point_index > 1, array(current_row)
    )
    return (
        distances.to_frame()
        .select("activity", inline(output_rows))
        .where(point_index % window_steps == 0)
    )


def compute_cumulative_distance(
    points: DataFrame, model: DistanceModel | str = DistanceModel.TUNED
) -> DataFrame:
    """Compute step distance, cumulative distance and running mean speed (``pace_m_s``) per point."""
    return distance_windows(points, 1, model).withColumn(
        "pace_m_s", try_divide("tot_m", "tot_s")
    )
