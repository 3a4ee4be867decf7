"""Per-effort statistics computed from a ride's GPS track.

Efforts overlap and can be long, so a range join to individual points could explode the row count.
Instead, the track is pre-aggregated into aligned blocks of 1, 32, 1024 and 32768 points, and each
effort is joined to the few blocks that cover its index range exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
)

from paceline.functions.geo import DistanceModel, to_metres, widen_units
from paceline.functions.numbers import parse_id, int_div
from paceline.operators.skew import find_hot_keys, lookup_join
from paceline.scratch import materialize
from paceline.sources.gpx import GPX_SUFFIX
from paceline.tracks.points import POINT_ORDER, build_point_series, compute_step_length

_BLOCK_SIZES = (1, 32, 1024, 32768)


def effort_track_stats(efforts: DataFrame, points: DataFrame) -> DataFrame:
    """Compute heart rate, distance and elevation change between each effort's start and end index.

    An effort's track is the activity ``<activity_id>.gpx``. ``complete`` is true if the track
    extends to the effort's end index. Efforts that cover no points are dropped.
    """
    blocks = materialize(_aggregate_track_blocks(points))
    track_point_counts = (
        blocks.where(col("size") == _BLOCK_SIZES[-1])
        .groupBy("activity_id")
        .agg(F.sum("points").alias("track_points"))
    )
    effort_ranges = efforts.select(
        "effort_id", "activity_id", "start_index", "end_index"
    ).where(col("start_index") <= col("end_index"))
    hot_keys = find_hot_keys(effort_ranges, ["activity_id"])
    start = greatest(col("start_index").cast("long"), lit(0))
    stop = least(col("end_index").cast("long") + 1, "track_points")
    is_complete = (col("end_index") < col("track_points")).alias("complete")
    leading_step_length = coalesce(min_by("first_step", "start"), lit(0))
    return (
        lookup_join(
            effort_ranges.distinct(), track_point_counts, ["activity_id"], hot=hot_keys
        )
        .where(start < stop)
        .select(
            "effort_id",
            "activity_id",
            is_complete,
            start.alias("from"),
            stop.alias("to"),
        )
        .select("*", inline(_split_into_block_ranges(col("from"), col("to"))))
        .where(col("first") <= col("last"))
        .withColumn("start", explode(sequence("first", "last", "size")))
        .join(blocks, ["activity_id", "size", "start"])
        .groupBy("effort_id", "activity_id")
        .agg(
            F.sum("points").alias("points"),
            F.max("complete").alias("complete"),
            try_divide(F.sum("hr_sum"), F.sum("hr_count")).alias("mean_hr"),
            F.max("max_hr").alias("max_hr"),
            to_metres(F.sum(widen_units("length")) - leading_step_length).alias(
                "track_m"
            ),
            (max_by("last_ele", "start") - min_by("first_ele", "start")).alias(
                "rise_m"
            ),
        )
    )


def _aggregate_track_blocks(points: DataFrame) -> DataFrame:
    activity_id = parse_id("activity", suffix=GPX_SUFFIX)
    return (
        build_point_series(points.where(activity_id.isNotNull()), POINT_ORDER)
        .with_columns(
            step=coalesce(compute_step_length(DistanceModel.HAVERSINE), lit(0))
        )
        .to_frame()
        .withColumn("size", explode(lit(list(_BLOCK_SIZES)).cast("array<long>")))
        .groupBy(
            "activity", "size", _round_down(col("tot_s"), col("size")).alias("start")
        )
        .agg(
            count("*").alias("points"),
            F.sum("hr").alias("hr_sum"),
            count("hr").alias("hr_count"),
            F.max("hr").alias("max_hr"),
            F.sum("step").alias("length"),
            min_by("step", "tot_s").alias("first_step"),
            min_by("ele", "tot_s").alias("first_ele"),
            max_by("ele", "tot_s").alias("last_ele"),
        )
        .withColumn("activity_id", activity_id)
        .drop("activity")
    )


def _split_into_block_ranges(start: Column, stop: Column) -> Column:
    """Split ``[start, stop)`` into ranges of equal-sized blocks; some ranges may be empty.

    Block size increases from both ends towards the middle. Each range holds the start indices of
    its first and last blocks.
    """

    def make_range(size: int, low: Column, high: Column) -> Column:
        size = lit(size).cast("long")
        return struct(
            size.alias("size"), low.alias("first"), (high - size).alias("last")
        )

    def align_bounds(size: int) -> tuple[Column, Column]:
        return _round_down(start + size - 1, lit(size)), _round_down(stop, lit(size))

    ranges = [make_range(_BLOCK_SIZES[-1], *align_bounds(_BLOCK_SIZES[-1]))]
    for size, next_size in zip(_BLOCK_SIZES, _BLOCK_SIZES[1:]):
        (low, high), (inner_low, inner_high) = align_bounds(size), align_bounds(
            next_size
        )
        left_end = least(inner_low, high)
        ranges += [
            make_range(size, low, left_end),
            make_range(size, greatest(inner_high, left_end), high),
        ]
    return array(*ranges)


def _round_down(value: Column, multiple: Column) -> Column:
    return int_div(value, multiple) * multiple
