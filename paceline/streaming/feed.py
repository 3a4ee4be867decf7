"""Streaming per-activity aggregates over ``trackpoints``.

A late point can fall anywhere in its activity, so all points must be retained. That is too much for
a state store, so they go to an append-only Parquet table partitioned by day. Duplicate points do
not affect results, so a replayed batch can safely append its points again. Points are grouped into
five-minute time buckets (the ``slot`` column). Each batch re-aggregates only the affected buckets,
then rolls up the bucket aggregates of the affected activities. Batch cost therefore does not grow
with the point history of a rolling log.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    lag,
    max_by,
    sequence,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paceline.functions.geo import DistanceModel, to_metres
from paceline.functions.times import MICROS_PER_SECOND, to_seconds
from paceline.operators.groups import count_of, order_groups
from paceline.operators.ranking import first_per_group
from paceline.operators.skew import KeySet
from paceline.scratch import materialize
from paceline.sources import folders
from paceline.sources.keyed_table import KeyedTable
from paceline.streaming.base import StreamingJob
from paceline.tracks.clock import (
    FIX_ORDER,
    MAX_STEP_S,
    SESSION_GAP_S,
    has_fix,
    build_lag_columns,
    classify_step,
)
from paceline.tracks.points import parse_feed_points, compute_step_length

# Must not exceed the session gap, so that a time bucket never contains two sessions.
_BUCKET_SECONDS = SESSION_GAP_S
_SECONDS_PER_DAY = 86_400
_BUCKET_KEYS = ["activity", "slot"]


class _TimeBucketRollup(StreamingJob, ABC):
    """Shared micro-batch logic. Subclasses define the schemas, bucket aggregation and rollup."""

    point_columns: str
    slot_columns: str
    result_columns: str
    reach_s = 0
    """Lookback in seconds: how far before a bucket's start its aggregation needs points."""

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        return self._for_each_batch(
            parse_feed_points(feed_df).where(self._is_usable()), self._apply
        )

    def read(self) -> DataFrame:
        """Return the current results."""
        return self._results.read()

    @abstractmethod
    def _is_usable(self) -> Column:
        """Return the filter condition for the points to include."""

    @abstractmethod
    def _summarise(self, points_df: DataFrame) -> DataFrame:
        """Aggregate to one row per activity and ``slot``. The input includes lookback points."""

    @abstractmethod
    def _roll_up(self, buckets_df: DataFrame) -> DataFrame:
        """Roll up all time buckets of each activity into its result rows."""

    @property
    def _slots(self) -> KeyedTable:
        schema = f"activity string, slot bigint, {self.slot_columns}"
        return self._table("slots", schema, _BUCKET_KEYS, bucket_by=["activity"])

    @property
    def _results(self) -> KeyedTable:
        return self._table(
            "results", f"activity string, {self.result_columns}", ["activity"]
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        bucket_table = self._slots
        points_path = f"{self.output}/points"
        schema = f"activity string, point_time timestamp_ltz, {self.point_columns}"
        epoch_s = unix_seconds("point_time")
        time_bucket = explode(
            _get_overlapping_periods(epoch_s, epoch_s + self.reach_s, _BUCKET_SECONDS)
        ).alias("slot")

        new_points_df = materialize(batch_df.select(StructType.fromDDL(schema).names))
        by_day_df = new_points_df.withColumn(
            "day", floor(epoch_s / _SECONDS_PER_DAY)
        ).hint("rebalance", "day")
        by_day_df.write.mode("append").partitionBy("day").parquet(points_path)
        affected_buckets = KeySet.of(new_points_df.select("activity", time_bucket))
        stored_points_df = self.spark.read.schema(schema).parquet(
            *self._day_folders(points_path, affected_buckets.keys)
        )
        bucket_table.upsert(
            self._summarise(
                affected_buckets.pick(stored_points_df.select("*", time_bucket))
            ),
            label,
        )
        affected_activities = KeySet(
            affected_buckets.keys.select("activity").distinct(),
            affected_buckets.fits_broadcast,
        )
        self._results.replace(
            affected_activities.keys,
            self._roll_up(bucket_table.read(among=affected_activities)),
            label,
        )

    def _day_folders(self, path: str, bucket_keys_df: DataFrame) -> list[str]:
        """Return the day partitions to read. The collect is bounded by the number of days."""
        start_s = col("slot") * _BUCKET_SECONDS
        days_df = bucket_keys_df.select(
            explode(
                _get_overlapping_periods(
                    start_s - self.reach_s, start_s, _SECONDS_PER_DAY
                )
            )
        ).distinct()
        required_partitions = {f"day={day}" for (day,) in days_df.collect()}
        existing_partitions = folders.list_entry_names(self.spark, path)
        return [
            f"{path}/{name}"
            for name in existing_partitions
            if name in required_partitions
        ]


class LiveDistance(_TimeBucketRollup):
    """Tracks each activity's distance and moving time over ``ok`` steps, and its last position."""

    point_columns = "lat double, lon double, ele double"
    slot_columns = """
        points bigint, units bigint, micros bigint,
        last_time timestamp_ltz, last_lat double, last_lon double"""
    result_columns = """
        points bigint, dist_m double, moving_s double, speed_m_s double,
        last_time timestamp_ltz, last_lat double, last_lon double"""
    reach_s = MAX_STEP_S

    def _is_usable(self) -> Column:
        return has_fix()

    def _summarise(self, points_df: DataFrame) -> DataFrame:
        is_moving = classify_step() == "ok"
        return (
            first_per_group(points_df, [*_BUCKET_KEYS, "point_time"], FIX_ORDER)
            .withColumns(
                build_lag_columns(
                    Window.partitionBy(*_BUCKET_KEYS).orderBy("point_time")
                )
            )
            .withColumn("step", compute_step_length(DistanceModel.HAVERSINE))
            .where(unix_seconds("point_time") >= col("slot") * _BUCKET_SECONDS)
            .groupBy(*_BUCKET_KEYS)
            .agg(
                count("*").alias("points"),
                F.sum(when(is_moving, col("step")).otherwise(0)).alias("units"),
                F.sum(when(is_moving, col("micros")).otherwise(0)).alias("micros"),
                F.max("point_time").alias("last_time"),
                max_by("lat", "point_time").alias("last_lat"),
                max_by("lon", "point_time").alias("last_lon"),
            )
        )

    def _roll_up(self, buckets_df: DataFrame) -> DataFrame:
        totals_df = buckets_df.groupBy("activity").agg(
            F.sum("points").alias("points"),
            to_metres(F.sum("units")).alias("dist_m"),
            to_seconds(F.sum("micros")).alias("moving_s"),
            F.max("last_time").alias("last_time"),
            max_by("last_lat", "last_time").alias("last_lat"),
            max_by("last_lon", "last_time").alias("last_lon"),
        )
        return totals_df.withColumn("speed_m_s", try_divide("dist_m", "moving_s"))


class RecordingSessions(_TimeBucketRollup):
    """Sessionizes each activity's points, splitting on gaps of more than five minutes."""

    point_columns = "hr int"
    slot_columns = (
        "started timestamp_ltz, ended timestamp_ltz, points bigint, max_hr int"
    )
    result_columns = slot_columns

    def _is_usable(self) -> Column:
        return isnotnull("point_time")

    def _summarise(self, points_df: DataFrame) -> DataFrame:
        return points_df.groupBy(*_BUCKET_KEYS).agg(
            F.min("point_time").alias("started"),
            F.max("point_time").alias("ended"),
            count_distinct("point_time").alias("points"),
            F.max("hr").alias("max_hr"),
        )

    def _roll_up(self, buckets_df: DataFrame) -> DataFrame:
        ordered_buckets = order_groups(buckets_df, ["activity"], ["slot"], lookback=1)
        gap_micros = unix_micros("started") - unix_micros(
            lag("ended").over(ordered_buckets.window())
        )
        return (
            ordered_buckets.with_columns(gap=gap_micros)
            .with_running(
                session=count_of(col("gap") > SESSION_GAP_S * MICROS_PER_SECOND)
            )
            .to_frame()
            .groupBy("activity", "session")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.sum("points").alias("points"),
                F.max("max_hr").alias("max_hr"),
            )
        )


def _get_overlapping_periods(start_s: Column, end_s: Column, period_s: int) -> Column:
    """Return the indices of the ``period_s``-second periods that overlap ``[start_s, end_s]``."""
    return sequence(floor(start_s / period_s), floor(end_s / period_s))
