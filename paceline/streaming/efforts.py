"""Streaming jobs over ride efforts. The state store holds one small row per key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, struct, trunc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paceline.functions.grades import RIDE_GRADE_BOUNDS
from paceline.operators.polynomial import line_fit
from paceline.rides.extract import join_segment_grades
from paceline.rides.power import (
    PROFILE_KEYS,
    filter_by_grade,
    filter_study_efforts,
    filter_has_power,
)
from paceline.sources.keyed_table import KeyedTable
from paceline.streaming.base import StreamingJob, deduplicate_stream, store_updates

_MATCH_SCHEMA = """
    activity_id bigint, effort_id bigint, athlete_id bigint, segment_id bigint,
    effort_date timestamp_ntz, avg_grade double, avg_power double, duration bigint"""
_BEST_POWER_SCHEMA = """
    athlete_id bigint, category string, avg_grade double, avg_power double, effort_id bigint"""
_TREND_SCHEMA = """
    athlete_id bigint, month date, n bigint, mean_power double, slope double, intercept double"""


class EffortMatcher(StreamingJob):
    """Joins the effort ids in ``activity_details`` to ``effort_details``, in any arrival order."""

    def start(
        self,
        activity_details_df: DataFrame,
        effort_details_df: DataFrame,
        segments_df: DataFrame,
    ) -> StreamingQuery:
        """Start or resume the stream; ``segments_df`` is a static table."""
        effort_ids_df = activity_details_df.select(
            "activity_id", explode("segment_efforts.id").alias("effort_id")
        )
        efforts_df = deduplicate_stream(
            join_segment_grades(effort_details_df, segments_df), ["effort_id"]
        )
        matched_df = deduplicate_stream(
            effort_ids_df.dropna(), effort_ids_df.columns
        ).join(efforts_df, "effort_id")
        writer = matched_df.select(*StructType.fromDDL(_MATCH_SCHEMA).names).writeStream
        return self._start(
            writer.format("parquet").option("path", f"{self.output}/pairs")
        )

    def read(self) -> DataFrame:
        """Return one row per activity-effort pair for which both sides have arrived."""
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(f"{self.output}/pairs")


class BestPowerTracker(StreamingJob):
    """Tracks each athlete's best power per category and exact grade; ties go to the earliest."""

    def start(
        self, effort_details_df: DataFrame, segments_df: DataFrame
    ) -> StreamingQuery:
        """Start or resume on a stream of ``effort_details``; ``segments_df`` is a static table."""
        sort_key = struct(-col("avg_power"), "effort_date", "effort_id", "avg_power")
        best_efforts_df = (
            filter_has_power(
                filter_study_efforts(
                    join_segment_grades(effort_details_df, segments_df)
                )
            )
            .groupBy(*PROFILE_KEYS, (col("avg_grade") + 0.0).alias("avg_grade"))
            .agg(F.min(sort_key).alias("best"))
            .select(*PROFILE_KEYS, "avg_grade", "best.avg_power", "best.effort_id")
        )
        return self._for_each_batch(
            best_efforts_df, partial(store_updates, self._bests)
        )

    def read(self) -> DataFrame:
        """Return the current best efforts."""
        return self._bests.read()

    @property
    def _bests(self) -> KeyedTable:
        return self._table("bests", _BEST_POWER_SCHEMA, [*PROFILE_KEYS, "avg_grade"])


class PowerTrendTracker(StreamingJob):
    """Fits a linear regression of power on grade per athlete and month, over unique efforts."""

    def start(self, efforts_df: DataFrame) -> StreamingQuery:
        """Start or resume on a stream of ``saved_efforts``."""
        month = trunc(col("effort_date").cast("date"), "month").alias("month")
        observations_df = filter_has_power(
            filter_by_grade(efforts_df, RIDE_GRADE_BOUNDS)
        ).select("effort_id", "athlete_id", month, "avg_grade", "avg_power")
        trends_df = (
            deduplicate_stream(observations_df, ["effort_id"])
            .groupBy("athlete_id", "month")
            .agg(
                avg("avg_power").alias("mean_power"),
                *line_fit("avg_grade", "avg_power"),
            )
        )
        return self._for_each_batch(trends_df, partial(store_updates, self._lines))

    def read(self) -> DataFrame:
        """Return the current regression lines."""
        return self._lines.read()

    @property
    def _lines(self) -> KeyedTable:
        return self._table("lines", _TREND_SCHEMA, ["athlete_id", "month"])
