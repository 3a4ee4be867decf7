"""Raw, trusted and refined zones, updated incrementally with each device feed delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paceline.jobs.outputs import run_concurrently
from paceline.operators.skew import KeySet
from paceline.sources.keyed_table import DEFAULT_BUCKETS, Commit, KeyedTable
from paceline.tracks.intervals import (
    DEFAULT_SETTINGS,
    REPORT_SCHEMA,
    IntervalSettings,
    derive_zones,
)
from paceline.tracks.points import index_points

_RAW_SCHEMA = """
    activity string, tot_s bigint, point_time timestamp_ltz, lat double, lon double, ele double,
    hr int, cad int"""
_TRUSTED_SCHEMA = "activity string, tot_s bigint, dist_m double, tot_m double"


class TrackZones:
    """Maintain the three zones under ``root``, each a table keyed by activity.

    The raw zone is hashed into ``buckets``, so a delivery reads only its activities' buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: IntervalSettings = DEFAULT_SETTINGS,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark, self.settings = spark, settings
        self.raw = KeyedTable(
            spark,
            f"{root}/raw",
            _RAW_SCHEMA,
            ["activity"],
            bucket_by=["activity"],
            buckets=buckets,
        )
        self.trusted = KeyedTable(
            spark, f"{root}/trusted", _TRUSTED_SCHEMA, ["activity"]
        )
        self.refined = KeyedTable(spark, f"{root}/refined", REPORT_SCHEMA, ["activity"])

    def apply(self, points: DataFrame, delivery_id: str) -> DataFrame:
        """Ingest newly received points and recompute only the affected activities.

        A new point can change every index, threshold and class in its activity. Duplicate points
        are retained, so a redelivery is detected by ``delivery_id`` rather than by its rows.

        Returns the refined zone with a ``change`` column that marks each activity as ``kept``,
        ``new`` or ``rebuilt`` by this delivery.
        """
        label = f"delivery-{delivery_id}"
        commit = self.raw.find(label) or self._renumber(points, label)
        processed_labels = self.trusted.labels() & self.refined.labels()
        for raw_commit in self.raw.commits():
            if raw_commit.is_partial and raw_commit.label not in processed_labels:
                self._derive(raw_commit)
        return self._report_changes(commit)

    def _renumber(self, points: DataFrame, label: str) -> Commit:
        affected_activities = KeySet.of(points.select("activity"))
        existing_points = self.raw.read(among=affected_activities).drop("tot_s")
        merged = existing_points.unionByName(points.select(*existing_points.columns))
        return self.raw.replace(affected_activities.keys, index_points(merged), label)

    def _derive(self, commit: Commit) -> None:
        points = self.raw.written_by(commit)
        affected_keys = _select_activity_keys(points)
        zones = derive_zones(points, self.settings)
        run_concurrently(
            self.spark,
            lambda: self.trusted.replace(affected_keys, zones.trusted, commit.label),
            lambda: self.refined.replace(affected_keys, zones.refined, commit.label),
        )

    def _report_changes(self, commit: Commit) -> DataFrame:
        delivered_keys = _select_activity_keys(self.raw.written_by(commit))
        previous_points = self.raw.lookup(delivered_keys, commit.version - 1)
        rebuilt = _select_activity_keys(previous_points).withColumn(
            "change", lit("rebuilt")
        )
        changes = delivered_keys.join(rebuilt, "activity", "left")
        report = self.refined.read().join(changes.fillna("new"), "activity", "left")
        return report.fillna("kept", ["change"])


def _select_activity_keys(points: DataFrame) -> DataFrame:
    return points.where(col("tot_s") == 0).select("activity")
