"""Queries on GPS tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paceline.functions.geo import DistanceModel
from paceline.functions.times import utc_midnight
from paceline.jobs import gpx_intervals, training
from paceline.jobs.track_zones import TrackZones
from paceline.scratch import new_scratch_path
from paceline.sources import gpx
from paceline.sources.tables import read_table
from paceline.tracks import clock, efforts, intervals, locations, phases, points, routes


def gpx_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the validity and point count of each uploaded file."""
    return gpx.audit_uploads(read_table(spark, tables, "gpx_files"))


def track_union(spark: SparkSession, tables: str) -> DataFrame:
    """Union the points from uploaded files and the device feed."""
    uploaded_points = gpx.parse_gpx(
        gpx.get_latest_uploads(read_table(spark, tables, "gpx_files"))
    )
    return points.union_points(
        file=uploaded_points, feed=_read_feed_points(spark, tables).drop("received_at")
    )


def point_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index each activity's points in time order."""
    return points.index_points(_read_feed_points(spark, tables))


def point_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the start and end point of each step, for drawing as a line on a map."""
    return points.build_point_pairs(_read_feed_points(spark, tables))


def step_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each step's distance using both the tuned and the great-circle formula."""
    return points.compute_step_distances(_read_feed_points(spark, tables))


def cumulative_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cumulative distance and running mean speed at each point."""
    return points.compute_cumulative_distance(_read_feed_points(spark, tables))


def activity_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each activity's point count, distance and speed threshold."""
    return intervals.activity_totals(_read_feed_points(spark, tables))


def distance_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the trusted zone: every third point with its distances."""
    windows = points.distance_windows(_read_feed_points(spark, tables))
    return gpx_intervals.write_trusted_zone(windows, new_scratch_path(spark, "zones"))


def window_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each three-step window as fast or slow."""
    return intervals.window_classes(_read_feed_points(spark, tables))


def interval_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report distance, time and pace of the fast and slow parts of each activity."""
    return intervals.interval_report(_read_feed_points(spark, tables))


def interval_report_haversine(spark: SparkSession, tables: str) -> DataFrame:
    """Build the interval report using haversine distances."""
    settings = intervals.IntervalSettings(model=DistanceModel.HAVERSINE)
    return intervals.interval_report(_read_feed_points(spark, tables), settings)


def interval_bouts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per interval or recovery bout."""
    return intervals.interval_bouts(_read_feed_points(spark, tables))


def interval_parameter_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate 27 interval detection parameter combinations against the lap labels."""
    return intervals.run_parameter_sweep(_read_feed_points(spark, tables))


def clean_track_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Compute step metrics from timestamps and flag pauses and GPS jumps."""
    return clock.clean_steps(_read_feed_points(spark, tables))


def track_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the data quality issues in each recording."""
    return clock.build_quality_report(_read_feed_points(spark, tables))


def kilometre_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Compute time, pace and elevation gain for each kilometre."""
    return clock.kilometre_splits(_read_feed_points(spark, tables))


def fastest_stretches(spark: SparkSession, tables: str) -> DataFrame:
    """Find each activity's fastest 400 m, 1 km and 5 km."""
    return clock.fastest_stretches(_read_feed_points(spark, tables))


def radius_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrate the radius of the tuned distance formula for each area."""
    return clock.calibrate_radius(_read_feed_points(spark, tables))


def speed_by_grade(spark: SparkSession, tables: str) -> DataFrame:
    """Compute speed quartiles per integer grade."""
    return clock.speed_by_grade(_read_feed_points(spark, tables))


def pace_two_means(spark: SparkSession, tables: str) -> DataFrame:
    """Find the centres of each activity's slow and fast speed clusters."""
    return clock.compute_pace_clusters(_read_feed_points(spark, tables))


def effort_track_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each saved effort with heart rate, distance and rise from the ride's track."""
    saved_efforts = read_table(spark, tables, "saved_efforts")
    return efforts.effort_track_stats(saved_efforts, _read_feed_points(spark, tables))


def same_route_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compute how much faster each activity was than the previous one on the same route."""
    return routes.compare_with_previous(_read_feed_points(spark, tables))


def training_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster activities by start location."""
    return locations.cluster_start_locations(_read_feed_points(spark, tables))


def interval_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a work/rest classifier on the lap labels and return its predictions."""
    output_path = new_scratch_path(spark, "classifier")
    return training.train_interval_classifier(
        _read_feed_points(spark, tables), output_path
    )


def pace_phase_discovery(spark: SparkSession, tables: str) -> DataFrame:
    """Detect each workout's warm-up, repetitions, recoveries and cool-down without labels."""
    return phases.detect_pace_phases(_read_feed_points(spark, tables))


def track_zone_refresh(
    spark: SparkSession, tables: str, since: str = "2022-01-01"
) -> DataFrame:
    """Refresh the zones incrementally with late points and those received from ``since`` on.

    Returns the resulting changes.
    """
    feed = _read_feed_points(spark, tables)
    is_incremental = (col("received_at") >= utc_midnight(since)) | clock.is_late()
    zones = TrackZones(spark, new_scratch_path(spark, "zones"))
    zones.apply(feed.where(~is_incremental), "first-load")
    return zones.apply(feed.where(is_incremental), since)


def _read_feed_points(spark: SparkSession, tables: str) -> DataFrame:
    return points.parse_feed_points(read_table(spark, tables, "trackpoints"))
