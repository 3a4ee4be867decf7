"""Queries that read, extract and store rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paceline.jobs import ride_backfill, ride_extracts, ride_merges
from paceline.rides import activities, extract, grade_audit, quota, segments
from paceline.rides.extract import RideTables
from paceline.scratch import new_scratch_path
from paceline.sources import ride_api
from paceline.sources.ride_store import (
    read_saved_efforts,
    open_summary_store,
    replace_nan_with_null,
)
from paceline.sources.tables import read_table, table_path

# Default date range for queries that select a batch of rides.
SEASON_START = "2022-03-01"
SEASON_END = "2022-11-01"


def activity_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest summary of each activity from the response log."""
    return ride_api.activity_summaries(_read_responses(spark, tables))


def effort_detail_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest details of each effort from the response log."""
    return ride_api.effort_details(_read_responses(spark, tables))


def segment_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest grade of each segment from the response log."""
    return ride_api.segments(_read_responses(spark, tables))


def pending_requests(spark: SparkSession, tables: str) -> DataFrame:
    """List the API requests still pending when an extract is restarted."""
    return extract.find_pending_requests(_read_responses(spark, tables))


def api_quota_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report API call outcomes and rate-limit wait time per athlete and 15-minute window."""
    return quota.quota_report(_read_responses(spark, tables))


def latest_activities(
    spark: SparkSession,
    tables: str,
    after: str = SEASON_START,
    before: str = SEASON_END,
) -> DataFrame:
    """Rank each athlete's ten latest activities of the season, with kilometres and km/h."""
    season_activities = activities.filter_started_between(
        _read_latest_summaries(spark, tables), after, before
    )
    latest = activities.with_ride_units(
        activities.get_latest_activities(season_activities)
    )
    metric_cols = (col(name).cast("double") for name in ("dist_km", "speed_kmh"))
    return latest.select(
        "athlete_id",
        "rank",
        "activity_id",
        "activity_name",
        "activity_type",
        "start_date",
        *metric_cols,
    )


def effort_explode(spark: SparkSession, tables: str) -> DataFrame:
    """List the distinct efforts in each activity's latest effort list."""
    return extract.get_all_listed_efforts(RideTables.from_folder(spark, tables))


def ride_summary_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the seven-line summary of every road ride."""
    store = open_summary_store(spark, new_scratch_path(spark, "summaries"))
    store.upsert(
        activities.format_summaries(
            activities.filter_road_rides(_read_latest_summaries(spark, tables))
        )
    )
    return store.read()


def weekly_ride_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate road rides by athlete and week."""
    return activities.weekly_volume(
        activities.filter_road_rides(_read_latest_summaries(spark, tables))
    )


def latest_ride_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Save each athlete's latest activity and return its efforts."""
    ride_tables = RideTables.from_folder(spark, tables)
    return ride_extracts.extract_latest(ride_tables, new_scratch_path(spark, "rides"))


def road_ride_extract(
    spark: SparkSession,
    tables: str,
    after: str = SEASON_START,
    before: str = SEASON_END,
) -> DataFrame:
    """Save each athlete's latest road rides of the season and return their efforts."""
    ride_tables = RideTables.from_folder(spark, tables)
    return ride_extracts.extract_road_rides(
        ride_tables, new_scratch_path(spark, "rides"), after, before
    )


def ride_catch_up_extract(
    spark: SparkSession, tables: str, after: str = SEASON_START
) -> DataFrame:
    """Backfill all road rides since the start of the season and return their efforts by batch."""
    ride_tables = RideTables.from_folder(spark, tables)
    return ride_extracts.backfill_road_rides(
        ride_tables, new_scratch_path(spark, "rides"), after
    )


def ride_response_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Save the road rides from the response log and return their efforts."""
    output_path = new_scratch_path(spark, "rides")
    return ride_extracts.extract_responses(_read_responses(spark, tables), output_path)


def ride_history_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill all road ride efforts, stopping and resuming once, and return the stored rows."""
    ride_tables = RideTables.from_folder(spark, tables)
    store_path = new_scratch_path(spark, "efforts")
    ride_backfill.backfill(ride_tables, store_path, batches=3, stop_after=2)
    return ride_backfill.backfill(ride_tables, store_path, batches=3)


def effort_union(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each athlete's latest road rides and union their efforts with the archive."""
    output_path = new_scratch_path(spark, "rides")
    ride_extracts.extract_road_rides(RideTables.from_folder(spark, tables), output_path)
    efforts = read_saved_efforts(
        spark, [table_path(tables, "saved_efforts"), f"{output_path}/efforts"]
    )
    return replace_nan_with_null(efforts)


def effort_snapshots(
    spark: SparkSession,
    tables: str,
    after: str = SEASON_START,
    before: str = SEASON_END,
) -> DataFrame:
    """Return a cumulative snapshot per ride: its efforts and those of rides extracted before it."""
    ride_tables = RideTables.from_folder(spark, tables)
    batch = ride_extracts.select_road_ride_batch(ride_tables.summaries, after, before)
    return extract.cumulative_effort_snapshots(batch, ride_tables)


def effort_lookup_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Count the listed efforts that an extract would drop, per activity and missing lookup."""
    return extract.count_missing_lookups(RideTables.from_folder(spark, tables))


def segment_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the top ten athletes on each segment."""
    efforts = read_table(spark, tables, "effort_details")
    return segments.leaderboard(efforts, read_table(spark, tables, "road_segments"))


def segment_grade_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each segment's grade from its efforts and flag large deviations in stored grades."""
    return grade_audit.audit_grades(RideTables.from_folder(spark, tables))


def segment_riders_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct athlete count for each segment, per month and overall."""
    return segments.estimate_distinct_riders(
        read_table(spark, tables, "effort_details")
    )


def activity_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Seed a store with the existing summaries and upsert those from the response log."""
    path = new_scratch_path(spark, "activities")
    existing = _read_raw_summaries(spark, tables)
    return ride_merges.merge_activities(path, _read_responses(spark, tables), existing)


def segment_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Seed a store with the existing segments and upsert those from the response log."""
    path = new_scratch_path(spark, "segments")
    existing = read_table(spark, tables, "road_segments")
    return ride_merges.merge_segments(path, _read_responses(spark, tables), existing)


def effort_store_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the effort archive and merge the efforts of all road rides into it."""
    path = new_scratch_path(spark, "efforts")
    archive = read_table(spark, tables, "saved_efforts")
    return ride_merges.merge_efforts(
        path, RideTables.from_folder(spark, tables), archive
    )


def _read_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ride_responses")


def _read_raw_summaries(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "activity_summaries")


def _read_latest_summaries(spark: SparkSession, tables: str) -> DataFrame:
    return activities.get_latest_summaries(_read_raw_summaries(spark, tables))
