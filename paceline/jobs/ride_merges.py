"""Merge jobs that upsert into the activity, segment and effort tables.

A table that does not exist yet is seeded with ``initial_rows``. Each merge is one atomic commit, so
an interrupted job leaves either the old or the new version. Each job returns the merged table with
an ``action`` per row: ``inserted``, ``updated`` or ``kept``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paceline.operators.merge import merge_into
from paceline.rides.activities import get_latest_summaries, filter_road_rides
from paceline.rides.extract import RideTables, get_ride_efforts
from paceline.sources import ride_api
from paceline.sources.keyed_table import KeyedTable
from paceline.sources.ride_store import open_effort_store, replace_nan_with_null
from paceline.sources.tables import SCHEMAS


def activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the activity summary table, keyed by ``activity_id``."""
    return KeyedTable(spark, path, SCHEMAS["activity_summaries"], ["activity_id"])


def segment_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the road segment table, keyed by ``segment_id``."""
    return KeyedTable(spark, path, SCHEMAS["road_segments"], ["segment_id"])


def merge_activities(
    path: str, responses: DataFrame, initial_rows: DataFrame
) -> DataFrame:
    """Upsert a response log's activities, updating existing rows only if ``fetched_at`` is newer."""
    table = _seed_table(
        activity_table(initial_rows.sparkSession, path),
        get_latest_summaries(initial_rows),
    )
    updates = ride_api.activity_summaries(responses)
    merged = merge_into(
        table,
        updates,
        lambda source, target: source["fetched_at"] > target["fetched_at"],
    )
    return merged.drop("previous")


def merge_segments(
    path: str, responses: DataFrame, initial_rows: DataFrame
) -> DataFrame:
    """Upsert a response log's segments, reporting ``previous_grade`` where the grade changed."""
    table = _seed_table(segment_table(initial_rows.sparkSession, path), initial_rows)
    previous_grade = col("previous.average_grade").alias("previous_grade")
    merged = merge_into(table, ride_api.segments(responses))
    return merged.select("segment_id", "average_grade", previous_grade, "action")


def merge_efforts(path: str, tables: RideTables, initial_rows: DataFrame) -> DataFrame:
    """Upsert the efforts of all road rides, updating existing rows if any value differs.

    ``initial_rows`` is an archive. It is deduplicated by key, and NaN is replaced with null.
    """
    store = open_effort_store(initial_rows.sparkSession, path)
    archive = replace_nan_with_null(initial_rows).dropDuplicates(list(store.keys))
    efforts = get_ride_efforts(filter_road_rides(tables.summaries), tables)
    return merge_into(_seed_table(store, archive), efforts).drop("previous")


def _seed_table(table: KeyedTable, initial_rows: DataFrame) -> KeyedTable:
    if not table.commits():
        table.overwrite(initial_rows)
    return table
