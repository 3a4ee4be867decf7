"""Parse logged ride API responses into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, posexplode

from paceline.functions.numbers import parse_id
from paceline.functions.times import parse_timestamp, parse_local_timestamp
from paceline.operators.ranking import first_per_group, get_latest_records
from paceline.sources.responses import parse_valid_responses

# Request paths. The last three are followed by an id.
ACTIVITY_LIST_ENDPOINT = "/athlete/activities"
ACTIVITY_ENDPOINT = "/activities/"
EFFORT_ENDPOINT = "/segment_efforts/"
SEGMENT_ENDPOINT = "/segments/"

BODY_SCHEMAS = {
    ACTIVITY_LIST_ENDPOINT: """array<struct<
        id: bigint, name: string, type: string, start_date: string, start_date_local: string,
        distance: double, total_elevation_gain: double, moving_time: bigint,
        average_speed: double, average_watts: double>>""",
    ACTIVITY_ENDPOINT: "struct<segment_efforts: array<struct<id: bigint, distance: double>>>",
    EFFORT_ENDPOINT: """struct<
        segment: struct<id: bigint>, start_index: int, end_index: int, start_date_local: string,
        average_watts: double, elapsed_time: bigint>""",
    SEGMENT_ENDPOINT: "struct<average_grade: double>",
}

RECENCY_COLUMNS = ("fetched_at", "response_id")


def activity_summaries(responses_df: DataFrame) -> DataFrame:
    """Return one summary per activity, from the latest valid list response that contains it."""
    list_responses_df = responses_df.where(
        col("request_path") == ACTIVITY_LIST_ENDPOINT
    )
    activities_df = (
        parse_valid_responses(list_responses_df, BODY_SCHEMAS[ACTIVITY_LIST_ENDPOINT])
        .select(
            "athlete_id", *RECENCY_COLUMNS, posexplode("body").alias("position", "item")
        )
        .select("athlete_id", *RECENCY_COLUMNS, "position", "item.*")
        .where(isnotnull("id"))
    )
    return first_per_group(
        activities_df, ["id"], [*map(desc, RECENCY_COLUMNS), "position"]
    ).select(
        col("id").alias("activity_id"),
        "athlete_id",
        col("name").alias("activity_name"),
        col("type").alias("activity_type"),
        parse_timestamp(col("start_date")).alias("start_date"),
        parse_local_timestamp(col("start_date_local")).alias("start_date_local"),
        "distance",
        "total_elevation_gain",
        "moving_time",
        "average_speed",
        "average_watts",
        "fetched_at",
    )


def activity_details(responses_df: DataFrame) -> DataFrame:
    """Return the effort list of each activity that has a valid response."""
    latest_df = _get_latest_responses(responses_df, ACTIVITY_ENDPOINT, "activity_id")
    return latest_df.select("activity_id", "body.segment_efforts", "fetched_at")


def effort_details(responses_df: DataFrame) -> DataFrame:
    """Return one row per effort that has a valid response."""
    return _get_latest_responses(responses_df, EFFORT_ENDPOINT, "effort_id").select(
        "effort_id",
        "athlete_id",
        col("body.segment.id").alias("segment_id"),
        "body.start_index",
        "body.end_index",
        parse_local_timestamp(col("body.start_date_local")).alias("start_date_local"),
        "body.average_watts",
        "body.elapsed_time",
    )


def segments(responses_df: DataFrame) -> DataFrame:
    """Return one row per road segment that has a valid response."""
    latest_df = _get_latest_responses(responses_df, SEGMENT_ENDPOINT, "segment_id")
    return latest_df.select("segment_id", "body.average_grade")


def _get_latest_responses(
    responses_df: DataFrame, endpoint: str, id_col: str
) -> DataFrame:
    """Return the latest valid response per id requested from ``endpoint``, across all athletes."""
    endpoint_df = (
        responses_df.where(col("request_path").startswith(endpoint))
        .withColumn(id_col, parse_id("request_path", prefix=endpoint))
        .where(isnotnull(id_col))
    )
    return get_latest_records(
        parse_valid_responses(endpoint_df, BODY_SCHEMAS[endpoint]),
        id_col,
        *RECENCY_COLUMNS,
    )
