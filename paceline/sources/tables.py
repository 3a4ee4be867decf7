"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "trackpoints": """
        activity string, point_time timestamp_ltz, lat double, lon double, ele double,
        extensions struct<hr: int, cad: int>, lap_kind string, received_at timestamp_ltz""",
    "gpx_files": "file_name string, uploaded_at timestamp_ltz, file_text string",
    "activity_summaries": """
        activity_id bigint, athlete_id bigint, activity_name string, activity_type string,
        start_date timestamp_ltz, start_date_local timestamp_ntz, distance double,
        total_elevation_gain double, moving_time bigint, average_speed double,
        average_watts double, fetched_at timestamp_ltz""",
    "activity_details": """
        activity_id bigint, segment_efforts array<struct<id: bigint, distance: double>>,
        fetched_at timestamp_ltz""",
    "effort_details": """
        effort_id bigint, athlete_id bigint, segment_id bigint, start_index int, end_index int,
        start_date_local timestamp_ntz, average_watts double, elapsed_time bigint""",
    "road_segments": "segment_id bigint, average_grade double",
    "saved_efforts": """
        athlete_id bigint, activity_id bigint, effort_id bigint, start_index int, end_index int,
        dist double, avg_grade double, effort_date timestamp_ntz, avg_power double,
        duration bigint""",
    "ride_sidecars": "file_name string, file_text string",
    "ride_responses": """
        response_id bigint, athlete_id bigint, request_path string, fetched_at timestamp_ltz,
        http_status int, payload string""",
    "post_listings": """
        listing_id bigint, blog_id bigint, fetched_at timestamp_ltz, http_status int,
        payload string""",
    "post_bodies": """
        post_id bigint, blog_id bigint, self_link string, fetched_at timestamp_ltz, html string""",
    "stopword_files": "file_name string, file_text string",
}


def table_columns(table_name: str) -> list[str]:
    """Return a table's column names in schema order."""
    return StructType.fromDDL(SCHEMAS[table_name]).names


def table_path(folder: str, table_name: str) -> str:
    """Return the path of ``table_name`` within a folder of input tables."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one table from a folder of input tables."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
