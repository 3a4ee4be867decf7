"""Filter, rank and summarise activities. Functions expect one summary row per activity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    format_string,
    isnotnull,
    lit,
    substring_index,
    translate,
    try_divide,
    when,
)

from paceline.functions.numbers import int_div
from paceline.functions.times import utc_midnight, week_end
from paceline.operators.groups import add_row_number
from paceline.operators.ranking import get_latest_records, top_per_group
from paceline.operators.weeks import fill_empty_weeks

KM_PER_METRE = Decimal("0.001")
KMH_PER_M_S = Decimal("3.6")


def get_latest_summaries(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches, keeping the latest for each activity."""
    return get_latest_records(fetches, "activity_id", "fetched_at")


def filter_road_rides(
    activities: DataFrame, activity_type: str = "Ride", exclude_name: str = "Gravel"
) -> DataFrame:
    """Keep rides, excluding those named as off-road, where power depends on more than grade."""
    is_excluded = col("activity_name").eqNullSafe(exclude_name)
    return activities.where((col("activity_type") == activity_type) & ~is_excluded)


def filter_started_between(
    activities: DataFrame, after: str | None = None, before: str | None = None
) -> DataFrame:
    """Keep activities that start strictly between two ``YYYY-MM-DD`` dates, at UTC midnight."""
    if after is not None:
        activities = activities.where(col("start_date") > utc_midnight(after))
    if before is not None:
        activities = activities.where(col("start_date") < utc_midnight(before))
    return activities


def recency_order(oldest_first: bool = False) -> list[Column]:
    """Return the sort keys that order activities by start time, breaking ties by activity id."""
    direction = asc if oldest_first else desc
    return [direction("start_date"), direction("activity_id")]


def get_latest_activities(
    activities: DataFrame, limit: int = 10, oldest_first: bool = False
) -> DataFrame:
    """Return each athlete's ``limit`` latest (or oldest) activities, with their ``rank``."""
    return top_per_group(activities, ["athlete_id"], recency_order(oldest_first), limit)


def assign_batches(activities: DataFrame, batch_size: int) -> DataFrame:
    """Assign each athlete's activities a 1-based ``position`` and ``batch``, oldest first."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    numbered = add_row_number(
        activities, ["athlete_id"], recency_order(oldest_first=True), "position"
    )
    zero_based = {
        "batch": int_div(col("position"), batch_size),
        "position": col("position"),
    }
    return numbered.withColumns(
        {name: (n + 1).cast("int") for name, n in zero_based.items()}
    )


def with_ride_units(activities: DataFrame) -> DataFrame:
    """Add ``dist_km`` and ``speed_kmh`` as decimals, so later rounding handles ties exactly."""
    return activities.withColumns(
        {
            "dist_km": _to_decimal("distance") * lit(KM_PER_METRE),
            "speed_kmh": _to_decimal("average_speed") * lit(KMH_PER_M_S),
        }
    )


def format_summaries(activities: DataFrame) -> DataFrame:
    """Format each activity as seven ``Label: value`` lines, rendering nulls as ``None``."""

    def format_value(value: Column, unit: str = "") -> Column:
        return concat(coalesce(value.cast("string"), lit("None")), lit(unit))

    elevation = concat(
        F.round(_to_decimal("total_elevation_gain"), 2).cast("string"), lit(" m")
    )
    fields = {
        "Name": format_value(translate("activity_name", "\r\n", "  ")),
        "Date": format_value(
            substring_index(col("start_date_local").cast("string"), ".", 1)
        ),
        "Dist": format_value(F.round("dist_km", 2), " km"),
        "Elevation": format_value(elevation),
        "Time": format_value(_format_duration(col("moving_time"))),
        "Speed": format_value(F.round("speed_kmh", 2), " km/h"),
        "Power": format_value(F.round(_to_decimal("average_watts"), 1), " w"),
    }
    template = "".join(f"{label}: %s\n" for label in fields)
    summary = format_string(template, *fields.values())
    return with_ride_units(activities).select("activity_id", summary.alias("summary"))


def weekly_volume(rides: DataFrame) -> DataFrame:
    """Aggregate rides by athlete and local week, with a rolling four-week distance."""
    time_with_power = when(
        isnotnull("average_watts") & (col("moving_time") > 0), col("moving_time")
    )
    work_joules = F.sum(col("average_watts") * time_with_power)
    week = week_end(col("start_date_local").cast("date")).alias("week_end")
    weekly = rides.groupBy("athlete_id", week).agg(
        count("*").alias("rides"),
        (F.sum("distance") / 1000).alias("dist_km"),
        F.sum("moving_time").alias("moving_s"),
        try_divide(work_joules, F.sum(time_with_power)).alias("mean_watts"),
    )
    four_week_window = (
        Window.partitionBy("athlete_id").orderBy("week_end").rowsBetween(-3, 0)
    )
    filled = fill_empty_weeks(
        weekly, ["athlete_id"], zero=["rides", "dist_km", "moving_s"]
    )
    return filled.withColumn("dist_km_4w", F.sum("dist_km").over(four_week_window))


def _to_decimal(col_name: str) -> Column:
    return col(col_name).try_cast("decimal(34,17)")


def _format_duration(seconds: Column) -> Column:
    """Format seconds as ``h:mm:ss``, where hours may exceed 24. Negative durations return null."""
    parts = (int_div(seconds, 3600), int_div(seconds, 60) % 60, seconds % 60)
    return when(seconds >= 0, format_string("%d:%02d:%02d", *parts))
