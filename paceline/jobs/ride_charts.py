"""Build the datasets for the per-ride charts from saved efforts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from paceline.jobs.outputs import save
from paceline.operators.skew import lookup_join
from paceline.rides.trends import (
    compare_rides,
    power_bars,
    ride_confidence_bands,
    ride_points,
)
from paceline.sources.ride_store import read_ride_dates, read_saved_efforts


def build_bar_chart(
    spark: SparkSession, effort_tables: str | Sequence[str]
) -> DataFrame:
    """Return one power bar per saved effort, positioned by grade."""
    return power_bars(read_saved_efforts(spark, effort_tables))


def build_comparison_chart(
    spark: SparkSession, effort_tables: str | Sequence[str], summaries_path: str
) -> DataFrame:
    """Return one trend line per ride, with the ride's date.

    ``effort_tables`` is a list or a comma-separated string, and must not be empty.
    ``summaries_path`` points to a summary store or a directory of ``<activity_id>.txt`` files.
    """
    efforts = read_saved_efforts(spark, effort_tables)
    return compare_rides(efforts, read_ride_dates(spark, summaries_path))


def write_trend_chart(
    spark: SparkSession,
    effort_tables: str | Sequence[str],
    summaries_path: str,
    output_path: str,
) -> DataFrame:
    """Write the full comparison chart under ``output_path`` and return its ``lines`` table.

    ``points`` contains the efforts of every ride that has a summary. For those rides with at least
    two distinct grades, ``lines`` contains the date and the trend line with its 95% confidence
    band, evaluated at 100 grades. See :func:`build_comparison_chart` for the inputs.
    """
    efforts = ride_points(read_saved_efforts(spark, effort_tables))
    dates = read_ride_dates(spark, summaries_path)
    points = save(efforts.join(dates, "activity_id"), f"{output_path}/points")
    point_counts = points.groupBy("activity_id").agg(count("*").alias("n"))
    points_with_counts = lookup_join(points, point_counts, ["activity_id"])
    return save(
        ride_confidence_bands(points_with_counts, labels=("activity_date", "n")),
        f"{output_path}/lines",
    )
