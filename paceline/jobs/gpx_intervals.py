"""Build the interval report from GPX files, using three data lake zones under one directory.

* ``raw``: the indexed track points, as Parquet.
* ``trusted``: every third point with its distances, as Parquet.
* ``refined``: the report, as headerless CSV sorted by activity and class.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paceline.jobs.outputs import run_concurrently, save
from paceline.sources.gpx import read_gpx_folder
from paceline.tracks.intervals import (
    DEFAULT_SETTINGS,
    REPORT_SCHEMA,
    IntervalSettings,
    derive_zones,
)

log = logging.getLogger(__name__)

# Activity names are file names and must round-trip exactly, including quotes and surrounding spaces.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def run(
    spark: SparkSession,
    gpx_dir: str,
    output_dir: str,
    settings: IntervalSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite all three zones and return the refined zone.

    Each activity's point count, distance and speed threshold are written to ``activity_totals``.
    """
    zones = derive_zones(write_raw_zone(spark, gpx_dir, output_dir), settings)
    report, *_ = run_concurrently(
        spark,
        lambda: write_refined_zone(zones.refined, output_dir),
        lambda: write_trusted_zone(zones.trusted, output_dir),
        lambda: save(zones.totals, f"{output_dir}/activity_totals"),
    )
    log.info(
        "Wrote the raw, trusted and refined zones and the activity totals under %s",
        output_dir,
    )
    return report


def write_raw_zone(spark: SparkSession, gpx_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the raw zone with the indexed track points from ``gpx_dir``, and return it."""
    return save(read_gpx_folder(spark, gpx_dir), f"{output_dir}/raw")


def write_trusted_zone(windows: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the trusted zone with the unclassified windows, and return it."""
    return save(windows, f"{output_dir}/trusted")


def write_refined_zone(
    report: DataFrame, output_dir: str, header: bool = False
) -> DataFrame:
    """Overwrite the refined zone with the report, and return it."""
    path = f"{output_dir}/refined"
    csv_options = {**_CSV_OPTIONS, "header": header}
    report.orderBy("activity", "cat2").write.csv(path, mode="overwrite", **csv_options)
    return report.sparkSession.read.csv(
        path, schema=REPORT_SCHEMA, multiLine=True, **csv_options
    )
