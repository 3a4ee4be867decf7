"""Cluster activities by start location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paceline.operators.groups import count_of, group_rows, min_of
from paceline.operators.proximity import with_connected_components
from paceline.operators.ranking import first_per_group
from paceline.scratch import materialize
from paceline.tracks.clock import has_fix
from paceline.tracks.points import PATH_ORDER


def cluster_start_locations(points: DataFrame, radius_m: float = 200) -> DataFrame:
    """Cluster activities whose start points are within ``radius_m``, directly or transitively.

    ``location`` is the cluster's alphabetically first activity, and ``activities`` is the cluster
    size. An activity's start point is its first point with a timestamp and a position.
    """
    start_points = first_per_group(points.where(has_fix()), ["activity"], PATH_ORDER)
    clustered = materialize(
        with_connected_components(
            start_points.select("activity", "lat", "lon"), radius_m
        )
    )
    return (
        group_rows(clustered, ["component"])
        .with_totals(location=min_of(col("activity")), activities=count_of())
        .to_frame()
        .drop("component")
    )
