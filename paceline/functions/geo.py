"""Column expressions for GPS distance and pace.

Step distances are rounded to fixed-point *units* of 0.1 mm. Integer sums are exact, so totals and
threshold comparisons are deterministic regardless of how rows are partitioned.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    floor,
    lit,
    lpad,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    when,
)

from paceline.functions.numbers import as_column, int_div

UNITS_PER_METRE = 10_000

# Radii in metres: the mean Earth radius, and two hand-tuned values for the latitude-only formula,
# which apply west and east of the longitude that separates two training areas.
EARTH_RADIUS_M = 6_371_008.3
TUNED_RADIUS_WEST_M = 7_042_000.0
TUNED_RADIUS_EAST_M = 8_946_000.0
TUNED_BORDER_LON = 7.13


class DistanceModel(StrEnum):
    """Formula used to compute the distance between two points."""

    TUNED = "tuned"
    """Latitude-only distance using a tuned radius. Comparable with historical reports, but
    purely east-west movement has zero distance."""

    HAVERSINE = "haversine"
    """Great-circle distance, valid for any location and direction."""


def tuned_latitude_angle(lat1: Column, lat2: Column) -> Column:
    """Return the tuned formula's central angle in radians for a change in latitude."""
    return _inverse_haversine(
        _haversine(lat2 - lat1) * (1 + _cosine_product(lat1, lat2))
    )


def tuned_radius(lon: Column) -> Column:
    """Return the tuned formula's radius in metres for a step starting at ``lon``."""
    return when(lon < TUNED_BORDER_LON, TUNED_RADIUS_WEST_M).when(
        lon.isNotNull(), TUNED_RADIUS_EAST_M
    )


def step_distance_units(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, model: DistanceModel | str
) -> Column:
    """Return the step distance in units, rounded half-up, or null if any coordinate is null."""
    if DistanceModel(model) is DistanceModel.TUNED:
        metres = when(
            lon2.isNotNull(), tuned_radius(lon1) * tuned_latitude_angle(lat1, lat2)
        )
    else:
        lon_term = _cosine_product(lat1, lat2) * _haversine(lon2 - lon1)
        metres = EARTH_RADIUS_M * _inverse_haversine(_haversine(lat2 - lat1) + lon_term)
    return floor(metres * UNITS_PER_METRE + 0.5)


def widen_units(units: Column | str) -> Column:
    """Cast units to decimal so that sums cannot overflow, even over billions of GPS jumps."""
    return as_column(units).cast("decimal(18,0)")


def to_metres(units: Column | str) -> Column:
    """Convert units to metres."""
    return as_column(units).cast("double") / UNITS_PER_METRE


def to_rounded_metres(units: Column | str) -> Column:
    """Convert units to metres, rounded half-up to the nearest centimetre."""
    return int_div(as_column(units) + 50, 100) / 100


def format_pace_min_km(metres: Column | str, seconds: Column | str) -> Column:
    """Format the pace per kilometre as ``m:ss``, truncated to whole seconds.

    One millimetre is added to the distance to avoid division by zero when stationary.
    """
    seconds_per_km = floor(as_column(seconds) * 1000.0 / (as_column(metres) + 0.001))
    minutes_str = int_div(seconds_per_km, 60).cast("string")
    seconds_str = (seconds_per_km % 60).cast("string")
    return concat(minutes_str, lit(":"), lpad(seconds_str, 2, "0"))


def _haversine(degrees: Column) -> Column:
    sin_half_angle = sin(radians(degrees) / 2)
    return sin_half_angle * sin_half_angle


def _cosine_product(lat1: Column, lat2: Column) -> Column:
    return cos(radians(lat1)) * cos(radians(lat2))


def _inverse_haversine(haversine: Column) -> Column:
    """Return the angle in radians, falling back to pi for out-of-domain values above 1."""
    return nanvl(2 * asin(sqrt(haversine)), pi())
