import pytest
from pyspark.sql.functions import col

from paceline.functions.geo import (
    format_pace_min_km,
    step_distance_units,
    to_metres,
    to_rounded_metres,
)
from paceline.functions.grades import effort_category, round_grade
from tests.support import evaluate_expression

COORDINATES_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        ("tuned", [147.8825, 187.8666, 0.0, 0.0, None]),
        ("haversine", [111.1951, 111.1951, 74.404, 222.3901, None]),
    ],
)
def test_step_distances(spark, model, expected):
    steps = [
        (48.0, 7.1, 48.001, 7.1),
        (48.0, 7.13, 48.001, 7.13),
        (48.0, 7.1, 48.0, 7.101),
        (0.0, 179.999, 0.0, -179.999),
        (48.0, 7.1, 48.001, None),
    ]
    distance = to_metres(
        step_distance_units(*map(col, ("lat1", "lon1", "lat2", "lon2")), model)
    )
    assert evaluate_expression(spark, distance, COORDINATES_SCHEMA, steps) == expected


def test_antipodal_distance_is_half_the_circumference(spark):
    distance = to_metres(
        step_distance_units(*map(col, ("lat1", "lon1", "lat2", "lon2")), "haversine")
    )
    antipodes = [(lat, 0.0, -lat, 180.0) for lat in (0.0, 2.5, 8.0, 12.0, 90.0)]
    assert evaluate_expression(
        spark, distance, COORDINATES_SCHEMA, antipodes
    ) == pytest.approx([20_015_112.9] * 5)


def test_pace_is_truncated_and_handles_zero_distance(spark):
    runs = [(1000.0, 300), (500.0, 153), (0.0, 3), (None, 0), (1.0, 3_000_000)]
    paces = evaluate_expression(
        spark, format_pace_min_km("m", "s"), "m double, s bigint", runs
    )
    assert paces == ["4:59", "5:05", "50000:00", None, "49950049:57"]


def test_centimetres_round_half_up(spark):
    assert evaluate_expression(
        spark, to_rounded_metres("u"), "u bigint", [10_049, 10_050]
    ) == [1.0, 1.01]


def test_grades_round_half_to_even(spark):
    grades = [0.5, 1.5, 2.5, -0.4, -2.5, None]
    assert evaluate_expression(spark, round_grade("g"), "g double", grades) == [
        0,
        2,
        2,
        0,
        -2,
        None,
    ]


def test_only_non_null_durations_under_two_minutes_are_anaerobic(spark):
    categories = evaluate_expression(
        spark, effort_category("s"), "s bigint", [119, 120, None]
    )
    assert categories == ["anaerobic", "aerobic", "aerobic"]
