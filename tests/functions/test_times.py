from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from paceline.functions import times
from paceline.functions.numbers import parse_id, parse_number
from tests.support import assert_expression_cases, evaluate_expression


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_rfc3339_parsing_is_strict(spark):
    cases = {
        "2020-06-01T20:00:00-07:00": utc(2020, 6, 2, 3),
        "2020-06-01t20:00:00.1234569z": utc(2020, 6, 1, 20, 0, 0, 123456),
        "2020-06-01T00:00:00+23:59": utc(2020, 5, 31, 0, 1),
        "2020-06-01T00:00:00-00:30": utc(2020, 6, 1, 0, 30),
        "2020-06-01T20:00:00": None,
        "2020-06-01 20:00:00Z": None,
        "2020-06-01T24:00:00Z": None,
        "2021-02-29T00:00:00Z": None,
        "0000-00-00T00:00:00Z": None,
        "2020-06-01T20:00:00Z\n": None,
        "": None,
        None: None,
    }
    assert_expression_cases(spark, times.parse_rfc3339("text"), cases)


def test_timestamps_without_offset_default_to_utc(spark):
    cases = {
        "2021-03-14T02:30:00": utc(2021, 3, 14, 2, 30),
        "2021-03-14T02:30:00.5+02:00": utc(2021, 3, 14, 0, 30, 0, 500_000),
        "2021-03-14T02:30:00-0130": utc(2021, 3, 14, 4),
        "2021": None,
        "now": None,
    }
    assert_expression_cases(spark, times.parse_timestamp(col("text")), cases)


def test_local_timestamps_ignore_trailing_z(spark):
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    cases = {
        "2021-03-14T02:30:00Z": dst_gap_time,
        "2021-03-14T02:30:00": dst_gap_time,
        "soon": None,
    }
    assert_expression_cases(spark, times.parse_local_timestamp(col("text")), cases)


def test_weeks_run_from_tuesday_to_monday_in_utc(spark):
    instants = [
        utc(2020, 6, 1),
        utc(2020, 6, 1, 23, 59, 59),
        utc(2020, 6, 2),
        utc(1969, 12, 29, 5),
    ]
    weeks = evaluate_expression(
        spark, times.week_end(times.utc_date("t")), "t timestamp", instants
    )
    assert weeks == [
        date(2020, 6, 1),
        date(2020, 6, 1),
        date(2020, 6, 8),
        date(1969, 12, 29),
    ]


def test_calendar_date_validation(spark):
    cases = {
        "2020-02-29": True,
        "2021-02-29": False,
        "2021-2-3": False,
        "None": False,
        None: False,
    }
    assert_expression_cases(spark, times.is_calendar_date(col("text")), cases)


@pytest.mark.parametrize(
    "day", ["2022-3-1", "20220301", "2022-02-30", "2022-03-01T00:00", ""]
)
def test_utc_midnight_rejects_malformed_dates(spark, day):
    with pytest.raises(ValueError):
        times.utc_midnight(day)


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {
        " -1.5 ": -1.5,
        "1e2": 100.0,
        "NaN": None,
        "1e999": None,
        "12f": None,
        "n/a": None,
    }
    assert_expression_cases(spark, parse_number(col("text")), cases)


def test_parse_id_accepts_only_canonical_64_bit_integers(spark):
    cases = {
        "/s/9223372036854775807": 2**63 - 1,
        "/s/-7": -7,
        "/s/9223372036854775808": None,
        "/s/007": None,
        "/s/7/stars": None,
    }
    assert_expression_cases(spark, parse_id("text", prefix="/s/"), cases)
