"""Check queries against hand-computed results on small synthetic inputs with ties and nulls."""

from datetime import UTC, date, datetime, timedelta
from math import cos, log, radians, sqrt

import pyarrow.parquet as pq
import pytest
from pytest import approx

from paceline.functions.geo import EARTH_RADIUS_M
from paceline.plans import posts, power, rides, tracks
from paceline.sources.tables import SCHEMAS, table_path
from tests.samples import (
    make_post_body,
    make_effort_detail,
    make_activity_detail,
    make_listing,
    make_point,
    make_response,
    make_northbound_track,
    make_saved_effort,
    make_activity_summary,
)
from tests.support import (
    LOCAL_START,
    make_arrow_table,
    timestamp_at,
    collect_sorted_tuples,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects its sorted rows.

    Omitted tables are empty, except ``stopword_files``, which defaults to a single stopword.
    """

    def run_query(query, **tables):
        tables.setdefault("stopword_files", [("base.txt", "the")])
        for name in SCHEMAS:
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])),
                table_path(str(tmp_path), name),
            )
        return collect_sorted_tuples(query(spark, str(tmp_path)))

    return run_query


def test_effort_explode_keeps_details_without_matching_summary(result):
    details = [
        make_activity_detail(1, [9]),
        make_activity_detail(1, [7, None, 7, 8], fetched=1),
        make_activity_detail(2, [5]),
    ]
    rows = result(
        rides.effort_explode,
        activity_summaries=[make_activity_summary(1)],
        activity_details=details,
    )
    assert rows == [
        (1, 1, 7, 0, 0.0),
        (1, 1, 8, 3, 3.0),
        (None, 2, 5, 0, 0.0),
    ]


def test_weekly_ride_volume(result):
    monday, four_weeks_later = (LOCAL_START + timedelta(days) for days in (6, 28))
    summaries = [
        make_activity_summary(1, distance=1000.0, moving_time=100, average_watts=100.0),
        make_activity_summary(
            2,
            distance=2000.0,
            moving_time=300,
            average_watts=200.0,
            start_date_local=monday,
        ),
        make_activity_summary(3, distance=9000.0, activity_name="Gravel"),
        make_activity_summary(4, start_date_local=four_weeks_later),
    ]
    assert result(rides.weekly_ride_volume, activity_summaries=summaries) == [
        (1, date(2021, 6, 7), 2, 3, 400, 175, 3),
        *((1, date(2021, 6, day), 0, 0, 0, None, 3) for day in (14, 21, 28)),
        (1, date(2021, 7, 5), 1, 0, 0, None, 0),
    ]


def test_segment_leaderboard(result):
    efforts = [
        *[make_effort_detail(3)] * 2,
        make_effort_detail(4, average_watts=150.0),
        make_effort_detail(2, athlete_id=2),
        make_effort_detail(5, athlete_id=3, average_watts=None),
        make_effort_detail(6, segment_id=2),
    ]
    assert result(
        rides.segment_leaderboard, effort_details=efforts, road_segments=[(1, None)]
    ) == [
        (1, 1, 2, 2, 200, 1, None),
        (1, 2, 1, 3, 200, 2, None),
    ]


def test_effort_lookup_gaps(result):
    segment_by_effort = {1: 1, 2: 2, 3: 3, 4: None}
    assert result(
        rides.effort_lookup_gaps,
        activity_summaries=[
            make_activity_summary(1),
            make_activity_summary(2),
            make_activity_summary(3),
        ],
        activity_details=[
            make_activity_detail(1, [1, 1, 2, 3, 4, 5, None]),
            make_activity_detail(2, []),
        ],
        effort_details=[
            make_effort_detail(i, segment_id=segment_id)
            for i, segment_id in segment_by_effort.items()
        ],
        road_segments=[(1, 3.0), (2, None)],
    ) == [
        (1, 1, True, 5, 1, 2, 1, 1),
        (2, 1, True, 0, 0, 0, 0, 0),
        (3, 1, False, 0, 0, 0, 0, 0),
    ]


def test_effort_snapshots(result):
    in_season_date = datetime(2022, 6, 1, tzinfo=UTC)
    assert result(
        rides.effort_snapshots,
        activity_summaries=[
            make_activity_summary(ride_id, start_date=in_season_date)
            for ride_id in (1, 2, 3)
        ],
        activity_details=[make_activity_detail(1, [10]), make_activity_detail(2, [20])],
        effort_details=[
            make_effort_detail(10),
            make_effort_detail(20, average_watts=None),
        ],
        road_segments=[(1, 3.0)],
    ) == [
        (1, 1, 3, 1, 10, 3, 200),
        (1, 1, 3, 2, 20, 3, None),
        (1, 2, 2, 2, 20, 3, None),
    ]


def test_api_quota_report(result):
    responses = [
        make_response(1, "/segments/1", "{", 200),
        make_response(2, "/segments/1", {}),
        *(make_response(second, "/athlete/activities", []) for second in (3, 4)),
        make_response(100, "/segments/2", {}, 429),
        make_response(101, "/segments/2", None, None),
        make_response(900, "/segments/2", {}, 429),
        make_response(1800, "/segments/1", {}),
    ]
    assert result(rides.api_quota_report, ride_responses=responses * 2) == [
        (1, timestamp_at(0), 6, 1, 2, 0, 3, 4, 800),
        (1, timestamp_at(900), 1, 1, 0, 0, 0, 0, 0),
        (1, timestamp_at(1800), 1, 0, 0, 1, 0, None, None),
    ]


@pytest.mark.parametrize("known", [None, 4.0])
def test_segment_grade_audit_fits_on_training_segments_only(result, known):
    efforts = [
        make_effort_detail(i, segment_id=segment_id)
        for i, segment_id in enumerate([1, 2, 5, 5, None])
    ]
    grades = [(1, known), (2, 25.0), (5, 14.0)]
    has_training_data = known is not None
    assert result(
        rides.segment_grade_audit, effort_details=efforts * 2, road_segments=grades
    ) == [
        (1, 1, known, "train" if has_training_data else "missing", known, False),
        (2, 1, 25, "out_of_range", known, has_training_data),
        (5, 2, 14, "test", known, False),
    ]


def test_radius_calibration(result):
    eastbound_track = [
        make_point("east", second, -0.5, 9 + second / 10_000) for second in (0, 1)
    ]
    northbound_track = make_northbound_track("north", [4, 6, 99])
    east_row, north_row = result(
        tracks.radius_calibration, trackpoints=northbound_track + eastbound_track
    )
    assert east_row == (-1, 9, 1, 1, approx(11.119, abs=1e-3), 0, None)
    radius = EARTH_RADIUS_M / sqrt(1 + cos(radians(48)) ** 2)
    assert north_row == approx((48, 7, 2, 1, 10, 10 * 7_042_000 / radius, radius))


def test_speed_by_grade(result):
    # The step grades are 2.5% and 1.5% (both round to 2%), then 2%, 25% and null.
    elevations = [0.0, 0.05, 0.11, 0.27, 1.27, None]
    track = [
        row | {"ele": ele}
        for row, ele in zip(make_northbound_track("a", [2, 4, 8, 4, 4]), elevations)
    ]
    assert result(tracks.speed_by_grade, trackpoints=track * 2) == [(2, 3, 1, 3, 4, 6)]


def test_new_effort_scores(result):
    # The curve through (1, 100) and (2, 200) is 100 + 100 * log2(grade).
    assert result(
        power.new_effort_scores,
        saved_efforts=[
            make_saved_effort(1, 1.0, 100.0),
            make_saved_effort(2, 2.0, 200.0),
        ],
        effort_details=[
            *(make_effort_detail(effort_id) for effort_id in (1, 3, 3)),
            make_effort_detail(4, segment_id=2),
            make_effort_detail(5, elapsed_time=119),
            make_effort_detail(6, average_watts=None),
        ],
        road_segments=[(1, 8.0), (2, 0.5)],
    ) == [
        (3, 1, "aerobic", 8, 200, approx(400), approx(0.5)),
        (4, 1, "aerobic", 0.5, 200, None, None),
        (5, 1, "anaerobic", 8, 200, None, None),
    ]


def make_blog_tables(*published_texts):
    headers = [
        (f"p{i}", None, published) for i, (published, _) in enumerate(published_texts)
    ]
    bodies = [make_post_body(i, text) for i, (_, text) in enumerate(published_texts)]
    return {"post_listings": [make_listing(1, headers)], "post_bodies": bodies}


def test_blog_cadence(result):
    tables = make_blog_tables(
        ("2020-06-01T12:00:00Z", "a"),
        ("2020-06-02T00:00:00Z", "a b"),
        ("2020-06-02T02:00:00+02:00", None),
        ("2020-06-22T00:00:00Z", "a b c d e"),
        ("yesterday", "left out"),
    )
    assert result(posts.blog_cadence, **tables) == [(1, 4, 8, 1.5, 0.5, 20, 2)]


def test_monthly_top_terms(result):
    tables = make_blog_tables(
        ("2020-02-01T00:30:00+01:00", "Hill hill the"),
        ("2020-02-10T00:00:00Z", "hill cake"),
        ("2020-04-10T00:00:00Z", "hill"),
        (None, "left out"),
    )
    assert result(posts.monthly_top_terms, **tables) == [
        (1, date(2020, 1, 1), 1, "hill", 2, 0),
        (1, date(2020, 2, 1), 1, "cake", 1, 0),
        (1, date(2020, 2, 1), 2, "hill", 1, 2),
        (1, date(2020, 4, 1), 1, "hill", 1, 0),
    ]


POST_BODIES = [
    make_post_body(1, "hill Tea tea pie cake"),
    make_post_body(2, "hill", 2),
    make_post_body(3, "The", 3),
    make_post_body(4, None),
]


def test_distinctive_terms(result):
    tfidf_once = round(log(2), 6)
    tfidf_twice = round(2 * log(2), 6)
    assert result(posts.distinctive_terms, post_bodies=POST_BODIES) == [
        (1, 1, "tea", 2, 1, tfidf_twice),
        (1, 2, "cake", 1, 1, tfidf_once),
        (1, 3, "pie", 1, 1, tfidf_once),
    ]


def test_top_terms_approx(result):
    assert result(posts.top_terms_approx, post_bodies=POST_BODIES) == [
        (1, "hill", 2, 6),
        (2, "tea", 2, 6),
        (3, "cake", 1, 6),
        (4, "pie", 1, 6),
    ]
