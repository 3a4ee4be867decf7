"""Tests use synthetic API responses, some of which are intentionally malformed."""

from datetime import UTC, datetime

from paceline.sources import ride_api
from paceline.sources.blog_api import get_post_headers
from paceline.sources.responses import parse_valid_responses, filter_rejected_responses
from tests.samples import make_listing, make_response
from tests.support import timestamp_at, make_df, collect_sorted_tuples

BIG_ID = 2**62 + 1


def test_each_response_is_valid_or_rejected_with_reason(spark):
    cases = [
        ('{"id": 1}', 200, None),
        ("\n[1, 2]\n", 200, None),
        ('{"id": 1, "more": {"x"', 200, "malformed"),
        ('{"id": 1} and then', 200, "malformed"),
        ('{"id": 1},"x":2', 200, "malformed"),
        ('{"id": 1}],"x":[2', 200, "malformed"),
        ('{"id": 1},"complete":true} and then', 200, "malformed"),
        ("{'id': 1}", 200, "malformed"),
        ("", 200, "malformed"),
        (None, 200, "malformed"),
        ('{"id": 1}', None, "timeout"),
        ('{"message": "slow down"}', 429, "rate_limited"),
        ("<html></html>", 502, "http_error"),
    ]
    rows = [
        make_response(i, "/", body, status) for i, (body, status, _) in enumerate(cases)
    ]
    responses_df = make_df(spark, "ride_responses", rows)
    assert collect_sorted_tuples(
        parse_valid_responses(responses_df, "struct<id: long>"),
        "response_id",
        "body.id",
    ) == [
        (0, 1),
        (1, None),
    ]
    assert collect_sorted_tuples(
        filter_rejected_responses(responses_df), "response_id", "reason"
    ) == [(i, reason) for i, (*_, reason) in enumerate(cases) if reason]


def test_summary_uses_first_occurrence_in_latest_valid_response(spark):
    start_dates = {
        "start_date": "2022-12-01T08:00:00Z",
        "start_date_local": "2022-12-01T09:00:00Z",
    }
    rows = [
        make_response(
            1,
            ride_api.ACTIVITY_LIST_ENDPOINT,
            [{"id": BIG_ID, "name": "old"}, {"id": 2}],
        ),
        make_response(
            2,
            ride_api.ACTIVITY_LIST_ENDPOINT,
            [{"id": BIG_ID, "name": " new", **start_dates}, {"id": BIG_ID}, {}],
        ),
        make_response(
            3, ride_api.ACTIVITY_LIST_ENDPOINT, '[{"id": 2, "name": "cut off"}, {"id'
        ),
    ]
    summaries_df = ride_api.activity_summaries(
        make_df(spark, "ride_responses", rows * 2)
    )
    assert collect_sorted_tuples(
        summaries_df, "activity_id", "activity_name", *start_dates, "fetched_at"
    ) == [
        (2, None, None, None, timestamp_at(1)),
        (
            BIG_ID,
            " new",
            datetime(2022, 12, 1, 8, tzinfo=UTC),
            datetime(2022, 12, 1, 9),
            timestamp_at(2),
        ),
    ]


def test_segments_take_id_from_path_and_ignore_later_failed_responses(spark):
    rows = [
        make_response(1, "/segments/7", {"id": 8, "average_grade": 1}),
        make_response(2, "/segments/7", {"message": "slow down"}, 429),
        make_response(3, "/segments/07", {"average_grade": 3}),
        make_response(4, "/segments/9", {"average_grade": 4}),
        make_response(5, "/segments/9", {}),
    ]
    assert collect_sorted_tuples(
        ride_api.segments(make_df(spark, "ride_responses", rows))
    ) == [(7, 1.0), (9, None)]


def test_post_headers_use_latest_valid_listing(spark):
    rows = [
        make_listing(
            1, [("a", "old", None), ("b", None, "yesterday"), (None, "no link", None)]
        ),
        make_listing(
            2,
            [("a", "new", "2021-01-03T20:00:00-07:00"), ("a", "again", None)],
            blog_id=2,
        ),
        make_listing(3, [("a", "failed", None)], status=500),
    ]
    assert collect_sorted_tuples(
        get_post_headers(make_df(spark, "post_listings", rows)).drop("published")
    ) == [
        ("a", 2, "new", datetime(2021, 1, 4, 3, tzinfo=UTC), 1),
        ("b", 1, None, None, None),
    ]
