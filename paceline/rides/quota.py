"""Report API quota usage per athlete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from paceline.functions.times import MICROS_PER_SECOND, to_seconds
from paceline.operators.groups import group_rows, min_of
from paceline.scratch import materialize
from paceline.sources import ride_api
from paceline.sources.responses import RATE_LIMITED, with_rejection_reason

# The API applies its rate limit per 15-minute window.
_QUARTER_HOUR_MICROS = 900 * MICROS_PER_SECOND
_QUARTER_HOUR_KEYS = ["athlete_id", "quarter_start"]


def quota_report(responses: DataFrame) -> DataFrame:
    """Count each athlete's calls per 15-minute window as limited, failed, repeated or useful.

    A call is repeated if the athlete already had a valid response for the same path. The activity
    list changes over time, so refetching it counts as useful. ``calls_before_limit`` counts the
    calls before the window's first rate-limited call, and ``wait_s`` is the time from that call
    until the quota resets.
    """
    micros = unix_micros("fetched_at")
    window_start = timestamp_micros(micros - pmod(micros, lit(_QUARTER_HOUR_MICROS)))
    calls = materialize(
        with_rejection_reason(responses)
        .withColumns(
            {"quarter_start": window_start, "moment": struct(*ride_api.RECENCY_COLUMNS)}
        )
        .select(*_QUARTER_HOUR_KEYS, "request_path", "moment", "reason")
        .distinct()
    )
    call_order = col("moment")
    is_valid = isnull("reason")
    is_limited = col("reason") == RATE_LIMITED
    by_path = group_rows(calls, ["athlete_id", "request_path"])
    with_first_valid = materialize(
        by_path.with_totals(answer=min_of(when(is_valid, call_order))).to_frame()
    )
    with_first_limited = group_rows(with_first_valid, _QUARTER_HOUR_KEYS).with_totals(
        refusal=min_of(when(is_limited, call_order))
    )

    is_repeat = (call_order > col("answer")) & (
        col("request_path") != ride_api.ACTIVITY_LIST_ENDPOINT
    )
    wait_micros = pmod(
        -unix_micros(F.min("refusal.fetched_at")), lit(_QUARTER_HOUR_MICROS)
    )
    return (
        with_first_limited.to_frame()
        .groupBy(*_QUARTER_HOUR_KEYS)
        .agg(
            count("*").alias("calls"),
            count_if(is_limited).alias("limited"),
            count_if(~is_limited).alias("failed"),
            count_if(is_valid & is_repeat).alias("repeated"),
            count_if(is_valid & ~is_repeat).alias("useful"),
            F.sum((call_order < col("refusal")).cast("long")).alias(
                "calls_before_limit"
            ),
            to_seconds(wait_micros).alias("wait_s"),
        )
    )
