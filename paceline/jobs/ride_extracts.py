"""Extract jobs that save rides under an output directory.

The directory contains an effort store, ``efforts``, and a summary store, ``summaries``. Each job
replaces the stored rows for the rides it extracts, leaves other rides unchanged, and returns the
efforts it saved.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from paceline.jobs.outputs import quarantine, run_concurrently, save
from paceline.rides.activities import (
    assign_batches,
    get_latest_activities,
    filter_road_rides,
    filter_started_between,
    format_summaries,
)
from paceline.rides.extract import (
    RideTables,
    efforts_before_first_gap,
    get_ride_efforts,
)
from paceline.scratch import materialize
from paceline.sources.ride_store import open_effort_store, open_summary_store

log = logging.getLogger(__name__)


def extract_latest(tables: RideTables, output_path: str) -> DataFrame:
    """Save each athlete's latest activity of any type, with its efforts up to the first gap."""
    latest = materialize(get_latest_activities(tables.summaries, 1))
    return _save_rides(latest, efforts_before_first_gap(latest, tables), output_path)


def select_road_ride_batch(
    summaries: DataFrame,
    after: str | None = None,
    before: str | None = None,
    batch_size: int = 10,
) -> DataFrame:
    """Return the road rides among each athlete's ``batch_size`` latest activities in a date range."""
    recent = get_latest_activities(
        filter_started_between(summaries, after, before), batch_size
    )
    return materialize(filter_road_rides(recent))


def extract_road_rides(
    tables: RideTables,
    output_path: str,
    after: str | None = None,
    before: str | None = None,
    batch_size: int = 10,
) -> DataFrame:
    """Save the rides from :func:`select_road_ride_batch`. Dates are validated before any write."""
    rides = select_road_ride_batch(tables.summaries, after, before, batch_size)
    return _save_rides(
        rides, get_ride_efforts(rides, tables.narrowed_to(rides)), output_path
    )


def backfill_road_rides(
    tables: RideTables,
    output_path: str,
    after: str,
    batch_size: int = 10,
    batches: int | None = None,
) -> DataFrame:
    """Save the road rides after a date, optionally limited to each athlete's oldest ``batches``.

    Batches are assigned over activities of all types. The returned efforts include their ride's
    ``batch`` and ``position``. The date is validated before any write.
    """
    batched = assign_batches(
        materialize(filter_started_between(tables.summaries, after)), batch_size
    )
    selected = (
        batched if batches is None else batched.where(batched["batch"] <= batches)
    )
    rides = materialize(filter_road_rides(selected))
    saved_efforts = _save_rides(rides, get_ride_efforts(rides, tables), output_path)
    joined = saved_efforts.join(
        rides.select("activity_id", "batch", "position"), "activity_id"
    )
    return joined.select(
        "athlete_id", "batch", "position", *saved_efforts.drop("athlete_id").columns
    )


def extract_responses(responses: DataFrame, output_path: str) -> DataFrame:
    """Save the efforts of all road rides in a raw response log.

    Each of the four record types is saved as a typed table. Failed or unparseable responses are
    written to ``quarantine`` with the reason.
    """
    parsed = RideTables.from_responses(responses)
    *typed_tables, _ = run_concurrently(
        responses.sparkSession,
        lambda: save(parsed.summaries, f"{output_path}/activity_summaries.parquet"),
        lambda: save(parsed.details, f"{output_path}/activity_details.parquet"),
        lambda: save(parsed.efforts, f"{output_path}/effort_details.parquet"),
        lambda: save(parsed.segments, f"{output_path}/road_segments.parquet"),
        lambda: quarantine(responses, "response_id", f"{output_path}/quarantine"),
    )
    tables = RideTables(*typed_tables)
    rides = filter_road_rides(tables.summaries)
    return _save_efforts(rides, get_ride_efforts(rides, tables), output_path)


def _save_rides(rides: DataFrame, efforts: DataFrame, output_path: str) -> DataFrame:
    summary_store = open_summary_store(rides.sparkSession, f"{output_path}/summaries")
    saved_efforts, _ = run_concurrently(
        rides.sparkSession,
        lambda: _save_efforts(rides, efforts, output_path),
        lambda: summary_store.upsert(format_summaries(rides)),
    )
    return saved_efforts


def _save_efforts(rides: DataFrame, efforts: DataFrame, output_path: str) -> DataFrame:
    store = open_effort_store(rides.sparkSession, f"{output_path}/efforts")
    stale_efforts = store.read().join(rides, "activity_id", "left_semi")
    commit = store.replace(stale_efforts, efforts)
    log.info("Saved the efforts as version %d of %s", commit.version, store.path)
    return store.written_by(commit)
