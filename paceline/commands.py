"""Subcommands of ``python -m paceline``.

Parameters after ``spark`` become positional CLI arguments, or options if they have a default.
``tables`` is always a directory of input tables, each named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.geo import DistanceModel
from paceline.jobs import (
    blogs,
    gpx_intervals,
    power_study,
    ride_backfill,
    ride_charts,
    ride_extracts,
    ride_merges,
    training,
)
from paceline.jobs.term_counts import TermCounts
from paceline.jobs.track_zones import TrackZones
from paceline.plans.catalog import get_named_queries
from paceline.rides.extract import RideTables
from paceline.sources import ride_store
from paceline.sources.keyed_table import DEFAULT_BUCKETS
from paceline.sources.stopwords import read_stopwords
from paceline.sources.tables import read_table_stream, read_table, table_path
from paceline.streaming.efforts import (
    BestPowerTracker,
    EffortMatcher,
    PowerTrendTracker,
)
from paceline.streaming.feed import LiveDistance, RecordingSessions
from paceline.streaming.listings import WeeklyPostCounter
from paceline.streaming.uploads import UploadReport
from paceline.tracks.intervals import DEFAULT_SETTINGS, IntervalSettings
from paceline.tracks.points import parse_feed_points

# Stream name -> (job class, streaming source tables, static tables).
STREAMS = {
    "gpx-uploads": (UploadReport, ["gpx_files"], []),
    "live-distance": (LiveDistance, ["trackpoints"], []),
    "recording-sessions": (RecordingSessions, ["trackpoints"], []),
    "effort-matches": (
        EffortMatcher,
        ["activity_details", "effort_details"],
        ["road_segments"],
    ),
    "best-power": (BestPowerTracker, ["effort_details"], ["road_segments"]),
    "power-trend": (PowerTrendTracker, ["saved_efforts"], []),
    "weekly-posts": (WeeklyPostCounter, ["post_listings"], []),
}


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run one of the named queries."""
    return _get_option(get_named_queries(), name)(spark, tables)


def report_intervals(
    spark: SparkSession,
    gpx_folder: str,
    output: str,
    model: DistanceModel = DEFAULT_SETTINGS.model,
    window_steps: int = DEFAULT_SETTINGS.window_steps,
    margin_m_s: float = DEFAULT_SETTINGS.margin_m_s,
    vote_span: int = DEFAULT_SETTINGS.vote_span,
) -> DataFrame:
    """Build the raw, trusted and refined zones from a directory of GPX files."""
    settings = IntervalSettings(model, window_steps, margin_m_s, vote_span)
    return gpx_intervals.run(spark, gpx_folder, output, settings)


def refresh_zones(
    spark: SparkSession,
    tables: str,
    output: str,
    delivery: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update the zones with a named batch of track points."""
    return TrackZones(spark, output, buckets=buckets).apply(
        _points(spark, tables), delivery
    )


def extract_latest(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Save each athlete's latest activity."""
    return ride_extracts.extract_latest(RideTables.from_folder(spark, tables), output)


def extract_road_rides(
    spark: SparkSession,
    tables: str,
    output: str,
    after: str | None = None,
    before: str | None = None,
    batch_size: int = 10,
) -> DataFrame:
    """Save the road rides among each athlete's latest activities between two YYYY-MM-DD dates."""
    ride_tables = RideTables.from_folder(spark, tables)
    return ride_extracts.extract_road_rides(
        ride_tables, output, after, before, batch_size
    )


def catch_up(
    spark: SparkSession,
    tables: str,
    output: str,
    after: str,
    batch_size: int = 10,
    batches: int | None = None,
) -> DataFrame:
    """Backfill road rides after a YYYY-MM-DD date, oldest activity first."""
    ride_tables = RideTables.from_folder(spark, tables)
    return ride_extracts.backfill_road_rides(
        ride_tables, output, after, batch_size, batches
    )


def extract_responses(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Extract and save road rides from the raw API response log."""
    return ride_extracts.extract_responses(
        read_table(spark, tables, "ride_responses"), output
    )


def backfill_efforts(
    spark: SparkSession,
    tables: str,
    store: str,
    name: str = "history",
    batches: int = 16,
    stop_after: int | None = None,
) -> DataFrame:
    """Run or resume a backfill of all road ride efforts into an effort store."""
    ride_tables = RideTables.from_folder(spark, tables)
    return ride_backfill.backfill(ride_tables, store, name, batches, stop_after)


def merge_activities(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Merge the summaries in the response log into the stored activities."""
    responses, existing = _read_tables(
        spark, tables, "ride_responses", "activity_summaries"
    )
    return ride_merges.merge_activities(store, responses, existing)


def merge_segments(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Merge the segments in the response log into the stored segments."""
    responses, existing = _read_tables(spark, tables, "ride_responses", "road_segments")
    return ride_merges.merge_segments(store, responses, existing)


def merge_efforts(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """Merge all road ride efforts into an effort store initialized from the archive."""
    archive = read_table(spark, tables, "saved_efforts")
    return ride_merges.merge_efforts(
        store, RideTables.from_folder(spark, tables), archive
    )


def export_sidecars(spark: SparkSession, summaries: str, folder: str) -> DataFrame:
    """Export each summary in a summary store as a sidecar file."""
    summary_texts = ride_store.open_summary_store(spark, summaries).read()
    ride_store.export_sidecars(summary_texts, folder)
    return summary_texts


def chart_power(spark: SparkSession, efforts: str) -> DataFrame:
    """Return one chart bar per effort from a comma-separated list of saved effort tables."""
    return ride_charts.build_bar_chart(spark, efforts)


def compare_rides(spark: SparkSession, efforts: str, summaries: str) -> DataFrame:
    """Return one dated trend line per ride from a comma-separated list of saved effort tables."""
    return ride_charts.build_comparison_chart(spark, efforts, summaries)


def chart_trends(
    spark: SparkSession, efforts: str, summaries: str, output: str
) -> DataFrame:
    """Write each ride's data points and its dated trend line with a confidence band."""
    return ride_charts.write_trend_chart(spark, efforts, summaries, output)


def study_power(spark: SparkSession, efforts: str, output: str) -> DataFrame:
    """Run the full power-versus-grade study on a directory of saved effort tables."""
    return power_study.run(spark, efforts, output)


def extract_blogs(
    spark: SparkSession,
    tables: str,
    output: str,
    whole_platform: bool = False,
    treebank: bool = False,
) -> DataFrame:
    """Overwrite the corpus and post statistics for the blogs in the input."""
    listings, bodies = _read_tables(spark, tables, "post_listings", "post_bodies")
    return blogs.extract(
        listings, bodies, output, whole_platform=whole_platform, treebank=treebank
    )


def report_blogs(
    spark: SparkSession,
    stats: str,
    corpus: str,
    output: str,
    stopwords: str | None = None,
) -> DataFrame:
    """Report post lengths, weekly post counts and the top terms for the word cloud."""
    return blogs.report(spark, stats, corpus, stopwords, output)


def refresh_terms(
    spark: SparkSession,
    tables: str,
    store: str,
    stopwords: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update the stored term counts from fetched posts."""
    term_counts = TermCounts(spark, store, read_stopwords(spark, stopwords), buckets)
    return term_counts.refresh(read_table(spark, tables, "post_bodies"))


def train_intervals(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Train and save the work/rest interval classifier."""
    return training.train_interval_classifier(_points(spark, tables), output)


def label_intervals(spark: SparkSession, tables: str, model: str) -> DataFrame:
    """Label recordings with a saved classifier."""
    return training.label_recordings(_points(spark, tables), model)


def train_power(spark: SparkSession, efforts: str, output: str) -> DataFrame:
    """Train and save the model that imputes missing power."""
    return training.train_missing_power_model(
        ride_store.read_saved_efforts(spark, efforts), output
    )


def estimate_power(spark: SparkSession, efforts: str, model: str) -> DataFrame:
    """Estimate the power of saved efforts with a saved model."""
    return training.estimate_power(ride_store.read_saved_efforts(spark, efforts), model)


def follow(
    spark: SparkSession,
    stream: str,
    tables: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Run a streaming job on new files in table directories, indefinitely if an interval is set."""
    job_cls, source_tables, static_tables = _get_option(STREAMS, stream)
    sources = [
        read_table_stream(spark, table_path(tables, name), name, files_per_batch)
        for name in source_tables
    ]
    job = job_cls(spark, output, interval, buckets)
    job.start(*sources, *_read_tables(spark, tables, *static_tables)).awaitTermination()
    return job.read()


def _get_option[T](options: dict[str, T], name: str) -> T:
    if name not in options:
        raise ValueError(f"{name!r} is not one of: {', '.join(sorted(options))}")
    return options[name]


def _read_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables, name) for name in names]


def _points(spark: SparkSession, tables: str) -> DataFrame:
    return parse_feed_points(read_table(spark, tables, "trackpoints"))
