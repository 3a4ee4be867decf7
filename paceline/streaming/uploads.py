"""Incrementally maintain the interval report as GPX files are uploaded and replaced."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, octet_length
from pyspark.sql.streaming import StreamingQuery

from paceline.scratch import materialize
from paceline.sources.gpx import get_latest_uploads, parse_indexed_points
from paceline.sources.keyed_table import KeyedTable
from paceline.streaming.base import StreamingJob
from paceline.tracks.intervals import (
    DEFAULT_SETTINGS,
    REPORT_SCHEMA,
    IntervalSettings,
    interval_report,
)


class UploadReport(StreamingJob):
    """Streaming job that updates the interval report from ``gpx_files``.

    A file that produces no report rows is stored as a tombstone row with a null ``cat2``. The
    tombstone records the upload time, so a late-arriving older upload cannot restore stale rows.
    """

    def start(
        self, uploads: DataFrame, settings: IntervalSettings = DEFAULT_SETTINGS
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return self._for_each_batch(uploads, partial(self._apply, settings=settings))

    def read(self) -> DataFrame:
        """Return the report, including the ``uploaded_at`` of each row's source upload."""
        return self._report.read().where(isnotnull("cat2"))

    @property
    def _report(self) -> KeyedTable:
        return self._table(
            "report", f"{REPORT_SCHEMA}, uploaded_at timestamp_ltz", ["activity"]
        )

    def _apply(
        self, batch: DataFrame, batch_label: str, settings: IntervalSettings
    ) -> None:
        activity = col("file_name").alias("activity")
        existing = self._report.lookup(batch.select(activity)).select(
            "activity", "uploaded_at"
        )
        uploads = get_latest_uploads(batch).withColumn(
            "file_bytes", octet_length("file_text")
        )
        is_stale = [
            uploads.file_name == existing.activity,
            uploads.uploaded_at <= existing.uploaded_at,
        ]
        new_uploads = materialize(uploads.join(existing, is_stale, "left_anti"))
        updated_activities = new_uploads.select(activity, "uploaded_at")
        report = interval_report(
            materialize(parse_indexed_points(new_uploads)), settings
        )
        self._report.replace(
            updated_activities,
            updated_activities.join(report, "activity", "left"),
            batch_label,
        )
