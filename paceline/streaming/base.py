"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paceline.sources.keyed_table import DEFAULT_BUCKETS, Commit, KeyedTable

# State is unbounded without watermarks, so it must be kept on disk rather than the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """A streaming job that stores its tables and checkpoint under ``output_path``.

    With a trigger ``interval``, such as ``"1 minute"``, it runs until stopped. Otherwise it
    processes the available data and exits. Restarting with the same output path resumes from the
    checkpoint. Tables used for per-batch lookups are hashed into ``buckets`` buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        interval: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.output = output_path
        self.interval = interval
        self.buckets = buckets

    def _table(
        self, name: str, schema: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        path = f"{self.output}/{name}"
        return KeyedTable(
            self.spark, path, schema, keys, bucket_by=bucket_by, buckets=self.buckets
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A query copies the session config on start. Existing session settings take precedence.
        unset_keys = [
            key for key in _STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, _STATE_SETTINGS[key])
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/checkpoint"
            )
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def _for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Call ``process_batch(batch_df, label)``. Labelled commits make replays idempotent."""
        writer = stream_df.writeStream.outputMode("update")
        return self._start(
            writer.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
            )
        )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task for its key. Deduplicating
    each Arrow batch first keeps a heavily duplicated key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def store_updates(table: KeyedTable, updates: DataFrame, label: str) -> Commit:
    """Upsert the rows that a stateful query updated in one micro-batch."""
    if existing_commit := table.find(label):
        # Spark only advances its state if the batch is consumed, even when already committed.
        updates.write.format("noop").mode("append").save()
        return existing_commit
    return table.upsert(updates, label)
