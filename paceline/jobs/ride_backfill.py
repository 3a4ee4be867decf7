"""Resumable, batched backfill of all road ride efforts into the effort store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from paceline.jobs.outputs import run_concurrently
from paceline.rides.activities import filter_road_rides
from paceline.rides.extract import RideTables, join_efforts, explode_effort_lists
from paceline.sources import folders
from paceline.sources.ride_store import open_effort_store

log = logging.getLogger(__name__)


def backfill(
    tables: RideTables,
    store_path: str,
    name: str = "history",
    batches: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Run or resume the backfill identified by ``name``, and return the store's contents.

    The first run stages both sides of the effort join, hash-partitioned into batches by effort id.
    This avoids skew across athletes, lets each batch read only its own partition, and gives a
    resumed backfill the same input snapshot as the first run.

    Each batch is a single commit to the store, which also serves as the checkpoint. ``stop_after``
    limits the number of batches in this run, so that it can fit within a maintenance window.
    """
    spark = tables.summaries.sparkSession
    store = open_effort_store(spark, store_path)
    labels = [f"backfill-{name}-{batch + 1}-of-{batches}" for batch in range(batches)]
    committed_labels = store.labels()
    pending_batches = [
        batch for batch, label in enumerate(labels) if label not in committed_labels
    ]
    if pending_batches:
        # Spark readers ignore directories whose names start with an underscore.
        staging_dir = f"{store_path}/_staging/{name}-{batches}"
        effort_refs = explode_effort_lists(
            filter_road_rides(tables.summaries), tables.details
        )
        staged_refs, staged_details = run_concurrently(
            spark,
            lambda: _stage_batches(effort_refs, f"{staging_dir}/listed", batches),
            lambda: _stage_batches(tables.efforts, f"{staging_dir}/details", batches),
        )
        for batch in pending_batches[:stop_after]:
            in_batch = col("batch") == batch
            batch_inputs = (
                df.where(in_batch).drop("batch") for df in (staged_refs, staged_details)
            )
            store.upsert(join_efforts(*batch_inputs, tables.segments), labels[batch])
            log.info("Stored batch %d of %d in %s", batch + 1, batches, store_path)
    return store.read()


def _stage_batches(df: DataFrame, path: str, batches: int) -> DataFrame:
    spark = df.sparkSession
    batched_df = df.withColumn("batch", pmod(xxhash64("effort_id"), lit(batches)))
    if not folders.exists(spark, f"{path}.complete"):
        batched_df.write.mode("overwrite").partitionBy("batch").parquet(path)
        folders.create_marker(spark, f"{path}.complete")
    return spark.read.schema(batched_df.schema).parquet(path)
