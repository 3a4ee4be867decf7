"""Helpers for writing job outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from paceline.sources.responses import filter_rejected_responses

log = logging.getLogger(__name__)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def quarantine(responses: DataFrame, key_col: str, path: str) -> DataFrame:
    """Write failed or malformed responses with their rejection reason, deduplicated by key.

    Logs the count for each reason.
    """
    rejected = save(
        filter_rejected_responses(responses).dropDuplicates([key_col]), path
    )
    for reason, count in sorted(rejected.groupBy("reason").count().collect()):
        log.warning("Set aside %d responses (%s) in %s", count, reason, path)
    return rejected


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
