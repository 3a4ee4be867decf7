"""Detect overlapping efforts within a ride, which double-count parts of the track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, when

from paceline.operators.groups import count_of, order_groups, sum_of


def merge_overlapping_efforts(efforts: DataFrame) -> DataFrame:
    """Merge a ride's distinct efforts that share track points into numbered blocks.

    A sweep line keeps a running count of open efforts, avoiding pairwise comparisons. Start events
    sort before end events at the same index because both endpoints are inclusive.
    """
    events = efforts.where(col("start_index") <= col("end_index")).select(
        "activity_id",
        "effort_id",
        posexplode(array("start_index", "end_index")).alias("closes", "at"),
    )
    is_start = col("closes") == 0
    order_by = ["at", "closes", "effort_id"]
    return (
        order_groups(events, ["activity_id"], order_by, distinct_on=order_by)
        .with_running(open=sum_of(when(is_start, 1).otherwise(-1)))
        .with_running(block=count_of(is_start & (col("open") == 1)))
        .to_frame()
        .groupBy("activity_id", col("block").cast("int").alias("block"))
        .agg(
            F.min("at").alias("start_index"),
            F.max("at").alias("end_index"),
            count_if(is_start).alias("efforts"),
            F.max("open").alias("max_overlap"),
        )
    )
