"""Power leaderboards and distinct rider counts per road segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    substring,
)

from paceline.operators.ranking import top_per_group


def leaderboard(
    effort_details: DataFrame, segments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each segment's top athletes by their best power, breaking ties by earliest effort."""
    sort_key = struct(
        (-col("average_watts")).alias("deficit"), "start_date_local", "effort_id"
    )
    best_efforts = (
        effort_details.dropna(subset=["segment_id", "average_watts"])
        .groupBy("segment_id", "athlete_id")
        .agg(
            F.min(sort_key).alias("best"),
            F.max("average_watts").alias("average_watts"),
            count_distinct("effort_id").alias("attempts"),
        )
    )
    leaders = top_per_group(best_efforts, ["segment_id"], ["best"], top_n).select(
        "segment_id",
        "rank",
        "athlete_id",
        "best.effort_id",
        "average_watts",
        "attempts",
    )
    return leaders.join(segments, "segment_id")


def estimate_distinct_riders(
    effort_details: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate each segment's distinct athletes per month (``YYYY-MM``) and overall (``all``).

    Uses HyperLogLog sketches with ``2 ** precision`` registers (about 1% error at the default).
    Monthly sketches are merged for the overall count, so efforts are read and hashed only once.
    """
    month = substring(col("start_date_local").cast("date").cast("string"), 1, 7)
    return (
        effort_details.where(isnotnull("segment_id"))
        .groupBy("segment_id", month.alias("month"))
        .agg(
            hll_sketch_agg("athlete_id", precision).alias("sketch"),
            F.max("average_watts").alias("best_watts"),
        )
        .withColumn("period", explode(array("month", lit("all"))))
        .groupBy("segment_id", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("riders"),
            F.max("best_watts").alias("best_watts"),
        )
    )
