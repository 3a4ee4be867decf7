"""Publishing volume and frequency metrics per blog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_sub,
    isnotnull,
    lag,
    row_number,
    unix_micros,
    when,
)

from paceline.functions.times import (
    MICROS_PER_SECOND,
    parse_rfc3339,
    utc_date,
    week_end,
)
from paceline.operators.groups import add_row_number, order_groups
from paceline.operators.quantiles import quantiles_from_counts
from paceline.operators.weeks import fill_empty_weeks
from paceline.scratch import materialize

_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def length_series(stats: DataFrame) -> DataFrame:
    """Assign each blog's posts a 1-based ``position``, ordered lexicographically by post number.

    ``stats`` is read twice, so it should be saved or materialized.
    """
    order_by = [asc_nulls_last("num"), "post_id"]
    posts = add_row_number(
        stats.select("blog_id", "post_id", "num", "wc"), ["blog_id"], order_by, "i"
    )
    return posts.select(
        "blog_id", (col("i") + 1).alias("position"), "post_id", "num", "wc"
    )


def weekly_counts(stats: DataFrame) -> DataFrame:
    """Count each blog's titled posts per UTC week, zero-filling from its first week to its last."""
    weekly = (
        _filter_dated_posts(stats)
        .groupBy("blog_id", "week_end")
        .agg(count("num").alias("posts"))
    )
    return fill_empty_weeks(weekly, ["blog_id"], zero=["posts"])


def summarize_writing_habits(stats: DataFrame) -> DataFrame:
    """Summarise each blog's totals, median length, gaps between posts and longest weekly streak."""
    posts = materialize(
        _filter_dated_posts(stats).select("blog_id", "instant", "week_end", "wc")
    )
    ordered_posts = order_groups(posts, ["blog_id"], ["instant"], lookback=1)
    published_micros = unix_micros("instant")
    gap_days = (
        published_micros - lag(published_micros).over(ordered_posts.window())
    ) / _MICROS_PER_DAY
    value_counts = materialize(
        ordered_posts.with_columns(gap_days=gap_days)
        .to_frame()
        .unpivot("blog_id", ["wc", "gap_days"], "measure", "value")
        .groupBy("blog_id", "measure", "value")
        .count()
    )
    quantile_levels = {"median": 0.5, "highest": 1.0}
    is_gap = col("measure") == "gap_days"
    quantiles = (
        quantiles_from_counts(
            value_counts, ["blog_id", "measure"], "value", quantile_levels
        )
        .groupBy("blog_id")
        .agg(
            F.max(when(~is_gap, col("median"))).alias("median_wc"),
            F.max(when(is_gap, col("median"))).alias("median_gap_days"),
            F.max(when(is_gap, col("highest"))).alias("max_gap_days"),
        )
    )
    totals = posts.groupBy("blog_id").agg(
        count("*").alias("posts"), F.sum("wc").alias("words")
    )
    return totals.join(quantiles, "blog_id").join(_longest_streaks(posts), "blog_id")


def _filter_dated_posts(stats: DataFrame) -> DataFrame:
    """Parse ``published`` into ``instant``, drop invalid timestamps and add ``week_end``."""
    dated_posts = stats.withColumn("instant", parse_rfc3339("published")).where(
        isnotnull("instant")
    )
    return dated_posts.withColumn("week_end", week_end(utc_date("instant")))


def _longest_streaks(posts: DataFrame) -> DataFrame:
    """Return each blog's longest run of consecutive active weeks.

    Uses gaps and islands: ``week_end`` minus its row number in weeks is constant within a streak.
    """
    week_rank = row_number().over(Window.partitionBy("blog_id").orderBy("week_end"))
    return (
        posts.select("blog_id", "week_end")
        .distinct()
        .withColumn("streak", date_sub("week_end", 7 * week_rank))
        .groupBy("blog_id", "streak")
        .count()
        .groupBy("blog_id")
        .agg(F.max("count").cast("int").alias("longest_streak"))
    )
