"""Gap filling for weekly time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_empty_weeks(
    weekly_df: DataFrame, keys: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for every ``week_end`` missing between a group's first and last week.

    In the added rows, the ``zero`` columns are 0 and other measures are null. ``weekly_df`` has one
    row per group and week, so window size is bounded by the date range, not by the event count.
    """
    week_end = col("week_end")
    next_week_end = lead(week_end).over(Window.partitionBy(*keys).orderBy(week_end))
    days_to_next = coalesce(datediff(next_week_end, week_end), lit(7))
    exploded_df = weekly_df.withColumn("_span", days_to_next).withColumn(
        "_days", explode(sequence(lit(0), col("_span") - 7, lit(7)))
    )
    measures = [
        when(col("_days") == 0, col(name)).alias(name)
        for name in weekly_df.columns
        if name not in (*keys, "week_end")
    ]
    filled_df = exploded_df.select(
        *keys, date_add(week_end, "_days").alias("week_end"), *measures
    )
    return filled_df.fillna(0, list(zero))
