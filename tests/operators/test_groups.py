import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from paceline.operators import groups
from paceline.operators.groups import count_of, max_of, min_of, sum_of
from paceline.operators.ranking import top_per_group
from paceline.operators.skew import (
    MAX_GROUP_ROWS_KEY,
    KeySet,
    find_hot_keys,
    lookup_join,
    range_partition_hot_rows,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    """Return groups of 1 to 60 rows, including a null key, null times and long runs of null values."""
    rng = random.Random(1)
    records = [
        (
            key,
            time or None,
            None if time < 16 or rng.random() < 0.3 else rng.randint(-9, 9),
        )
        for key, size in (
            ("hot", 60),
            (None, 29),
            ("edge", 14),
            ("small", 5),
            ("single", 1),
        )
        for time in range(size)
    ]
    rng.shuffle(records)
    return make_df(spark, "key string, time int, value int", records)


def make_reference_window():
    return Window.partitionBy("key").orderBy("time")


def build_window_columns(window):
    return {
        "before": lag("value", 9).over(window),
        "after": lead("value", 2).over(window),
        "around": F.sum("value").over(window.rowsBetween(-3, 1)),
    }


@pytest.mark.usefixtures("either_plan")
def test_ordered_groups_match_native_window_functions(rows):
    ordered_groups = groups.order_groups(
        rows, ["key"], ["time"], lookback=9, lookahead=2
    )
    actual = (
        ordered_groups.with_columns(**build_window_columns(ordered_groups.window()))
        .with_running(so_far=sum_of("value"), peak=max_of("before"))
        .with_totals(n=count_of(), least=min_of("around"))
        .to_frame()
    )
    window = make_reference_window()
    group_window = Window.partitionBy("key")
    expected = (
        rows.withColumn("position", row_number().over(window).cast("long") - 1)
        .withColumns(build_window_columns(window))
        .withColumns(
            {
                "so_far": F.sum("value").over(window),
                "peak": F.max("before").over(window),
            }
        )
        .withColumns(
            {
                "n": count("*").over(group_window),
                "least": F.min("around").over(group_window),
            }
        )
    )
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("either_plan")
def test_row_numbers_can_be_reused_for_window_ordering(rows):
    indexed = groups.add_row_number(rows, ["key"], ["time"], "i")
    assert all(
        i == (time or 0) for i, time in collect_sorted_tuples(indexed, "i", "time")
    )
    ordered_groups = groups.order_groups_by_index(
        indexed, ["key"], "i", lookback=9, lookahead=2
    )
    actual = (
        ordered_groups.with_columns(**build_window_columns(ordered_groups.window()))
        .drop("i")
        .to_frame()
    )
    assert_same_rows(
        actual, rows.withColumns(build_window_columns(make_reference_window()))
    )


@pytest.mark.usefixtures("either_plan")
def test_distinct_on_keeps_first_duplicate(rows):
    duplicated_df = rows.union(rows).union(rows.withColumn("value", lit(99)))
    ordered_groups = groups.order_groups(
        duplicated_df, ["key"], ["time", "value"], distinct_on=["time"]
    )
    expected = rows.withColumn("position", zeroifnull("time").cast("long"))
    assert_same_rows(ordered_groups.to_frame(), expected)


@pytest.mark.usefixtures("either_plan")
def test_unordered_group_totals_match_window_aggregate(rows):
    actual = (
        groups.group_rows(rows, ["key"]).with_totals(total=sum_of("value")).to_frame()
    )
    total = F.sum("value").over(Window.partitionBy("key"))
    assert_same_rows(actual, rows.withColumn("total", total))


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join(spark, rows, how):
    lookup = make_df(
        spark, "key string, label int", [("hot", 1), ("small", 2), ("unused", 3)]
    )
    assert_same_rows(
        lookup_join(rows, lookup, ["key"], how), rows.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("max_bytes", [10, 1000])
def test_key_set_is_broadcast_only_within_size_limit(rows, max_bytes):
    expected = rows.where("key IN ('hot', 'small')")
    key_set = KeySet.of(expected.select("key"), max_bytes)
    assert key_set.fits_broadcast == (max_bytes == 1000)
    assert_same_rows(key_set.pick(rows), expected)


def test_default_hot_key_threshold_flags_only_skewed_keys(spark):
    skewed_df = spark.range(600_000).select(
        when(col("id") < 200_000, -1).otherwise(col("id") % 500).alias("key")
    )
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert collect_sorted_tuples(skewed_df.where(hot_keys.matches).distinct()) == [
        (-1,)
    ]
    assert not find_hot_keys(skewed_df.where("key >= 0"), ["key"])


def test_identical_hot_key_rows_are_spread_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=1).select(
        lit("hot").alias("key"), lit(0).alias("time")
    )
    with settings(spark, {MAX_GROUP_ROWS_KEY: 1000}):
        partitioned = range_partition_hot_rows(
            duplicates_df, find_hot_keys(duplicates_df, ["key"]), ["time"]
        )
        indexed = groups.add_row_number(duplicates_df, ["key"], ["time"], "i")
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                partitioned.groupBy(spark_partition_id()).count()
            )
        )
        <= 2000
    )
    assert collect_sorted_tuples(indexed, "i") == [(i,) for i in range(8000)]


def test_top_per_group_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(top_per_group(rows, ["key"], [desc("time")], 3))
    assert plan.index("Exchange") < plan.index("Partial")


def test_top_per_group_returns_same_rows_above_window_group_limit_threshold(
    spark, rows
):
    expected = top_per_group(rows, ["key"], [desc("time")], 20)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        assert_same_rows(top_per_group(rows, ["key"], [desc("time")], 20), expected)
