"""Skew-tolerant window calculations over groups of any size.

``Window.partitionBy(key)`` sends an entire group to one task. That is the fastest plan for regular
groups, but does not scale to a hot key holding a third of the table. :class:`GroupedRows` and
:class:`OrderedGroups` use a plain window for regular groups and split hot groups into slices:

* Rows of hot groups are range-partitioned, sorted and numbered using the partition sizes.
* A slice is a run of consecutive rows plus a few overlap rows copied from adjacent slices, so that
  ``lag``, ``lead`` and short frames work across slice boundaries.
* Totals and running aggregates are carried between slices by broadcasting one row per slice.

Without hot groups the plan is one shuffle and one sort, however many calculations are chained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from paceline.functions.numbers import as_column, int_div
from paceline.operators.ranking import Order, first_per_group
from paceline.operators.skew import HotKeys, find_hot_keys, range_partition_hot_rows
from paceline.scratch import materialize

# Internal columns, all null for rows of non-hot groups.
_SLICE = "_slice"
_RANK = "_rank"
_IS_OVERLAP = "_borrowed"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged into the result for the whole group."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the sum of the non-null values, or null if there are none."""
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def min_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the minimum non-null value."""
    return MergeableAggregate(as_column(value), F.min, least)


def max_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the maximum non-null value."""
    return MergeableAggregate(as_column(value), F.max, greatest)


def count_of(condition: Column | None = None) -> MergeableAggregate:
    """Build an aggregate that counts all rows, or only those matching ``condition``."""
    return sum_of(lit(1) if condition is None else when(condition, 1).otherwise(0))


@dataclass(frozen=True)
class GroupedRows:
    """A DataFrame grouped by key, with support for adding group-level aggregates to each row."""

    rows: DataFrame
    hot: HotKeys

    @property
    def keys(self) -> tuple[str, ...]:
        """The grouping columns."""
        return self.hot.keys

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *names: str) -> Self:
        """Drop columns."""
        return replace(self, rows=self.rows.drop(*names))

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; subsequent calculations see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def with_totals(self, **aggs: MergeableAggregate) -> Self:
        """Add columns with aggregates computed over each row's entire group."""
        window = Window.partitionBy(*self._partition)
        local_totals = {
            name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()
        }
        if not self.hot:
            return self.with_columns(**local_totals)
        totals = {
            name: when(isnull(_SLICE), local_totals[name]).otherwise(
                col(_carry_column_name(name))
            )
            for name in aggs
        }
        return self._with_carry(self._fold_hot_rows(self.keys, aggs), self.keys, totals)

    def to_frame(self) -> DataFrame:
        """Return the result as a DataFrame, without overlap rows or internal columns."""
        if not self.hot:
            return self.rows
        return self.rows.where(isnull(_IS_OVERLAP)).drop(_SLICE, _RANK, _IS_OVERLAP)

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE) if self.hot else self.keys

    def _fold_hot_rows(
        self, group_cols: Sequence[str], aggs: dict[str, MergeableAggregate]
    ) -> DataFrame:
        non_overlap_df = self.rows.where(isnotnull(_SLICE) & isnull(_IS_OVERLAP))
        return non_overlap_df.groupBy(*group_cols).agg(
            *(
                agg.aggregate(agg.value).alias(_carry_column_name(name))
                for name, agg in aggs.items()
            )
        )

    def _with_carry(
        self, carry_df: DataFrame, on: Sequence[str], columns: dict[str, Column]
    ) -> Self:
        joined_df = _broadcast_left_join(
            self.rows, materialize(carry_df), on
        ).withColumns(columns)
        return replace(self, rows=joined_df.drop(*map(_carry_column_name, columns)))


@dataclass(frozen=True)
class OrderedGroups(GroupedRows):
    """Grouped rows with a sort order within each group."""

    order: Order

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return the window for ``lag``, ``lead`` and frames within the declared overlap.

        Offsets and frames must not exceed ``lookback`` and ``lookahead``. ``extra_keys`` names
        additional partition columns that split a group into independent series.
        """
        return Window.partitionBy(*self._partition, *extra_keys).orderBy(*self.order)

    def with_running(self, **aggs: MergeableAggregate) -> Self:
        """Add running aggregates over each group, up to and including the current row."""
        running_window = self.window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        if not self.hot:
            return self.with_columns(
                **{
                    name: agg.aggregate(agg.value).over(running_window)
                    for name, agg in aggs.items()
                }
            )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols, running_cols = {}, {}
        for name, agg in aggs.items():
            carry = col(_carry_column_name(name))
            slice_running = agg.aggregate(when(isnull(_IS_OVERLAP), agg.value)).over(
                running_window
            )
            carry_cols[_carry_column_name(name)] = agg.aggregate(carry).over(
                preceding_slices
            )
            running_cols[name] = agg.combine(carry, slice_running)
        slice_totals_df = self._fold_hot_rows(self._partition, aggs)
        return self._with_carry(
            slice_totals_df.withColumns(carry_cols), self._partition, running_cols
        )


def group_rows(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> GroupedRows:
    """Group ``rows`` by ``keys``, salting hot keys. Pass ``hot`` if they are already known."""
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if hot:
        salt = pmod(xxhash64(*rows.columns, spark_partition_id()), lit(hot.tasks))
        rows = rows.withColumns(
            {_SLICE: when(hot.matches, salt), _IS_OVERLAP: lit(None)}
        )
    return GroupedRows(rows, hot)


def order_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    *,
    index: str = "position",
    lookback: int = 0,
    lookahead: int = 0,
    distinct_on: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> OrderedGroups:
    """Sort each group by ``order`` and add a zero-based row number in the column ``index``.

    ``lookback`` and ``lookahead`` declare how many preceding and following rows can affect a row
    through :meth:`OrderedGroups.window`, summed over chained calculations. ``distinct_on`` names
    leading columns of ``order`` to deduplicate on, keeping the first row of each duplicate set.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if hot:
        hot_df = rows.where(hot.matches)
        if distinct_on:
            hot_df = first_per_group(hot_df, [*keys, *distinct_on], order)
        sliced_df = _assign_slices(
            _rank_hot_rows(hot_df, hot, order), hot, lookback, lookahead
        )
        rows = rows.where(~hot.matches).unionByName(sliced_df, allowMissingColumns=True)
        order = [*order, _RANK]
    groups = OrderedGroups(rows, hot, order)
    if distinct_on:
        dedup_key = struct(*distinct_on)
        groups = groups.with_columns(
            _repeat=lag(dedup_key).over(groups.window()) == dedup_key
        )
        groups = groups.where(~col("_repeat").eqNullSafe(True)).drop("_repeat")
    row_index = row_number().over(groups.window()).cast("long") - 1
    return groups.with_columns(
        **{index: coalesce(_RANK, row_index) if hot else row_index}
    )


def order_groups_by_index(
    rows: DataFrame,
    keys: Sequence[str],
    index: str,
    *,
    lookback: int = 0,
    lookahead: int = 0,
) -> OrderedGroups:
    """Like :func:`order_groups`, for groups that already have a gapless, zero-based ``index``."""
    hot = find_hot_keys(rows, keys)
    if hot:
        rank = when(hot.matches, col(index))
        rows = _assign_slices(rows.withColumn(_RANK, rank), hot, lookback, lookahead)
    return OrderedGroups(rows, hot, [index])


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, index: str
) -> DataFrame:
    """Add a zero-based row number within each group, sorted by ``order``."""
    hot = find_hot_keys(rows, keys)
    row_index = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long") - 1
    )
    regular_df = rows.where(~hot.matches).withColumn(index, row_index)
    if not hot:
        return regular_df
    hot_df = _rank_hot_rows(rows.where(hot.matches), hot, order)
    return regular_df.unionByName(hot_df.withColumn(index, col(_RANK)).drop(_RANK))


def _rank_hot_rows(rows: DataFrame, hot: HotKeys, order: Order) -> DataFrame:
    """Number the rows of hot groups using a range-partitioned sort.

    The sort reads its input twice, so the hot rows are materialized first. The sorted rows are also
    materialized, so that the partition sizes match the rows they are applied to even if an executor
    is lost in between.
    """
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = materialize(
        range_partition_hot_rows(materialize(rows), hot, order).withColumns(id_cols)
    )
    running_window = Window.partitionBy(*hot.keys).orderBy("_range")
    offset = F.sum("size").over(running_window) - col("size") - col("first_row")
    offsets_df = (
        sorted_df.groupBy(*hot.keys, "_range")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(*hot.keys, "_range", offset.alias("_shift"))
    )
    joined_df = _broadcast_left_join(sorted_df, offsets_df, [*hot.keys, "_range"])
    return joined_df.select(*rows.columns, (col("_row") + col("_shift")).alias(_RANK))


def _assign_slices(
    rows: DataFrame, hot: HotKeys, lookback: int, lookahead: int
) -> DataFrame:
    """Assign ranked rows to slices, copying rows near a boundary into the adjacent slice."""
    slice_size = max(hot.slice_rows, lookback, lookahead)
    rank = col(_RANK)
    slice_ids = sequence(
        int_div(greatest(rank - lookahead, lit(0)), slice_size),
        int_div(rank + lookback, slice_size),
    )
    sliced_df = rows.withColumn(_SLICE, explode_outer(slice_ids))
    return sliced_df.withColumn(
        _IS_OVERLAP, when(col(_SLICE) != int_div(rank, slice_size), True)
    )


def _broadcast_left_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a table with one row per hot key or slice; ``MAX_SLICES`` bounds the broadcast."""
    join_key = struct(*on)
    keyed_df = lookup_df.withColumn("_on", join_key).drop(*on)
    return rows.join(broadcast(keyed_df), join_key == col("_on"), "left").drop("_on")


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
