"""Hot key detection, and skew-aware partitioning and joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from paceline.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.paceline.maxGroupRows"
"""Session config for the row count above which a group is hot. The default scales with the table."""

# The default hot key threshold is a quarter of a shuffle partition, clamped to these bounds.
_GROUPS_PER_PARTITION = 4
_GROUP_ROW_BOUNDS = (50_000, 2_000_000)

# Slices are smaller than that threshold, so that hash partitioning distributes them evenly.
_SLICES_PER_GROUP = 8
_MIN_SLICE_ROWS = 10_000

_SAMPLED_ROWS_PER_GROUP = 100
_MAX_PUSHDOWN_VALUES = 100
_MAX_BROADCAST_BYTES = 32 * 2**20

MAX_SLICES = 100_000
"""Upper bound on the number of hot keys and slices per table, which also caps broadcast size."""


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table's oversized groups. Falsy if there are none.

    Groups are identified by a hash of their key. A collision only causes a non-hot group to be
    processed as hot, which gives the same result.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    slice_rows: int
    """The target number of rows per slice when splitting hot groups."""
    tasks: int
    """The number of tasks to distribute the hot rows across."""
    leading_values: tuple[str | int, ...] = ()
    """The hot values of the first key column, if they are all plain strings or integers."""

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Predicate matching hot rows. The filter on the first key can be pushed down to Parquet."""
        if not self:
            return lit(False)
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        hash_filter = expr(
            f"xxhash64({quoted_keys}) IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )
        if not self.leading_values:
            return hash_filter
        return col(f"`{self.keys[0]}`").isin(*self.leading_values) & hash_filter


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which groups are too large for one task by sampling the key columns in one pass.

    The estimate only affects partitioning, never results. ``df`` is evaluated here and again by
    the caller, so materialize it first if it is expensive to compute.
    """
    conf = df.sparkSession.conf
    configured_threshold = conf.get(MAX_GROUP_ROWS_KEY, None)
    min_threshold, max_threshold = (
        (int(configured_threshold), int(configured_threshold))
        if configured_threshold
        else _GROUP_ROW_BOUNDS
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / min_threshold)
    largest_groups_df = (
        df.sample(fraction, seed=0)
        .select(xxhash64(*keys).alias("key"), col(keys[0]).alias("leading"))
        .groupingSets([["key", "leading"], []], "key", "leading")
        .count()
        .where(col("count") > min_threshold * fraction)
        .orderBy(desc("count"))
        .limit(MAX_SLICES + 1)
    )
    group_counts = largest_groups_df.collect()
    estimated_sizes = {
        key_hash: round(count / fraction) for key_hash, _, count in group_counts
    }
    total_rows = estimated_sizes.pop(None, 0)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    target_group_rows = total_rows // (_GROUPS_PER_PARTITION * num_partitions)
    threshold = max(
        min_threshold, min(target_group_rows, max_threshold), total_rows // MAX_SLICES
    )
    hot_sizes = {
        key_hash: size for key_hash, size in estimated_sizes.items() if size > threshold
    }
    slice_rows = max(
        threshold // _SLICES_PER_GROUP,
        min(threshold, _MIN_SLICE_ROWS),
        total_rows // MAX_SLICES,
    )
    num_tasks = math.ceil(sum(hot_sizes.values()) / max(threshold, target_group_rows))
    leading_values = [
        value for key_hash, value, _ in group_counts if key_hash in hot_sizes
    ]
    can_push_down = len(leading_values) <= _MAX_PUSHDOWN_VALUES and all(
        type(v) in (str, int) for v in leading_values
    )
    pushdown_values = tuple(sorted(set(leading_values))) if can_push_down else ()
    return HotKeys(
        tuple(keys), tuple(sorted(hot_sizes)), slice_rows, num_tasks, pushdown_values
    )


def range_partition_hot_rows(
    df: DataFrame, hot: HotKeys, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort hot rows into ``hot.tasks`` partitions of roughly equal size.

    A row's position in its input partition is the last range key, which spreads large runs of
    duplicates over several ranges. Partitions are sorted first so that, unlike a random salt, the
    position is deterministic across task retries.
    """
    return (
        df.sortWithinPartitions(*order_by, *df.columns)
        .withColumn("_source", monotonically_increasing_id())
        .repartitionByRange(hot.tasks, *hot.keys, *order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*hot.keys, *order_by)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table, using a broadcast join for hot keys.

    ``lookup_df`` must have one row per key and the same key types as ``df``. Supports inner, left
    and semi joins.

    Adaptive query execution cannot split a skewed join whose other side is an aggregate on the
    join key. Here, rows with hot keys avoid the shuffle entirely: they are joined to a broadcast
    of only their lookup rows, of which there are at most ``MAX_SLICES``.
    """
    hot = find_hot_keys(df, join_keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(join_keys), how)
    non_hot_df = df.where(~hot.matches).join(lookup_df, list(join_keys), how)
    hot_df = df.where(hot.matches).join(
        broadcast(lookup_df.where(hot.matches)), list(join_keys), how
    )
    return non_hot_df.unionByName(hot_df)


@dataclass(frozen=True)
class KeySet:
    """The distinct keys affected by a change, used to filter large tables with a semi join."""

    keys: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, keys_df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES) -> KeySet:
        """Deduplicate and materialize ``keys_df``, and check if it is small enough to broadcast."""
        distinct_df = materialize(keys_df.distinct())
        size_bytes = F.sum(octet_length(to_json(struct(*keys_df.columns))))
        return cls(
            distinct_df, (distinct_df.agg(size_bytes).first()[0] or 0) <= max_bytes
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to these keys. Small key sets are broadcast to avoid shuffling ``df``."""
        if self.fits_broadcast:
            matched_df = df.join(broadcast(self.keys), self.keys.columns, "left_semi")
        else:
            matched_df = lookup_join(df, self.keys, self.keys.columns, "left_semi")
        return matched_df.select(df.columns)
