"""Bootstrap confidence bands around each group's least-squares line.

A linear fit needs only weighted sums of the points, so a resample can be represented as a vector of
weights. Every resample draws as many rows as its group has, with replacement. A group is split into
blocks based on its own size and values; draws are first allocated across the blocks, then sampled
within each. As a result, a band depends only on the seed and the group's own rows, and no task has
to hold an entire large group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from paceline.operators.iterative import map_whole_groups, result_schema
from paceline.scratch import materialize

# Summary statistics per sample: its weighted sums and its min and max x. In a table of samples,
# row 0 is the original group and the remaining rows are its resamples.
_SUM_COLUMNS = ("weight", "x_sum", "y_sum", "xx_sum", "xy_sum")
_SAMPLE_COLUMNS = (*_SUM_COLUMNS, "x_low", "x_high")
_BAND_COLUMNS = ("x", "fit", "lo", "hi")
_ROWS_PER_TASK = 100_000


def bootstrap_confidence_band(
    rows: DataFrame,
    key: str,
    x: str,
    y: str,
    *,
    replicates: int = 1000,
    confidence: float = 0.95,
    grid_points: int = 100,
    seed: int = 0,
    block_rows: int = 2000,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Compute the fitted line and its confidence band on a grid over each group's ``x`` range.

    Returns the key, the labels, the grid index ``i``, ``x``, ``fit`` and bounds ``lo`` and ``hi``.

    Groups and resamples with fewer than two distinct ``x`` values are skipped. A single-block group
    is processed entirely in one task; for larger groups, Spark aggregates the per-block sums.
    ``labels`` names columns that are constant within a group. They are passed through to the output
    so that callers do not need to join them back.
    """
    kernel = _BootstrapKernel(key, replicates, confidence, grid_points)
    group_seed = xxhash64(key, lit(seed)).alias("seed")
    points_df = rows.select(
        key, group_seed, col(x).alias("x"), col(y).alias("y"), *labels
    )
    band_ddl = ", ".join(f"{name} array<double>" for name in _BAND_COLUMNS)
    sizes_df = points_df.groupBy(key).agg(
        count("*").alias("size"), F.min("x").alias("origin")
    )
    large_groups_df = materialize(sizes_df.where(col("size") > block_rows))
    has_large = not large_groups_df.isEmpty()
    small_df = (
        points_df.join(large_groups_df, key, "left_anti") if has_large else points_df
    )
    # Resampling is expensive relative to its input size, so give every core the same task count.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    bands_df = map_whole_groups(
        small_df,
        [key],
        ["x", "y"],
        lambda batch, group_sizes: kernel.bands_of_points(batch, group_sizes, labels),
        result_schema(points_df, [key, *labels], band_ddl),
        tasks=num_cores * (points_df.count() // (num_cores * _ROWS_PER_TASK) + 1),
    )
    if has_large:
        large_df = points_df.join(large_groups_df, key)
        samples_df = _aggregate_samples_by_block(
            large_df.drop(*labels), kernel, block_rows
        )
        schema = result_schema(points_df, [key], band_ddl)
        large_bands_df = map_whole_groups(
            samples_df, [key], ["sample"], kernel.bands_of_samples, schema
        )
        if labels:
            large_bands_df = large_bands_df.join(
                large_df.select(key, *labels).distinct(), key
            )
        bands_df = bands_df.unionByName(large_bands_df)
    exploded_band = posexplode(arrays_zip(*_BAND_COLUMNS)).alias("i", "at")
    return bands_df.select(key, *labels, exploded_band).select(
        key, *labels, "i", "at.*"
    )


def _aggregate_samples_by_block(
    points_df: DataFrame, kernel: _BootstrapKernel, block_rows: int
) -> DataFrame:
    key = kernel.key
    block_id = pmod(xxhash64("x", "y"), ceil(col("size") / block_rows))
    counts_df = materialize(
        points_df.groupBy(points_df.columns).count().withColumn("block", block_id)
    )
    block_offset = F.sum("rows").over(Window.partitionBy(key).orderBy("block")) - col(
        "rows"
    )
    offsets_df = (
        counts_df.groupBy(key, "block")
        .agg(F.sum("count").alias("rows"))
        .select(key, "block", block_offset.alias("first"))
    )
    blocks_df = counts_df.join(offsets_df, [key, "block"])
    stats_ddl = ", ".join(f"{name} double" for name in ("origin", *_SAMPLE_COLUMNS))
    schema = result_schema(points_df, [key], f"sample long, {stats_ddl}")
    partial_df = map_whole_groups(
        blocks_df, [key, "block"], ["x", "y"], kernel.block_samples, schema
    )
    # Sum as decimals so the result does not depend on the order in which blocks arrive.
    totals = (
        F.sum(col(name).cast("decimal(38,12)")).cast("double") for name in _SUM_COLUMNS
    )
    return partial_df.groupBy(key, "sample", "origin").agg(
        *(total.alias(name) for name, total in zip(_SUM_COLUMNS, totals)),
        F.min("x_low").alias("x_low"),
        F.max("x_high").alias("x_high"),
    )


@dataclass(frozen=True)
class _BootstrapKernel:
    """Executor-side bootstrap logic. ``x`` is relative to the group's minimum, its ``origin``."""

    key: str
    replicates: int
    confidence: float
    grid_points: int

    def bands_of_points(
        self, batch: pa.Table, group_sizes: np.ndarray, labels: Sequence[str]
    ) -> pa.Table:
        bands, buffer = [], self._room()
        for seed, x, y in _iter_groups(batch, group_sizes, "seed", "x", "y"):
            weights = self._weights(
                seed[0], np.ones(len(x), np.int64), first=0, size=len(x)
            )
            samples = _summarise(weights, x - x[0], y)
            bands.append(self._band(samples, x[0], buffer))
        return self._band_table(batch, group_sizes, bands, labels)

    def block_samples(self, batch: pa.Table, block_sizes: np.ndarray) -> pa.Table:
        samples = []
        columns = ("seed", "origin", "first", "size", "x", "y", "count")
        for seed, origin, first, size, x, y, counts in _iter_groups(
            batch, block_sizes, *columns
        ):
            weights = self._weights(seed[0], counts, int(first[0]), int(size[0]))
            samples.append(_summarise(weights, x - origin, y))
        first_rows = batch.take(
            np.repeat(np.cumsum(block_sizes) - block_sizes, self.replicates + 1)
        )
        sample_ids = np.tile(np.arange(self.replicates + 1), len(block_sizes))
        columns = [
            first_rows[self.key],
            sample_ids,
            first_rows["origin"],
            *np.vstack(samples).T,
        ]
        return pa.table(columns, names=[self.key, "sample", "origin", *_SAMPLE_COLUMNS])

    def bands_of_samples(self, batch: pa.Table, group_sizes: np.ndarray) -> pa.Table:
        groups = _iter_groups(batch, group_sizes, "origin", *_SAMPLE_COLUMNS)
        buffer = self._room()
        bands = [
            self._band(np.column_stack(stats), origin[0], buffer)
            for origin, *stats in groups
        ]
        return self._band_table(batch, group_sizes, bands)

    def _weights(
        self, seed: np.int64, counts: np.ndarray, first: int, size: int
    ) -> np.ndarray:
        """Return a block's weight matrix: the original ``counts``, then one row per resample.

        The block starts at row offset ``first`` in a group of ``size`` rows.
        """
        num_rows = int(counts.sum())
        draws = self._draws_below(seed, first + num_rows, size) - self._draws_below(
            seed, first, size
        )
        return np.vstack(
            [counts, _make_rng(seed, first).multinomial(draws, counts / num_rows)]
        )

    def _draws_below(self, seed: np.int64, offset: int, size: int) -> np.ndarray:
        """Count the draws in each resample that select a row before ``offset``.

        Draws are split binomially down a fixed binary tree over the rows, so all blocks agree.
        """
        low, high = 0, size
        draws_below = np.zeros(self.replicates, np.int64)
        draws_in_range = np.full(self.replicates, size)
        while low < offset < high:
            mid = (low + high) // 2
            left_draws = _make_rng(seed, low, high).binomial(
                draws_in_range, (mid - low) / (high - low)
            )
            if offset <= mid:
                high, draws_in_range = mid, left_draws
            else:
                low = mid
                draws_below = draws_below + left_draws
                draws_in_range = draws_in_range - left_draws
        return draws_below + draws_in_range * (offset == high)

    def _room(self) -> np.ndarray:
        """Allocate a buffer for every resample's predictions on the grid, reused across groups."""
        return np.empty((self.grid_points, max(self.replicates, 1)))

    def _band(
        self, samples: np.ndarray, origin: float, buffer: np.ndarray
    ) -> np.ndarray:
        """Return an array with rows ``x``, ``fit``, ``lo`` and ``hi``; empty if there is no fit."""
        has_distinct_x = samples[:, -2] < samples[:, -1]
        if not has_distinct_x[0]:
            return np.empty((len(_BAND_COLUMNS), 0))
        n, sx, sy, sxx, sxy, _, x_max = samples[has_distinct_x].T
        slope = (sxy - sx * sy / n) / (sxx - sx * sx / n)
        grid = np.linspace(0, x_max[0], self.grid_points)
        intercept = (sy - slope * sx) / n
        resamples = slice(1, None) if len(n) > 1 else slice(None)
        predictions = np.multiply(
            grid[:, None], slope[resamples], out=buffer[:, : len(n[resamples])]
        )
        predictions += intercept[resamples]
        max_rank = predictions.shape[1] - 1
        lower_rank = round((1 - self.confidence) / 2 * max_rank)
        band = [origin + grid, grid * slope[0] + intercept[0]]
        for rank in (lower_rank, max_rank - lower_rank):
            predictions.partition(rank, axis=1)
            band.append(predictions[:, rank].copy())
        return np.array(band)

    def _band_table(
        self,
        batch: pa.Table,
        group_sizes: np.ndarray,
        bands: list[np.ndarray],
        labels: Sequence[str] = (),
    ) -> pa.Table:
        offsets = pa.array(
            np.cumsum([0, *(band.shape[1] for band in bands)]), pa.int32()
        )
        band_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in np.hstack(bands)
        ]
        first_rows = batch.select([self.key, *labels]).take(
            np.cumsum(group_sizes) - group_sizes
        )
        return pa.table(
            [*first_rows.columns, *band_arrays],
            names=[*first_rows.column_names, *_BAND_COLUMNS],
        )


def _iter_groups(
    batch: pa.Table, group_sizes: np.ndarray, *names: str
) -> Iterator[tuple[np.ndarray]]:
    split_indices = np.cumsum(group_sizes)[:-1]
    return zip(*(np.split(batch[name].to_numpy(), split_indices) for name in names))


def _make_rng(seed: np.int64, *stream_key: int) -> np.random.Generator:
    return np.random.default_rng([int(seed) % 2**64, len(stream_key), *stream_key])


def _summarise(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute summary statistics for each row of ``weights``. Points must be sorted by ``x``."""
    sums = np.einsum(
        "sn,tn->st", weights.astype(float), [np.ones_like(x), x, y, x * x, x * y]
    )
    is_sampled = weights > 0
    is_empty = sums[:, 0] == 0
    x_min = np.where(is_empty, np.inf, x[is_sampled.argmax(axis=1)])
    x_max = np.where(is_empty, -np.inf, x[::-1][is_sampled[:, ::-1].argmax(axis=1)])
    return np.column_stack([sums, x_min, x_max])
