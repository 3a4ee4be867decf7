"""Iterative model fitting with one model per group.

A solver never accesses rows directly. It requests per-group sums of terms that depend on its
current parameters, and updates the parameters from the results. The same solver can therefore run
in two modes:

* Regular groups are shuffled once. Each task iterates on a batch of complete groups with NumPy.
* Hot groups stay distributed across the cluster, and each reduction runs as one Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.operators.skew import HotKeys, find_hot_keys
from paceline.scratch import materialize

TermsFunction = Callable[..., Sequence[np.ndarray]]
"""Maps the value columns, followed by the parameters, to the terms; all have one entry per row."""

_CHUNK_ROWS = 100_000


class GroupData(Protocol):
    """The interface through which a solver aggregates over its groups."""

    size: int

    def reduce(
        self,
        terms: TermsFunction,
        parameters: np.ndarray | None = None,
        groups: np.ndarray | None = None,
        how: np.ufunc = np.add,
    ) -> np.ndarray:
        """Reduce ``terms`` over the rows of group ``groups[j]`` using ``parameters[j]``.

        Row ``j`` of the result has one column per term. A group may be requested several times or
        not at all; by default each is requested once. ``how`` is ``np.add`` or ``np.maximum``.
        """


Solver = Callable[[GroupData], Sequence[np.ndarray]]
"""Returns the result columns, with one entry per group and NaN for null."""


def solve_groups(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    solver: Solver,
    result_ddl: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run ``solver`` on each group's ``values``; return the keys and the ``result_ddl`` columns."""
    rows = rows.select(*keys, *(col(name).cast("double") for name in values))
    hot = find_hot_keys(rows, keys) if hot is None else hot
    schema = result_schema(rows, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def solve(group_keys: pa.Table, data: GroupData) -> pa.Table:
        with np.errstate(all="ignore"):
            results = [pa.array(column, from_pandas=True) for column in solver(data)]
        return pa.table([*group_keys.columns, *results], names=arrow_schema.names).cast(
            arrow_schema
        )

    def solve_batch(batch: pa.Table, group_sizes: np.ndarray) -> pa.Table:
        data = _LocalGroupData([batch[name].to_numpy() for name in values], group_sizes)
        return solve(batch.select(keys).take(data.starts), data)

    result_df = map_whole_groups(
        rows.where(~hot.matches), keys, values, solve_batch, schema
    )
    if not hot:
        return result_df
    hot_data = _DistributedGroupData(rows.where(hot.matches), hot, values)
    if not hot_data.size:
        return result_df
    return result_df.unionByName(
        rows.sparkSession.createDataFrame(solve(hot_data.keys, hot_data), schema)
    )


def result_schema(rows: DataFrame, keys: Sequence[str], result_ddl: str) -> StructType:
    """Build a schema from the key columns of ``rows`` followed by the columns in ``result_ddl``."""
    return StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(result_ddl)]
    )


def map_whole_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``func(batch, group_sizes)`` on sorted batches of complete groups, none of them hot.

    Unlike ``applyInPandas``, this calls into Python once per batch rather than once per group.
    If ``tasks`` is not set, Spark chooses the number of partitions from the data size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            group_sizes = _group_sizes(table, keys)
            last_group_start = table.num_rows - group_sizes[-1]
            pending = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield from func(
                    table.slice(0, last_group_start), group_sizes[:-1]
                ).to_batches()
        if pending:
            last_group = pa.Table.from_batches(pending)
            yield from func(last_group, np.array([last_group.num_rows])).to_batches()

    partitioned_df = (
        rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def _group_sizes(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    run_ends = [
        pc.run_end_encode(table[key].combine_chunks()).run_ends.to_numpy()
        for key in keys
    ]
    return np.diff(np.unique(np.concatenate(run_ends)), prepend=0)


class _LocalGroupData:
    """Groups stored contiguously in a single task's in-memory arrays."""

    def __init__(self, columns: Sequence[np.ndarray], group_sizes: np.ndarray) -> None:
        self.columns = columns
        self.sizes = group_sizes
        self.size = len(group_sizes)
        self.starts = np.cumsum(group_sizes) - group_sizes

    def reduce(
        self,
        terms: TermsFunction,
        parameters: np.ndarray | None = None,
        groups: np.ndarray | None = None,
        how: np.ufunc = np.add,
    ) -> np.ndarray:
        parameters, groups = _normalize_requests(self.size, parameters, groups)
        chunk_ids = np.cumsum(self.sizes[groups]) // _CHUNK_ROWS
        results = []
        for chunk in np.split(
            np.arange(len(groups)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            sizes = self.sizes[groups[chunk]]
            offsets = np.cumsum(sizes) - sizes
            row_indices = np.arange(sizes.sum()) + np.repeat(
                self.starts[groups[chunk]] - offsets, sizes
            )
            row_params = np.repeat(parameters[chunk].T, sizes, axis=1)
            with np.errstate(all="ignore"):
                term_values = terms(
                    *(column[row_indices] for column in self.columns), *row_params
                )
            results.append(
                how.reduceat(np.array(term_values, dtype=float), offsets, axis=1).T
            )
        return np.concatenate(results)


class _DistributedGroupData:
    """Hot groups, deduplicated with a count per distinct row and then range-partitioned.

    Each reduction collects only one row of sums per request and partition to the driver.
    """

    def __init__(self, rows: DataFrame, hot: HotKeys, values: Sequence[str]) -> None:
        columns = [*hot.keys, *values]
        counts_df = rows.groupBy(columns).agg(count("*").alias("_copies"))
        self.rows = materialize(
            counts_df.repartitionByRange(*columns).sortWithinPartitions(*columns)
        )
        self.keys = self.rows.select(*hot.keys).distinct().toArrow()
        self.size = self.keys.num_rows
        self.values = list(values)

    def reduce(
        self,
        terms: TermsFunction,
        parameters: np.ndarray | None = None,
        groups: np.ndarray | None = None,
        how: np.ufunc = np.add,
    ) -> np.ndarray:
        parameters, groups = _normalize_requests(self.size, parameters, groups)
        reduce_partition = partial(
            _reduce_range, self.keys, self.values, terms, parameters, groups, how
        )
        partials = self.rows.mapInArrow(
            reduce_partition, "request long, sums array<double>"
        ).toArrow()
        _, sums = _merge_partial_results(
            partials["request"].to_numpy(), np.vstack(partials["sums"].to_numpy()), how
        )
        return sums


def _reduce_range(
    keys: pa.Table,
    values: Sequence[str],
    terms: TermsFunction,
    parameters: np.ndarray,
    groups: np.ndarray,
    how: np.ufunc,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial results for one partition. Row ``i`` of ``keys`` identifies group ``i``."""
    group_id_by_key = {tuple(key.values()): i for i, key in enumerate(keys.to_pylist())}
    request_ids, partials = [], []

    def weighted_terms(
        counts: np.ndarray, *columns: np.ndarray
    ) -> Sequence[np.ndarray]:
        return (
            [term * counts for term in terms(*columns)]
            if how is np.add
            else terms(*columns)
        )

    for batch in batches:
        group_sizes = _group_sizes(pa.table(batch), keys.column_names)
        data = _LocalGroupData(
            [batch[name].to_numpy() for name in ("_copies", *values)], group_sizes
        )
        batch_keys = batch.select(keys.column_names).take(data.starts).to_pylist()
        local_index = np.full(keys.num_rows, -1)
        local_index[[group_id_by_key[tuple(key.values())] for key in batch_keys]] = (
            np.arange(data.size)
        )
        matched_ids = np.flatnonzero(local_index[groups] >= 0)
        if matched_ids.size:
            request_ids.append(matched_ids)
            local_groups = local_index[groups[matched_ids]]
            partials.append(
                data.reduce(weighted_terms, parameters[matched_ids], local_groups, how)
            )
    if request_ids:
        matched_ids, sums = _merge_partial_results(
            np.concatenate(request_ids), np.vstack(partials), how
        )
        yield pa.record_batch({"request": matched_ids, "sums": list(sums)})


def _merge_partial_results(
    request_ids: np.ndarray, partials: np.ndarray, how: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial results by request ID."""
    order = np.argsort(request_ids, kind="stable")
    unique_ids, starts = np.unique(request_ids[order], return_index=True)
    return unique_ids, how.reduceat(partials[order], starts)


def _normalize_requests(
    num_groups: int, parameters: np.ndarray | None, groups: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    groups = np.arange(num_groups) if groups is None else groups
    return (np.empty((len(groups), 0)) if parameters is None else parameters), groups
