"""Approximate nearest-neighbour graph construction by NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Starting from random edges, each pass uses
every node as a *pivot* whose forward and reverse neighbours are compared pairwise, and every node
keeps the nearest candidates found so far. Nodes are numbered from 0 and partitioned into shards of
bounded size. Each task processes one shard, along with the vectors its pivots need.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from paceline.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from paceline.llm.storage import materialize
from paceline.operators.ranking import top_per_group

_PIVOT_BATCH_SIZE = 32
_CANDIDATES_PER_PIVOT = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSettings:
    """NN-descent settings.

    Each node keeps ``degree`` neighbours. The graph has converged once the fraction of edges
    updated in a pass is at most ``settled``.
    """

    degree: int = 32
    settled: float = 0.15
    max_passes: int = 20
    shard_nodes: int = 4096
    seed: int = 0

    def shard(self, node_col: str) -> Column:
        """Return the shard ID for the node ID in ``node_col``."""
        return call_function("div", col(node_col), lit(self.shard_nodes)).alias("shard")


def build_graph(nodes: DataFrame, num_nodes: int, settings: GraphSettings) -> DataFrame:
    """Add forward and reverse ``neighbours`` to ``num_nodes`` rows of ``node`` and ``vector``."""
    slots = sequence(lit(1), lit(settings.degree))
    slot_hashes = transform(
        slots, lambda slot: xxhash64(lit(settings.seed), "node", slot)
    )
    graph = nodes.select(
        "node",
        "vector",
        transform(slot_hashes, lambda slot_hash: pmod(slot_hash, lit(num_nodes))).alias(
            "neighbours"
        ),
        array_repeat(lit(float("inf")), settings.degree).alias("distances"),
        array_repeat(lit(True), settings.degree).alias("fresh"),
    )
    num_partitions = max(
        num_nodes // settings.shard_nodes,
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    for _ in range(settings.max_passes):
        graph = materialize(
            _nn_descent_step(graph, settings).coalesce(num_partitions),
            "neighbour-graph",
        )
        num_updates = (
            graph.agg(F.sum(size(array_remove("fresh", False)))).first()[0] or 0
        )
        if num_updates <= settings.settled * num_nodes * settings.degree:
            break
    else:
        _log.warning(
            "the neighbour graph had not settled after %d passes", settings.max_passes
        )
    edges_by_node = _build_neighbourhoods(graph, settings).groupBy(
        col("pivot").alias("node")
    )
    neighbours_df = edges_by_node.agg(collect_set("member").alias("neighbours"))
    adjacency_df = graph.select("node", "vector").join(neighbours_df, "node", "left")
    return materialize(adjacency_df.coalesce(num_partitions), "search-graph")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    return flat(vectors).reshape(len(vectors), -1)


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def _build_neighbourhoods(graph: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return one (``pivot``, ``member``) row per forward and reverse neighbour of each node.

    As in the paper, each pivot is limited to ``degree`` reverse neighbours per pass. Spark applies
    that limit before the shuffle, so hub nodes with a high in-degree do not cause skew.
    """
    edges_df = graph.select(
        "node", inline(arrays_zip("neighbours", "distances", "fresh"))
    )
    forward_df = edges_df.selectExpr("node AS pivot", "neighbours AS member", "fresh")
    sort_keys = ["distances", F.hash("node", "neighbours"), "node"]
    reverse_df = top_per_group(edges_df, ["neighbours"], sort_keys, settings.degree)
    return forward_df.union(reverse_df.select("neighbours", "node", "fresh"))


def _nn_descent_step(graph: DataFrame, settings: GraphSettings) -> DataFrame:
    """Run one pass. A vector is sent once to each shard that needs it, so at most once per edge."""
    memberships_df = (
        _build_neighbourhoods(graph, settings)
        .groupBy("member", settings.shard("pivot"))
        .agg(collect_list(struct("pivot", "fresh")).alias("pivots"))
    )
    kth_distance = coalesce(get("distances", settings.degree - 1), lit(float("inf")))
    members_df = graph.select(
        col("node").alias("member"), "vector", kth_distance.alias("bound")
    )
    candidates_df = (
        memberships_df.join(members_df, "member")
        .groupBy("shard")
        .applyInArrow(
            lambda members: _local_join(members, settings),
            "shard long, nodes array<long>, others array<long>, distances array<double>",
        )
    )
    return (
        graph.withColumn("shard", settings.shard("node"))
        .groupBy("shard")
        .cogroup(candidates_df.groupBy("shard"))
        .applyInArrow(
            lambda shard, candidates: _update_neighbours(
                shard, candidates, settings.degree
            ),
            f"node long, vector {graph.schema['vector'].dataType.simpleString()}, "
            "neighbours array<long>, distances array<double>, fresh array<boolean>",
        )
    )


def _local_join(members: pa.Table, settings: GraphSettings) -> pa.Table:
    """Return each member's nearest candidates that share a pivot and are within its ``bound``."""
    members = members.sort_by("member")
    ids = members["member"].to_numpy()
    bounds = members["bound"].to_numpy()
    vectors = to_matrix(members["vector"])
    member_matrix, is_new = _build_member_matrix(members["pivots"])
    slots = np.arange(member_matrix.shape[1])

    candidates = []
    for start in range(0, len(member_matrix), _PIVOT_BATCH_SIZE):
        batch = member_matrix[start:][:_PIVOT_BATCH_SIZE]
        is_old = ~is_new[start:][:_PIVOT_BATCH_SIZE]
        points = vectors[batch].astype(np.float64) - vectors[batch[:, :1]]
        sq_norms = np.where(batch < 0, np.inf, np.einsum("pmd,pmd->pm", points, points))
        # Squared distances without the member's own squared norm, which does not affect the argmin.
        sq_distances = (-2 * points) @ points.transpose(0, 2, 1) + sq_norms[:, None, :]
        sq_distances[is_old[:, :, None] & is_old[:, None, :]] = np.inf
        sq_distances[:, slots, slots] = np.inf
        for _ in range(_CANDIDATES_PER_PIVOT):
            nearest = sq_distances.argmin(axis=2, keepdims=True)
            distances = np.take_along_axis(sq_distances, nearest, 2)[..., 0] + sq_norms
            np.put_along_axis(sq_distances, nearest, np.inf, 2)
            is_closer = distances < bounds[batch]
            dst = np.take_along_axis(batch, nearest[..., 0], 1)
            candidates.append((batch[is_closer], dst[is_closer], distances[is_closer]))

    src, dst, distances = map(np.concatenate, zip(*candidates))
    top_k = _top_k_indices(src, dst, distances, settings.degree)
    nodes = ids[src[top_k]]
    shards, sizes = np.unique(nodes // settings.shard_nodes, return_counts=True)
    columns = {"nodes": nodes, "others": ids[dst[top_k]], "distances": distances[top_k]}
    list_columns = {
        name: to_list_array(values, lengths_to_offsets(sizes))
        for name, values in columns.items()
    }
    return pa.table({"shard": shards} | list_columns)


def _build_member_matrix(pivots: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of distinct member indices per pivot, padded with -1, and a mask of new members."""
    entries = pc.list_flatten(pivots).combine_chunks()
    pivot_ids = entries.field("pivot").to_numpy()
    member_indices = pc.list_parent_indices(pivots).to_numpy()
    pair_keys, pair_indices = np.unique(
        (pivot_ids - pivot_ids.min()) * len(pivots) + member_indices,
        return_inverse=True,
    )
    _, rows, sizes = np.unique(
        pair_keys // len(pivots), return_inverse=True, return_counts=True
    )
    slots = concat_ranges(np.zeros_like(sizes), sizes)
    member_matrix = np.full((len(sizes), sizes.max()), -1)
    member_matrix[rows, slots] = pair_keys % len(pivots)
    is_new = np.zeros(member_matrix.shape, bool)
    new_pairs = pair_indices[entries.field("fresh").to_numpy(zero_copy_only=False)]
    is_new[rows[new_pairs], slots[new_pairs]] = True
    return member_matrix, is_new


def _update_neighbours(shard: pa.Table, candidates: pa.Table, degree: int) -> pa.Table:
    """Merge the candidates into each node's neighbour list, keeping the nearest ``degree``."""
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    existing_src = pc.list_parent_indices(shard["neighbours"]).to_numpy()
    src = np.concatenate([existing_src, flat(candidates["nodes"]) - ids[0]])
    dst = np.concatenate([flat(shard["neighbours"]), flat(candidates["others"])])
    distances = np.concatenate(
        [flat(shard["distances"]), flat(candidates["distances"])]
    )
    top_k = _top_k_indices(src, dst, distances, degree)
    stride = dst.max() + 1
    edge_keys = src * stride + dst
    columns = {
        "neighbours": dst[top_k],
        "distances": distances[top_k],
        "fresh": ~np.isin(
            edge_keys[top_k], edge_keys[: len(existing_src)], kind="sort"
        ),
    }
    offsets = lengths_to_offsets(np.bincount(src[top_k], minlength=len(ids)))
    list_columns = {
        name: to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table({"node": ids, "vector": shard["vector"]} | list_columns)


def _top_k_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of the ``k`` shortest distinct edges per source, sorted by source and distance."""
    if not len(src):
        return src
    edge_keys = src * (dst.max() + 1) + dst
    order = np.argsort(edge_keys)
    group_starts = np.flatnonzero(np.diff(edge_keys[order], prepend=-1))
    min_distances = np.minimum.reduceat(distances[order], group_starts)
    order = order[
        distances[order]
        == np.repeat(min_distances, np.diff(group_starts, append=len(order)))
    ]
    order = order[np.diff(edge_keys[order], prepend=-1) > 0]
    distance_ranks = np.unique(distances[order], return_inverse=True)[1]
    order = order[np.argsort(src[order] * len(order) + distance_ranks, kind="stable")]
    sizes = np.bincount(src[order])
    return order[concat_ranges(np.zeros_like(sizes), sizes) < k]
