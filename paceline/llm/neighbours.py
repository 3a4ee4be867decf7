"""Approximate nearest neighbours: greedy beam search on an NN-descent graph.

All queries traverse the graph together, one hop per Spark job. Each query keeps a beam of the
nearest nodes visited so far. Each hop sends the unvisited neighbours of newly added beam nodes to
their shards for scoring, until none are left. Neither the graph nor the queries are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from paceline.llm.batches import to_list_array, lengths_to_offsets
from paceline.llm.neighbour_graph import GraphSettings, build_graph, flat, to_matrix
from paceline.llm.storage import materialize, materialize_summary
from paceline.operators.ranking import top_per_group

_NODE_ID_BUCKETS = 4096
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9
_SEARCH_STATE_SCHEMA = """query long, vector array<double>, beam array<long>, distances array<double>,
    seen array<long>, asks array<struct<shard: long, nodes: array<long>>>"""


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph of ``size`` distinct vectors of length ``dimension``, and the indexed rows."""

    rows: DataFrame
    graph: DataFrame
    size: int
    dimension: int
    settings: GraphSettings


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourIndex:
    """Index every valid row of ``vec_id`` and ``embedding``. Identical vectors share one node.

    A row is skipped if its id is null, or if its vector is null, all zeros, has a null or
    non-finite component, or differs from the most common dimension. Duplicate rows count once.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    dimension_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    dimension = most_common["length"] if most_common else 0
    rows = materialize(valid_df.where(F.size("vector") == dimension), "vectors")
    nodes = materialize(
        _assign_node_ids(rows.select("vector").distinct()), "distinct-vectors"
    )
    size = nodes.count()
    target_shard_nodes = (
        size // (2 * embeddings.sparkSession.sparkContext.defaultParallelism) + 1
    )
    settings = replace(
        settings, shard_nodes=min(settings.shard_nodes, target_shard_nodes)
    )
    return NeighbourIndex(
        rows, build_graph(nodes, size, settings), size, dimension, settings
    )


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 10, beam: int = 160
) -> DataFrame:
    """Return the approximate ``k`` nearest rows per valid query, or all rows if there are fewer.

    ``queries`` has ``vec_id`` and ``embedding``; the row with the query's own id is excluded.
    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``,
    the Euclidean distance in double precision. A wider ``beam`` improves recall.
    """
    beam = max(beam, k + 1)
    valid_queries = (
        _filter_valid_embeddings(queries)
        .where(F.size("vector") == index.dimension)
        .distinct()
    )
    keyed_queries = materialize_summary(
        valid_queries.withColumn("query", monotonically_increasing_id()), "queries"
    )
    states = _init_search_states(index, keyed_queries, beam)
    finished_states = []
    while True:
        states = materialize_summary(_beam_search_step(index, states, beam), "walks")
        finished_states.append(states.where(F.size("asks") == 0))
        states = states.where(F.size("asks") > 0)
        if not states.count():
            break

    # Keep k + 1 nodes, since one may contain only the query itself, plus any ties with the last.
    max_distance = coalesce(
        get("distances", k) * _ROUNDING_TOLERANCE_FACTOR, lit(float("inf"))
    )
    nearest_nodes = F.filter("beam", lambda _, i: col("distances")[i] <= max_distance)
    result_nodes = reduce(DataFrame.union, finished_states).select(
        "query", explode(nearest_nodes).alias("node")
    )
    top_rows_per_vector = top_per_group(
        index.rows.distinct(), ["vector"], ["vec_id"], k + 1
    ).drop("rank")
    candidates = (
        result_nodes.join(index.graph.select("node", "vector"), "node")
        .join(top_rows_per_vector, "vector")
        .join(keyed_queries.toDF("query_id", "query_vector", "query"), "query")
    )
    return _rank_candidates(candidates, k)


def measure_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 10,
    max_queries: int = 200,
) -> float:
    """Return recall@k for the ``results`` of :func:`search`, or 1 if there are no true neighbours.

    The ground truth is computed by brute force for at most ``max_queries`` hash-sampled queries.
    """
    valid_queries = _filter_valid_embeddings(queries).where(
        F.size("vector") == index.dimension
    )
    sample = dict(
        valid_queries.orderBy(xxhash64("vec_id")).limit(max_queries).collect()
    )

    def compute_batch_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            vectors = to_matrix(batch["vector"])
            for query_id, query_vector in sample.items():
                distances = np.sort(
                    np.linalg.norm(vectors - query_vector, axis=1)[ids != query_id]
                )[:k]
                yield pa.record_batch(
                    {"query_id": np.full(len(distances), query_id), "score": distances}
                )

    batch_top_k = index.rows.distinct().mapInArrow(
        compute_batch_top_k, "query_id long, score double"
    )
    ground_truth = top_per_group(batch_top_k, ["query_id"], ["score"], k).groupBy(
        "query_id"
    )
    n_hits, n_expected = (
        ground_truth.agg(count("*").alias("wanted"), F.max("score").alias("reach"))
        .join(results.where(col("rank") <= k), "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(
            count_if(col("score") <= col("reach") * _ROUNDING_TOLERANCE_FACTOR).alias(
                "hits"
            )
        )
        .agg(F.sum("hits"), F.sum("wanted"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float = embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return embeddings.where(is_valid).select("vec_id", vector.alias("vector"))


def _assign_node_ids(vectors: DataFrame) -> DataFrame:
    """Assign consecutive node ids from 0, in an order that depends only on the vector values."""
    bucketed = vectors.withColumn(
        "bucket", pmod(xxhash64("vector"), lit(_NODE_ID_BUCKETS))
    )
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    bucket_offsets = (
        bucketed.groupBy("bucket")
        .count()
        .select("bucket", bucket_offset.alias("first"))
    )
    row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("vector"))
    with_offsets = bucketed.join(broadcast(bucket_offsets), "bucket")
    return with_offsets.select((col("first") + row_number - 1).alias("node"), "vector")


def _init_search_states(
    index: NeighbourIndex, queries: DataFrame, beam: int
) -> DataFrame:
    """Seed each search with up to ``beam`` arbitrary nodes, plus the query's own node if indexed."""
    n_nodes = max(index.size, 1)
    first_node = pmod(xxhash64("vector"), lit(n_nodes))
    seed_nodes = transform(
        sequence(first_node, first_node + min(beam, n_nodes) - 1), lambda n: n % n_nodes
    )
    entry_points = array_compact(array_union(seed_nodes, array("node")))

    def get_shard_id(node: Column) -> Column:
        return call_function("div", node, lit(index.settings.shard_nodes))

    def build_request(shard: Column) -> Column:
        nodes = F.filter("seen", lambda node: get_shard_id(node) == shard)
        return struct(shard.alias("shard"), nodes.alias("nodes"))

    return (
        queries.join(index.graph.select("vector", "node"), "vector", "left")
        .select(
            "query",
            col("vector").cast("array<double>"),
            array().cast("array<long>").alias("beam"),
            array().cast("array<double>").alias("distances"),
            entry_points.alias("seen"),
        )
        .withColumn(
            "asks",
            transform(array_distinct(transform("seen", get_shard_id)), build_request),
        )
    )


def _beam_search_step(index: NeighbourIndex, states: DataFrame, beam: int) -> DataFrame:
    shard_nodes = index.settings.shard_nodes
    bound = coalesce(get("distances", beam - 1), lit(float("inf"))).alias("bound")
    requests = states.select(
        "query", col("vector").alias("point"), bound, inline("asks")
    )
    responses = (
        index.graph.withColumn("shard", index.settings.shard("node"))
        .groupBy("shard")
        .cogroup(requests.groupBy("shard"))
        .applyInArrow(
            lambda shard, shard_requests: _score_candidates(
                shard, shard_requests, beam
            ),
            "query long, nodes array<long>, distances array<double>, onward array<array<long>>",
        )
    )
    return (
        states.drop("asks")
        .groupBy("query")
        .cogroup(responses.groupBy("query"))
        .applyInArrow(
            lambda state, scored: _update_beam(state, scored, beam, shard_nodes),
            _SEARCH_STATE_SCHEMA,
        )
    )


def _score_candidates(shard: pa.Table, requests: pa.Table, beam: int) -> pa.Table:
    """Score the requested nodes and return those that could enter the beam, with their neighbours."""
    shard = shard.sort_by("node")
    first_node = shard["node"][0].as_py()
    vectors = to_matrix(shard["vector"])
    rows, distances = [np.zeros(0, np.int64)], [np.zeros(0)]
    for query_vector, nodes, bound in zip(
        *(requests[name] for name in ("point", "nodes", "bound"))
    ):
        requested_rows = nodes.values.to_numpy() - first_node
        diffs = vectors[requested_rows] - query_vector.values.to_numpy()
        sq_distances = np.einsum("nd,nd->n", diffs, diffs)
        selected = np.flatnonzero(sq_distances <= bound.as_py())
        selected = selected[
            np.lexsort((requested_rows[selected], sq_distances[selected]))[:beam]
        ]
        rows.append(requested_rows[selected])
        distances.append(sq_distances[selected])
    offsets, rows = lengths_to_offsets(
        [len(matches) for matches in rows[1:]]
    ), np.concatenate(rows)
    return pa.table(
        {
            "query": requests["query"],
            "nodes": to_list_array(rows + first_node, offsets),
            "distances": to_list_array(np.concatenate(distances), offsets),
            "onward": to_list_array(
                shard["neighbours"].combine_chunks().take(rows), offsets
            ),
        }
    )


def _update_beam(
    state: pa.Table, responses: pa.Table, beam: int, shard_nodes: int
) -> pa.Table:
    """Merge the shard responses into one query's beam and build its requests for the next hop."""
    current_beam = flat(state["beam"])
    nodes = np.concatenate([current_beam, flat(responses["nodes"])])
    distances = np.concatenate([flat(state["distances"]), flat(responses["distances"])])
    top_indices = np.lexsort((nodes, distances))[:beam]
    added_indices = top_indices[top_indices >= len(current_beam)] - len(current_beam)
    visited = flat(state["seen"])
    frontier = np.sort(
        np.setdiff1d(
            flat(pc.list_flatten(responses["onward"]).take(added_indices)), visited
        )
    )
    shards, sizes = np.unique(frontier // shard_nodes, return_counts=True)
    requests = pa.record_batch(
        {"shard": shards, "nodes": to_list_array(frontier, lengths_to_offsets(sizes))}
    )
    arrays = {
        "beam": nodes[top_indices],
        "distances": distances[top_indices],
        "seen": np.concatenate([visited, frontier]),
        "asks": requests.to_struct_array(),
    }
    row = {
        name: to_list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
    return pa.table({"query": state["query"], "vector": state["vector"]} | row)


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    diffs = zip_with(
        "query_vector", "vector", lambda a, b: a.cast("double") - b.cast("double")
    )
    score = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return (
        candidates.where("vec_id != query_id")
        .select("query", "query_id", "vec_id", score.alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )
