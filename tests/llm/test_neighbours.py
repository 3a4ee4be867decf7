from math import inf, nan, sqrt

import numpy as np
import pytest

from paceline.llm import queries
from paceline.llm.neighbour_graph import GraphSettings
from paceline.llm.neighbours import build_index, measure_recall, search
from tests.llm.samples import load_sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def recall_against_brute_force(rows, vectors):
    """Return recall@10, asserting that each query has ten ranked results with exact distances."""
    hits = []
    for query_id in {row[0] for row in rows}:
        distances = {
            i: np.linalg.norm(np.subtract(v, vectors[query_id]))
            for i, v in vectors.items()
        }
        nearest = sorted(distances.keys() - {query_id}, key=lambda i: (distances[i], i))
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in rows if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(neighbour_ids) == sorted(
            set(neighbour_ids), key=nearest.index
        )
        assert scores == pytest.approx([distances[i] for i in neighbour_ids], abs=1e-12)
        hits += [i in neighbour_ids for i in nearest[:10]]
    return np.mean(hits)


def test_narrow_beam_search_finds_neighbours_and_duplicates_across_shards(spark):
    points = np.random.default_rng(0).normal(size=(3000, 8)).astype(np.float32)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, list(vectors.items()))
    index = build_index(embeddings, GraphSettings(degree=12, shard_nodes=300))
    rows = collect_sorted_tuples(
        search(index, embeddings.where("vec_id % 50 = 0"), beam=16)
    )
    assert index.size == 2001 and len(rows) == 600
    assert recall_against_brute_force(rows, vectors) >= 0.97


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (4, [0, 1]), (2, [0, -1]), (3, [1, -0.0])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, nan], [1, -inf], [1, 0, 0]]
    rows = [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    embeddings = with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    index = build_index(embeddings)
    query_df = embeddings.where("vec_id = 1 OR vec_id >= 10")
    result = search(index, query_df)
    assert collect_sorted_tuples(result) == [
        (1, 1, 3, 0),
        (1, 2, 2, sqrt(2)),
        (1, 3, 4, sqrt(2)),
    ]
    assert measure_recall(index, query_df, result.where("vec_id != 3")) == 2 / 3


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_for_empty_or_single_vector_index(spark, rows):
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows)
    assert collect_sorted_tuples(search(build_index(embeddings), embeddings)) == []


def test_sample_recall_meets_threshold(spark, tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in load_sample_rows(tables, "embeddings")
    }
    rows = collect_sorted_tuples(queries.nearest_neighbours(spark, tables))
    assert {row[0] for row in rows} == {i for i in vectors if i % 100 == 0}
    assert recall_against_brute_force(rows, vectors) >= 0.95
