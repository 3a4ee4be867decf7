import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from paceline.llm import queries
from paceline.llm.components import connected_components
from paceline.llm.lsh_forest import LSHForest, shingle_sets
from paceline.llm.similarity import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    similarity_join,
)
from paceline.llm.statements import JACCARD_CLASSES_SQL
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
)


def compute_classes_with_sql(documents):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents)
            .sql(JACCARD_CLASSES_SQL)
            .to_arrow_table()
        )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("target", [0.3, 0.7, 0.99])
def test_lsh_prefix_length_meets_target_recall_at_threshold(target):
    forest, num_pairs = LSHForest(trees=4), 400
    texts = [
        " ".join(make_random_text(i, 54).split()[:num_words])
        for i in range(num_pairs)
        for num_words in (54, 44)
    ]
    shingles = list(shingle_sets(pa.array(texts), 5))
    candidate_mask = forest.candidates(
        shingles, ~np.eye(len(shingles), dtype=bool), 0.8, target
    )
    expected = forest.recall(0.8, forest.shortest_prefix(0.8, target))
    assert expected >= target and candidate_mask.sum() / 2 / num_pairs == pytest.approx(
        expected, abs=0.07
    )


def test_similarity_join_finds_all_matches_with_multi_block_groups_and_edge_case_rows(
    spark,
):
    chain_words = make_random_text(2, 200).split()
    pair_words = make_random_text(3, 54).split()
    texts = [
        *(apply_random_edits(make_random_text(1, 100), i, i % 4) for i in range(60)),
        *(
            " ".join(chain_words[start : start + 100])
            for start in (40, 8, 24, 0, 32, 16)
        ),
        *(" ".join(words) for words in (pair_words, pair_words[:44], pair_words[11:])),
        *("two words", "two \n words", "two others"),
    ]
    rows = list(enumerate(texts))
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows + make_edge_case_rows())
    )
    actual = collect_sorted_tuples(
        similarity_join(documents, SimilarityJoinSettings(block_nodes=8))
    )
    expected = compute_classes_with_sql(
        make_arrow_table(DOCUMENTS_SCHEMA, rows)
    ).sort_by("doc_id")
    assert actual[: len(rows)] == [tuple(row.values()) for row in expected.to_pylist()]
    singletons = [
        (doc_id, doc_id, 0) for doc_id in (1000, 1001, 1002, 1003, 1004, None)
    ]
    assert Counter(actual[len(rows) :]) == Counter(
        [*singletons, *[(1000, 1000, 1)] * 2]
    )


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    rows = [
        (7, make_random_text(1, 200)),
        (3, apply_random_edits(make_random_text(1, 200), 0, 1)),
        (9, make_random_text(1, 200)),
        *make_edge_case_rows(),
    ]
    documents = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected = [row[:2] for row in (rows[1], *rows[4:])]
    assert Counter(collect_sorted_tuples(deduplicated, "doc_id", "text")) == Counter(
        expected
    )


def test_randomly_ordered_path_graph_is_one_connected_component(spark):
    nodes = random.Random(0).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots = connected_components(
        make_df(spark, "node long, root long", [*edges, (21, 20)])
    )
    assert collect_sorted_tuples(roots) == [
        *((node, 0) for node in range(1, 12)),
        (21, 20),
    ]


def test_sample_clusters_match_reference_sql(spark, small_tables):
    expected = compute_classes_with_sql(
        queries.read_input(spark, small_tables).toArrow()
    )
    assert_same_rows(queries.jaccard_join(spark, small_tables), expected)
