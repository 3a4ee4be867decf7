"""Pipeline tests, using a synthetic corpus with toxic text, duplicates and a repeated passage."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paceline.llm import queries
from paceline.llm.storage import materialize
from paceline.sources.tables import table_path
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, get_physical_plan, collect_sorted_tuples


def write_tables(data_dir, documents, labels):
    tables = {
        "documents": make_arrow_table(f"{DOCUMENTS_SCHEMA}, n_chars long", documents),
        "labels": make_arrow_table("doc_id long, toxic int", labels),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = make_random_text(99, 90)
    texts = {
        i: make_random_text(i, 150) + " idiot" * (i < 5)
        for i in (*range(20), *range(30, 60))
    }
    texts |= {20: texts[10], 21: f"{texts[11]} and more", 22: passage}
    texts |= {
        23: f"{make_random_text(23, 150)}1{passage}",
        24: f"{passage}2{make_random_text(24, 150)}",
    }
    rows = [
        *((i, text, "xx", "a") for i, text in texts.items()),
        *make_edge_case_rows(),
    ]
    data_dir = write_tables(tmp_path, rows, [(i, int(i < 5)) for i in texts])

    docs = input_df = with_conflicting_columns(queries.read_input(spark, data_dir))
    snapshots = [Counter(row[:2] for row in rows)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        snapshots.append(Counter(collect_sorted_tuples(docs, "doc_id", "text")))
    raw, non_toxic, deduplicated, repeats_removed, mixed = snapshots
    assert {doc_id for doc_id, _ in raw - non_toxic} == {0, 1, 2, 3, 4}
    assert {doc_id for doc_id, _ in non_toxic - deduplicated} == {20, 21, 1000}
    assert {doc_id for doc_id, _ in deduplicated - repeats_removed} == {22, 23, 24}
    assert set(repeats_removed - deduplicated) == {
        (23, f"{make_random_text(23, 150)}1"),
        (24, f"2{make_random_text(24, 150)}"),
    }
    assert set(mixed) <= set(repeats_removed) and max(mixed.values()) == 2

    segments = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    packed = Counter(
        doc_id
        for (doc_id,) in collect_sorted_tuples(segments.where("start = 0"), "doc_id")
    )
    assert packed == Counter(doc_id for doc_id, _ in mixed.elements())


def test_removes_fifty_word_repeats_regardless_of_byte_length(spark):
    fifty_words = [f"ä{i}" for i in range(50)]
    short_passage = " ".join(f"b{i}" for i in range(49))
    texts = [
        f"one {' '.join(fifty_words)} two",
        "\n".join([*fifty_words, "three"]),
        f"{short_passage} x",
        f"y {short_passage}",
    ]
    result = corpus_pipeline.remove_repeats(
        spark, make_corpus(spark, [*texts, " " * 99]), ""
    )
    expected = ["one  two", "\nthree", *texts[2:], " " * 99]
    assert collect_sorted_tuples(result, "doc_id", "text") == list(enumerate(expected))


def test_materialize_limits_arrow_batch_size(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000)"
    )
    batch_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            materialize(texts.mapInArrow(measure_batch_sizes, "size long"), "sizes")
        )
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 3_000_000


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
        )
        == []
    )


@pytest.mark.parametrize(
    ("query", "unwanted"),
    [
        (queries.license_scan, "Python|Arrow|Pandas|RDD|Exchange"),
        (queries.quality_rules, "Python|Arrow|Pandas|RDD|Exchange"),
        (queries.source_mix, "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop"),
        (queries.prefix_token_counts, "Exchange"),
    ],
)
def test_physical_plans_avoid_expensive_operators(spark, small_tables, query, unwanted):
    assert not re.search(unwanted, get_physical_plan(query(spark, small_tables)))
