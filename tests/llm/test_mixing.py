import random
from collections import Counter

import pytest

from paceline.llm import queries
from paceline.llm.mixing import (
    MixSettings,
    apportion,
    mix_documents,
    plan_mix,
    compute_shard_quotas,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_df, settings, to_pandas, collect_sorted_tuples


def reference_apportionment(votes, house_size):
    seats = [0] * len(votes)
    for _ in range(house_size):
        seats[max(range(len(votes)), key=lambda i: votes[i] / (2 * seats[i] + 1))] += 1
    return seats


def reference_targets(sizes, weights, volume, max_epochs):
    capped = set()
    while True:
        remaining = volume * sum(sizes) - sum(max_epochs * sizes[i] for i in capped)
        scale = remaining / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        over_cap = {
            i
            for i, weight in enumerate(weights)
            if weight * scale > max_epochs * sizes[i]
        }
        if over_cap <= capped:
            return [
                min(weight * scale, max_epochs * size)
                for weight, size in zip(weights, sizes)
            ]
        capped |= over_cap


def test_apportion_matches_sequential_sainte_lague(spark):
    rng = random.Random(0)
    cases = [
        (
            [1.0, *rng.choices([0.0, 1.0, 3.0, 7.5, 200.0], k=rng.randrange(8))],
            rng.randrange(60),
        )
        for _ in range(200)
    ]
    rows = [
        (case_id, i, v, n)
        for case_id, (votes, n) in enumerate(cases)
        for i, v in enumerate(votes)
    ]
    seats_df = apportion(
        make_df(spark, "house int, rank int, votes double, house_size long", rows)
    )
    assert [n for *_, n in collect_sorted_tuples(seats_df)] == [
        n for case in cases for n in reference_apportionment(*case)
    ]


def test_shard_quotas_approximate_mix_in_whole_blocks(spark):
    targets = make_df(
        spark, "rank int, target double", [(0, 500.0), (1, 300.0), (2, 100.0)]
    )
    quotas = compute_shard_quotas(targets, MixSettings(block_words=100, shards=3))
    assert [
        n for *_, n in collect_sorted_tuples(quotas, "shard", "rank", "blocks")
    ] == [2, 1, 0, 1, 1, 1, 2, 1, 0]


def test_mix_plan_with_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [(i, make_random_text(i, 40), None, "é") for i in range(2, 99)]
    rows += [*make_edge_case_rows(), (1, None, None, "Z")]
    documents = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    options = MixSettings(volume=0.1, max_epochs=2, block_words=8, buckets=4)
    columns = ("source", "doc_id", "size", "source_size", "taken", "target")
    plan = collect_sorted_tuples(plan_mix(documents, (3, 1, 2), options), *columns)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_sorted_tuples(
                plan_mix(documents.repartition(5), (3, 1, 2), options), *columns
            )
            == plan
        )
    assert len(plan) == len(rows) and all(
        taken <= 2 * size for _, _, size, _, taken, _ in plan
    )
    sizes = {"Z": 0, "a": 270, "b": 60_000, "é": 97 * 40, None: 90}
    for source, target in zip(
        sizes, reference_targets([*sizes.values()], [3, 1, 2, 3, 1], 0.1, 2)
    ):
        source_rows = [row for row in plan if row[0] == source]
        assert all(
            (row[3], row[5]) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row[4] for row in source_rows) == pytest.approx(target, abs=8)


def test_mix_upsamples_whole_documents_and_excludes_unlisted_sources(spark):
    sources = ["small"] * 2 + [None] * 20 + ["unnamed"] * 2
    rows = [
        (i, make_random_text(i, 10), None, source) for i, source in enumerate(sources)
    ]
    documents = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    options = MixSettings(volume=0.55, max_epochs=2, block_words=1)
    mixed_df = mix_documents(documents, {"small": 1, None: 1}, options)
    assert mixed_df.dtypes == documents.dtypes
    row_counts = Counter(
        collect_sorted_tuples(mixed_df, "doc_id", "text", "lang", "source")
    )
    assert set(row_counts) <= set(rows)
    by_source = Counter((row[3], count) for row, count in row_counts.items())
    assert by_source == {("small", 2): 2, (None, 1): 9}


def test_sample_source_totals_are_within_one_block_of_targets(spark, tables):
    plan = to_pandas(queries.source_mix(spark, tables))
    sources = plan.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    targets = reference_targets(
        list(sources["size"]), ([3, 1, 2] * 99)[: len(sources)], 1.5, 2
    )
    assert list(sources.target) == pytest.approx(targets)
    assert list(sources.taken) == pytest.approx(
        targets, abs=queries.MIX_SETTINGS.block_words
    )
