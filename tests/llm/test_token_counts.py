import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from paceline.llm import queries
from paceline.llm.token_counts import (
    PrefixCounter,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return queries.tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def count(model):
    tokenizer = SentencePieceProcessor(model_file=model)
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_counts_match_sentencepiece_on_random_texts(model, count):
    fragments = [
        *"aaeenrst  \n\t\r\0.-=▁ä日本🙂\U00013000",
        "the",
        "tion",
        "<s>",
        "    ",
        "ство",
        "19",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    texts += [character * 70 for character in " a=-.*"]
    prefix_counts = PrefixCounter(Path(model).read_bytes()).tables(texts).to_pylist()
    assert prefix_counts == [
        [count(text[:n]) for n in range(len(text) + 1)] for text in texts
    ]


def test_counts_all_tokens_in_edge_case_rows_and_long_text_without_whitespace(
    spark, model, count
):
    rows = [(1, "ab" * 50_000), *make_edge_case_rows()]
    result = with_prefix_counts(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)), model
    )
    assert result.toArrow()["n_tokens"].to_pylist() == [count(row[1]) for row in rows]
    assert (
        collect_sorted_tuples(
            with_prefix_counts(make_corpus(spark, []), model), "n_tokens"
        )
        == []
    )


@pytest.mark.parametrize("budget", [0, 1, 3])
def test_truncation_keeps_longest_prefix_with_non_monotonic_counts(
    spark, model, count, budget
):
    texts = ["information about everything else", "🙂🙂", "a", ""]
    truncated = truncate_to_budget(
        with_prefix_counts(make_corpus(spark, [*texts, None]), model), budget
    )
    longest_prefixes = [
        max(t[:n] for n in range(len(t) + 1) if count(t[:n]) <= budget) for t in texts
    ]
    assert collect_sorted_tuples(truncated, "doc_id", "text", "n_tokens") == [
        (doc_id, text, count(text))
        for doc_id, text in enumerate([*longest_prefixes, None])
    ]


def test_sample_token_counts_match_sentencepiece(spark, small_tables, count):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows(small_tables)}
    rows = collect_sorted_tuples(queries.prefix_token_counts(spark, small_tables))
    assert [row[:4] for row in rows] == [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in sorted(texts.items())
    ]
    assert all(
        count(texts[doc_id][:prefix_length]) <= 4096
        for doc_id, *_, prefix_length in rows
    )
