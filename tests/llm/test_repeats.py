import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paceline.llm import queries
from paceline.llm.batches import lengths_to_offsets
from paceline.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from paceline.llm.suffix_array import find_repeated_windows, suffix_array
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


def iter_sliding_windows(sequence, length):
    return (
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    )


def reference_repeats(texts, length):
    """Yield each text's removed spans and remaining bytes by counting all byte windows."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window for text in texts for window in iter_sliding_windows(text, length)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(iter_sliding_windows(text, length)):
            if counts[window] > 1:
                repeat_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield spans.tolist(), np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()


def reference_passages(texts, length):
    """Yield the byte spans of each text's repeated passages by counting all word n-grams."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window
        for text in texts
        for window in iter_sliding_windows(tuple(text.split()), length)
    )
    for text in texts:
        repeat_mask = np.zeros(len(text), bool)
        words = list(re.finditer(rb"\S+", text))
        for start, window in enumerate(
            iter_sliding_windows(tuple(text.split()), length)
        ):
            if counts[window] > 1:
                repeat_mask[words[start].start() : words[start + length - 1].end()] = (
                    True
                )
        yield np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False)).reshape(
            -1, 2
        ).tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(1, 4),
    st.lists(st.integers(0, 9)),
)
def test_suffix_array_matches_sorted_suffixes(pattern, repetitions, tail):
    symbols = pattern * repetitions + tail
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@pytest.mark.parametrize("length", [4, 5, 9, 14, 16, 40])
def test_repeated_windows_match_brute_force(length):
    rng = random.Random(length)
    for _ in range(40):
        parts = [
            bytes(rng.choices(b"\0ab", k=rng.randint(1, length))) for _ in range(4)
        ]
        texts = [b"".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5)]
        offsets = lengths_to_offsets([len(text) for text in texts])
        window_by_position = {
            offset + start: window
            for offset, text in zip(offsets, texts)
            for start, window in enumerate(iter_sliding_windows(text, length))
        }
        counts = Counter(window_by_position.values())
        actual = find_repeated_windows(
            np.frombuffer(b"".join(texts), np.uint8), offsets, length
        )
        assert actual.tolist() == [
            position
            for position, window in window_by_position.items()
            if counts[window] > 1
        ]


@pytest.mark.parametrize("limit", [400_000, 2000])
def test_repeats_match_brute_force_with_edge_case_rows_and_skewed_anchors(spark, limit):
    passage = make_random_text(1, 100)
    boundary_text = make_random_text(2, 100).replace("ä", "y")
    texts = [
        *(
            f"{make_random_text(10 + i, 30)}{passage[i % 7 :]}{make_random_text(50 + i, i)}"
            for i in range(30)
        ),
        *(
            f"{marker}{boundary_text[:400]}{marker} {marker}{boundary_text[::-1][:399]}{marker}"
            for marker in "12"
        ),
        f"{make_random_text(3, 80)} in between {make_random_text(3, 80)}",
        *("x" * 400, "y" * 401, "tick tock " * 700),
        *(
            make_random_text(4, 80)[:300],
            make_random_text(4, 80)[300:],
            make_random_text(4, 80),
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    documents = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    actual = (
        find_repeats(documents, RepeatSettings(max_anchor_bytes=limit))
        .toArrow()
        .to_pylist()
    )
    assert Counter(row["text"] for row in actual) == Counter(row[1] for row in rows)
    for row, (spans, kept_bytes) in zip(
        actual, reference_repeats([row["text"] for row in actual], 400)
    ):
        assert [list(span.values()) for span in row["removed"]] == spans
        assert row["kept_bytes"] == kept_bytes
    for row, spans in zip(
        actual, reference_passages([row["text"] for row in actual], 50)
    ):
        assert [list(span.values()) for span in row["passages"]] == spans


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    texts = ["oneä 0123456789 éa", "twoĤ 0123456789 èb", " 0123456789 ", None, ""]
    documents = with_conflicting_columns(make_corpus(spark, texts))
    result = remove_repeats(documents, RepeatSettings(min_bytes=10))
    assert result.dtypes == documents.dtypes
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        (0, "onea"),
        (1, "twob"),
        (3, None),
        (4, ""),
    ]


def test_sample_digests_match_brute_force(spark, small_tables):
    rows = load_sample_rows(small_tables)
    expected = []
    texts = [row["text"] for row in rows]
    passage_sizes = (
        sum(end - start for start, end in spans)
        for spans in reference_passages(texts, 50)
    )
    for row, (spans, kept_bytes), passage_size in zip(
        rows, reference_repeats(texts, 400), passage_sizes
    ):
        size = len(row["text"].encode())
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (
                row["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                digest,
                passage_size,
            )
        )
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, small_tables)
    ) == sorted(expected)
