from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from paceline.llm import queries
from paceline.llm.packing import assemble_sequences, pack_documents
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples

# Synthetic texts with special tokens, unusual whitespace, combining marks and casing edge cases.
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "e\u0301 \u0301x\xa0y\x1cz",
    "ΟΔΟΣ İ it's 's\0🙂 Ab. c",
]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_contiguous_sequences(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows()]
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).repartition(3)
    segments = pack_documents(
        documents, queries.tokenizer_path(name), 2, sequence_length=100
    )
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )
    position, restored = 0, []
    for (
        sequence_id,
        offset,
        doc_id,
        start,
        length,
        doc_tokens,
        ids,
    ) in collect_sorted_tuples(segments, *columns):
        assert (sequence_id, offset) == divmod(
            position, 100
        ) and 0 < length <= 100 - offset
        position += length
        if start == 0:
            restored.append((doc_id, doc_tokens, []))
        assert (doc_id, start) == (restored[-1][0], len(restored[-1][2]))
        restored[-1][2].extend(np.frombuffer(ids, "<u4").tolist())
    expected = zip(rows, reference_token_ids(name, [row[1] for row in rows]))
    assert Counter((doc_id, n, tuple(ids)) for doc_id, n, ids in restored) == Counter(
        (row[0], len(ids), ids) for row, ids in expected
    )


@pytest.mark.parametrize(
    ("documents", "last"), [(10, [2, 2]), (11, [2, 2, 2, 7, 7, 7, 7, 7])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    path = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    segments = pack_documents(
        make_corpus(spark, [""] * documents), path, 2, sequence_length=8
    )
    sequences = collect_sorted_tuples(
        assemble_sequences(segments, 7, sequence_length=8), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences] == [
        [2] * 8,
        last,
    ]


def test_sample_checksums_match_reference_tokenizer(spark, small_tables):
    texts = {row["doc_id"]: row["text"] for row in load_sample_rows(small_tables)}
    token_ids = dict(
        zip(texts, reference_token_ids(queries.PACKING_TOKENIZER, texts.values()))
    )
    segments = collect_sorted_tuples(queries.sequence_packing(spark, small_tables))
    assert sum(segment[2] for segment in segments) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, *_ in segments:
        assert checksum == crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
