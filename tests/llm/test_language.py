"""Tests for language identification. All sentences are synthetic."""

import math
from collections import Counter
from zlib import crc32

import pytest

from paceline.llm import queries
from paceline.llm.language import (
    MAX_LANGUAGES,
    NgramFeatures,
    fit_language_model,
    identify_languages,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


def extract_ngrams(text):
    padded = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[i : i + n] for w in padded for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_scores_match_reference_naive_bayes(spark):
    examples = [
        ("the hill", "en"),
        ("Then we rode", "en"),
        ("der Hügel", "de"),
        ("холм", "ru"),
    ]
    model = fit_language_model(
        make_df(spark, "text string, lang string", examples), smoothing=0.5
    )
    texts = ["he", "hü de", "ХОЛМЫ"]
    predicted = identify_languages(make_corpus(spark, texts), model)
    for text, (_, language, score) in zip(
        texts, collect_sorted_tuples(predicted, "doc_id", "lang_pred", "score")
    ):
        posteriors = {}
        for label, prior in Counter(label for _, label in examples).items():
            counts = Counter(
                extract_ngrams(" ".join(doc for doc, lang in examples if lang == label))
            )
            total = counts.total() + 0.5 * NgramFeatures().columns
            posteriors[label] = prior * math.prod(
                (counts[g] + 0.5) / total for g in extract_ngrams(text)
            )
        assert language == max(posteriors, key=posteriors.get)
        assert score == pytest.approx(
            posteriors[language] / sum(posteriors.values()), abs=1e-3
        )


def test_edge_case_rows_get_trained_language_or_undetermined(spark):
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*make_edge_case_rows(), (1, "12 ½ 🙂 !")])
    )
    predicted = identify_languages(documents, fit_language_model(documents)).toArrow()
    assert predicted["lang_pred"].to_pylist() == [
        *["xx"] * 4,
        *["und"] * 3,
        "xx",
        "und",
    ]
    assert predicted["score"].to_pylist() == [1, 1, 1, 1, 0, 0, 0, 1, 0]


@pytest.mark.parametrize(
    ("languages", "expected"), [("", ("und", 0)), ("ba", ("a", 0.5))]
)
def test_handles_empty_training_set_and_tied_languages(spark, languages, expected):
    model = fit_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "same", lang) for lang in languages])
    )
    predicted = identify_languages(make_corpus(spark, ["same"]), model)
    assert collect_sorted_tuples(predicted, "lang_pred", "score") == [expected]
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_fit_rejects_too_many_languages(spark):
    rows = [(i, "word", f"language {i}") for i in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError):
        fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows))


def test_accuracy_on_held_out_sample_documents(spark, tables):
    labels = {row["doc_id"]: row["lang"] for row in load_sample_rows(tables)}
    rows = collect_sorted_tuples(queries.language_id(spark, tables))
    assert [row[:2] for row in rows] == [
        (i, crc32(b"%d" % i) % 4 == 2) for i in sorted(labels)
    ]
    is_correct = [
        language == labels[doc_id] for doc_id, held_out, language, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
