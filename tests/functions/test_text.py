"""Tests for the text functions. All sentences are synthetic."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join

from paceline.functions.text import lower, extract_terms, word_count
from paceline.functions.treebank import (
    split_sentences,
    tokenize_treebank,
    treebank_word_count,
)
from tests.support import assert_expression_cases, evaluate_expression

EDGE_CASE_TEXTS = st.lists(
    st.text("sSt1٣_é'’-., \N{COMBINING ACUTE ACCENT}🙂"), min_size=200, max_size=200
)


def test_word_counts_include_punctuation(spark):
    cases = {
        "Hello, world!": 4,
        "It's 1,000 m.": 5,
        "well-known... no--yes": 5,
        "'twas": 2,
        "": 0,
    }
    assert_expression_cases(spark, word_count("text"), cases)


def test_extract_terms_drops_numbers_and_possessives(spark):
    cases = {
        "Ann's 12 dogs' 3rd 90's don't X'S's well-fed": [
            "Ann",
            "dogs'",
            "3rd",
            "don't",
            "X'S",
            "well",
            "fed",
        ]
    }
    assert_expression_cases(spark, extract_terms("text"), cases)


@settings(max_examples=5, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_extract_terms_matches_reference_implementation(spark, texts):
    def reference_terms(text):
        candidates = regex.findall(r"[\p{L}\p{N}_][\p{L}\p{N}_']*", text)
        stripped = (regex.sub(r"'[sS]$", "", candidate) for candidate in candidates)
        return [term for term in stripped if not term.isdecimal()]

    assert evaluate_expression(
        spark, extract_terms("text"), "text string", texts
    ) == list(map(reference_terms, texts))


def test_lower_follows_unicode_case_mapping(spark):
    words = ["TITLE", "İZMİR", "ΟΔΟΣ", "Straße", "БЕГ"]
    assert_expression_cases(
        spark, lower("text"), {word: word.lower() for word in words}
    )


def test_sentences_are_not_split_at_abbreviations_initials_or_ordinals(spark):
    cases = {
        "Mr. J. Doe came 3. overall. Wow! Did he?": "Mr. J. Doe came 3. overall.\nWow!\nDid he?",
        'He left at 5 p.m. The "end." Wait... no': 'He left at 5 p.m.\nThe "end."\nWait... no',
    }
    assert_expression_cases(spark, split_sentences("text"), cases)


def test_treebank_tokenization(spark):
    cases = {
        "Gels cost $3.88 (about 3,36 euros) in St. Ives. Buy two.": (
            "Gels cost $ 3.88 ( about 3,36 euros ) in St. Ives . Buy two ."
        ),
        "They'll say I can't, but I cannot; we're gonna win!": (
            "They 'll say I ca n't , but I can not ; we 're gon na win !"
        ),
        "\"Ann's well-fed dogs' bowls\" -- at 10:30... 50%": (
            "\" Ann 's well-fed dogs ' bowls \" -- at 10:30 ... 50 %"
        ),
        "It’s R&D": "It ’ s R & D",
        "": "",
    }
    assert_expression_cases(
        spark, array_join(tokenize_treebank(split_sentences("text")), " "), cases
    )


def test_treebank_word_count_matches_manual_counts(spark):
    # Each parenthesized sum is one sentence: its words, plus its punctuation and split clitics.
    cases = {
        "We left at dawn. The road was wet, but we didn't mind.": (4 + 1) + (8 + 3),
        "Dr. Lee's bike weighs 7.5 kg; mine doesn't. Isn't that unfair?": (8 + 4)
        + (3 + 2),
        'She said, "I\'ll win." Then she won (by 2 s).': (4 + 5) + (6 + 3),
        "A well-known climb: 1,200 m at 8%. You cannot rest there!": (7 + 3) + (4 + 2),
    }
    assert_expression_cases(spark, treebank_word_count("text"), cases)
