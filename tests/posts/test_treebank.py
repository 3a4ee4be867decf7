"""Check Treebank counts of the sample posts against a word-by-word reference implementation."""

from functools import cache

import regex
from pyspark.ml.feature import StopWordsRemover

from paceline.functions.treebank import ABBREVIATIONS, CONTRACTIONS, SENTENCE_STARTERS
from paceline.plans import posts
from tests.support import collect_sorted_tuples

CLOSING_PUNCTUATION = "])}>\"'»”’"
PUNCTUATION_PATTERN = (
    r"""(\.{2,}|--|''|`+|[;@#$%&?!*()\[\]{}<>"«»“”‘’„]|[:,](?![0-9]))"""
)


def ends_sentence(word, next_token, capitalized_stopwords):
    stripped = word.rstrip(CLOSING_PUNCTUATION)
    if not word.endswith(".") or word.endswith(".."):
        return stripped.endswith(("?", "!", ".")) and not stripped.endswith("..")
    stem = regex.search(r"[\p{L}\p{N}_.']*$", word[:-1]).group()
    next_word = regex.match(r"\p{L}\.|\p{L}*", next_token).group()
    if stem.lower() in ABBREVIATIONS:
        return next_word in SENTENCE_STARTERS
    if len(stem) == 1 and stem.isalpha():
        return next_word in {"", *SENTENCE_STARTERS, *capitalized_stopwords}
    return not (regex.fullmatch(r"[0-9][0-9.]*", stem) and next_token[0].islower())


@cache
def count_tokens(word, is_last):
    stripped = word.rstrip(CLOSING_PUNCTUATION)
    if is_last and stripped.endswith(".") and not stripped.endswith(".."):
        word = f"{stripped[:-1]} . {word[len(stripped) :]}"
    for first, second in CONTRACTIONS:
        word = regex.sub(rf"(?i)(?<!\w){first}{second}\b", " two words ", word)
    count = 0
    for token in regex.sub(PUNCTUATION_PATTERN, r" \1 ", word).split():
        stem = token.removesuffix("'") if token.strip("'") else token
        has_clitic = regex.search(r"[^']('[smd]|'ll|'re|'ve|n't)$", stem.lower())
        has_quoted_letter = regex.search(r"'[^\Wmtsdn]\b", stem.lower())
        count += 1 + (stem != token) + bool(has_clitic) + bool(has_quoted_letter)
    return count


def test_treebank_counts_match_reference_implementation(spark, tables):
    capitalized_stopwords = {
        word.capitalize() for word in StopWordsRemover.loadDefaultStopWords("english")
    }
    expected = []
    for post_id, blog_id, text in collect_sorted_tuples(posts.post_text(spark, tables)):
        words = text.split()
        sentence_end_flags = [
            ends_sentence(*pair, capitalized_stopwords)
            for pair in zip(words, words[1:])
        ] + [bool(words)]
        expected.append(
            (
                post_id,
                blog_id,
                sum(sentence_end_flags),
                sum(map(count_tokens, words, sentence_end_flags)),
            )
        )
    assert collect_sorted_tuples(posts.treebank_word_counts(spark, tables)) == expected
