"""Term normalization and bigram collocation detection.

Variants of a term are grouped by *stem*: the lower-case form with any plural suffix (a trailing
"s", but not "ss") removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    log,
    struct,
    substring_index,
    when,
)

from paceline.functions.text import lower, extract_terms
from paceline.operators.skew import lookup_join
from paceline.posts.terms import without_stopwords
from paceline.scratch import materialize

COLLOCATION_THRESHOLD = 30.0

_STEM_KEYS = ["blog_id", "stem"]
_MIN_PROBABILITY = 1e-10


def merge_term_variants(term_counts: DataFrame) -> DataFrame:
    """Merge each blog's case variants and plurals under their most frequent spelling."""
    return _aggregate_by_stem(term_counts).drop("stem")


def count_terms_with_collocations(
    texts: DataFrame, stopwords: DataFrame, threshold: float = COLLOCATION_THRESHOLD
) -> DataFrame:
    """Count each blog's normalized terms, treating each collocation as a single term.

    Two adjacent words in a post, neither a stop word, form a collocation if their log-likelihood
    ratio (Dunning, 1993) exceeds ``threshold``. The collocation's count is then subtracted from
    the counts of both words. Unigrams have a null ``score``.
    """
    stem_counts = materialize(
        _aggregate_by_stem(_count_unigrams_and_bigrams(texts, stopwords))
    )
    is_bigram = col("stem").contains(" ")
    unigrams = stem_counts.where(~is_bigram)
    collocations = _find_collocations(stem_counts.where(is_bigram), unigrams, threshold)
    collocation_row = struct("stem", "n", "term", "score")
    null_fields = (lit(None).alias("term"), lit(None).alias("score"))
    unigram_decrements = (
        struct(col(stem_col).alias("stem"), (-col("n")).alias("n"), *null_fields)
        for stem_col in ("first", "second")
    )
    return (
        collocations.select(
            "blog_id", inline(array(collocation_row, *unigram_decrements))
        )
        .unionByName(unigrams, allowMissingColumns=True)
        .groupBy(*_STEM_KEYS)
        .agg(
            F.max("term").alias("term"),
            F.sum("n").alias("n"),
            F.max("score").alias("score"),
        )
        .where(col("n") > 0)
        .drop("stem")
    )


def likelihood_ratio(
    bigram_n: Column, first_n: Column, second_n: Column, total_n: Column
) -> Column:
    """Compute Dunning's log-likelihood ratio for the dependence between a bigram's two words."""

    def log_likelihood(successes: Column, trials: Column, prob: Column) -> Column:
        log_p, log_q = (
            log(greatest(p, lit(_MIN_PROBABILITY))) for p in (prob, 1 - prob)
        )
        return successes * log_p + (trials - successes) * log_q

    def add_log_ratio(acc: Column, counts: Column) -> Column:
        successes, trials = counts[0], counts[1]
        dependent_ll = log_likelihood(successes, trials, successes / trials)
        return (
            acc + dependent_ll - log_likelihood(successes, trials, second_n / total_n)
        )

    # Use F.aggregate: inlining the formula twice generates code too large for the JVM to compile.
    after_first = array(bigram_n, first_n)
    after_other = array(second_n - bigram_n, total_n - first_n)
    log_ratio = aggregate(array(after_first, after_other), lit(0.0), add_log_ratio)
    return when((first_n == total_n) | (second_n == total_n), 0.0).otherwise(
        2 * log_ratio
    )


def may_exceed_threshold(
    threshold: float, bigram_n: Column, first_n: Column, max_n: Column, total_n: Column
) -> Column:
    """Return false only if no second-word count up to ``max_n`` can score above ``threshold``.

    Positive association is strongest when the second word occurs only in the bigram, and negative
    association when it is the most frequent word. Each case has an upper bound that does not need
    the second word's count.
    """
    may_exceed_positive = 2 * bigram_n * (1 + log(total_n / first_n)) >= threshold
    may_exceed_negative = 2.0 * first_n * max_n >= threshold * (
        total_n - first_n - max_n
    )
    return may_exceed_positive | may_exceed_negative


def _find_collocations(
    bigrams: DataFrame, unigrams: DataFrame, threshold: float
) -> DataFrame:
    """Return bigrams whose ``score`` exceeds ``threshold``, with stems ``first`` and ``second``."""
    blog_totals = unigrams.groupBy("blog_id").agg(
        F.sum("n").alias("words"), F.max("n").alias("most")
    )
    unigram_counts = unigrams.select(*_STEM_KEYS, "n")
    first_counts = lookup_join(
        unigram_counts.toDF("blog_id", "first", "first_n"), blog_totals, ["blog_id"]
    )
    score = likelihood_ratio(*map(col, ("n", "first_n", "second_n", "words")))
    return (
        bigrams.withColumn("first", _stem(substring_index("stem", " ", 1)))
        .join(first_counts, ["blog_id", "first"])
        .where(
            may_exceed_threshold(
                threshold, *map(col, ("n", "first_n", "most", "words"))
            )
        )
        .withColumn("second", substring_index("stem", " ", -1))
        .join(
            unigram_counts.toDF("blog_id", "second", "second_n"), ["blog_id", "second"]
        )
        .withColumn("score", score)
        .where(col("score") > threshold)
    )


def _count_unigrams_and_bigrams(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count unigrams and space-separated bigrams in a single pass over the texts."""
    word, next_word = col("word"), col("follower")
    word_pairs = (
        texts.select("blog_id", extract_terms("text").alias("word"))
        .withColumn("follower", F.slice(word, 2, array_size(word)))
        .select("blog_id", inline(arrays_zip(word, next_word)))
    )
    stopword_lookup = stopwords.select(word.alias("stopword"))
    bigram = concat(word, lit(" "), next_word)
    has_bigram = next_word.isNotNull() & isnull("stopword")
    ngrams = when(has_bigram, array(word, bigram)).otherwise(array(word))
    return (
        without_stopwords(word_pairs, stopwords, "word")
        .join(stopword_lookup, lower(next_word) == col("stopword"), "left")
        .select("blog_id", explode(ngrams).alias("term"))
        .groupBy("blog_id", "term")
        .agg(count("*").alias("n"))
    )


def _aggregate_by_stem(term_counts: DataFrame) -> DataFrame:
    """Return the total count and most frequent spelling per blog and ``stem``, in one shuffle.

    If the blog uses the singular, each plural counts towards its spelling without the "s".
    Otherwise the word is not treated as a plural (e.g. "news") and its spellings are ranked as is.
    """
    term, lower_term = col("term"), lower("term")
    singular = when(_looks_plural(lower_term), _drop_last_char(term)).otherwise(term)
    top_singular = F.min(struct(-col("n"), "singular"))["singular"]
    canonical_term = when(F.max("in_use"), top_singular).otherwise(
        F.min("commonest")["term"]
    )
    return (
        term_counts.select("blog_id", _stem(lower_term).alias("stem"), term, "n")
        .repartition(*_STEM_KEYS)
        .groupBy(*_STEM_KEYS, singular.alias("singular"))
        .agg(
            F.min(struct(-col("n"), term)).alias("commonest"),
            F.sum("n").alias("n"),
            F.max(lower_term == col("stem")).alias("in_use"),
        )
        .groupBy(*_STEM_KEYS)
        .agg(canonical_term.alias("term"), F.sum("n").alias("n"))
    )


def _stem(lower_term: Column) -> Column:
    return when(_looks_plural(lower_term), _drop_last_char(lower_term)).otherwise(
        lower_term
    )


def _looks_plural(lower_term: Column) -> Column:
    return lower_term.endswith("s") & ~lower_term.endswith("ss")


def _drop_last_char(text: Column) -> Column:
    return left(text, length(text) - 1)
