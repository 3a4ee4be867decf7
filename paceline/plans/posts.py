"""Queries on blog posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paceline.functions.times import utc_midnight
from paceline.jobs import blogs
from paceline.jobs.term_counts import TermCounts
from paceline.posts import cadence, extract, phrases, terms, topics
from paceline.scratch import materialize, new_scratch_path
from paceline.sources.blog_api import get_post_headers
from paceline.sources.blog_store import read_corpus, write_corpus
from paceline.sources.stopwords import parse_stopwords
from paceline.sources.tables import read_table


def post_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read one header per post from the listings."""
    return get_post_headers(read_table(spark, tables, "post_listings"))


def latest_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each blog's 100 most recent posts."""
    return extract.get_latest_posts(post_scan(spark, tables))


def stopword_list(spark: SparkSession, tables: str) -> DataFrame:
    """Combine the stop-word files into one list."""
    return parse_stopwords(read_table(spark, tables, "stopword_files"))


def post_text(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each post to a single line of plain text."""
    return extract.extract_post_texts(_read_latest_bodies(spark, tables))


def post_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens in each post, including punctuation."""
    return extract.word_counts(post_text(spark, tables))


def treebank_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the sentences and Treebank tokens in each post."""
    return extract.treebank_counts(post_text(spark, tables))


def blog_post_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus and the post statistics, and return the statistics."""
    input_dfs = (
        read_table(spark, tables, name) for name in ("post_listings", "post_bodies")
    )
    return blogs.extract(
        *input_dfs, new_scratch_path(spark, "blogs"), whole_platform=True
    )


def corpus_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write the listed posts as a plain-text corpus and read it back."""
    corpus_path = new_scratch_path(spark, "corpus")
    write_corpus(_load_posts(spark, tables), corpus_path, whole_platform=True)
    return read_corpus(spark, corpus_path)


def post_length_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return each blog's word counts, ordered by post number."""
    return cadence.length_series(
        materialize(_load_posts(spark, tables).drop("text", "published"))
    )


def weekly_post_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each blog's posts per week, including weeks with no posts."""
    return cadence.weekly_counts(_load_posts(spark, tables))


def blog_cadence(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each blog's writing habits."""
    return cadence.summarize_writing_habits(_load_posts(spark, tables))


def term_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each post into terms, preserving their order."""
    return terms.term_tokens(post_text(spark, tables))


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Count each blog's terms, excluding stop words."""
    return terms.term_frequencies(
        post_text(spark, tables), stopword_list(spark, tables)
    )


def term_folding(spark: SparkSession, tables: str) -> DataFrame:
    """Count each blog's terms with case variants and plurals merged."""
    return phrases.merge_term_variants(term_frequencies(spark, tables))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Count each blog's terms, treating bigram collocations as single terms."""
    return phrases.count_terms_with_collocations(
        post_text(spark, tables), stopword_list(spark, tables)
    )


def blog_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 50 weighted terms for each blog's word cloud, without writing a corpus."""
    counts_df = phrases.count_terms_with_collocations(
        _load_posts(spark, tables), stopword_list(spark, tables)
    )
    return terms.top_terms(counts_df)


def monthly_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Track each blog's ten most frequent terms by month."""
    return terms.monthly_top_terms(
        _load_posts(spark, tables), stopword_list(spark, tables)
    )


def distinctive_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the terms that distinguish each blog from the others."""
    return terms.distinctive_terms(
        post_text(spark, tables), stopword_list(spark, tables)
    )


def top_terms_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the 50 commonest terms of the whole platform."""
    return terms.platform_top_terms(
        post_text(spark, tables), stopword_list(spark, tables)
    )


def post_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a topic model to all posts and compute each blog's topic distribution."""
    return topics.blog_topics(post_text(spark, tables), stopword_list(spark, tables))


def term_count_refresh(
    spark: SparkSession, tables: str, since: str = "2022-01-01"
) -> DataFrame:
    """Compare stored term counts before and after an incremental refresh from ``since`` onwards."""
    fetches_df = read_table(spark, tables, "post_bodies")
    is_recent = col("fetched_at") >= utc_midnight(since)
    store = TermCounts(
        spark, new_scratch_path(spark, "term-counts"), stopword_list(spark, tables)
    )
    before = store.refresh(fetches_df.where(~is_recent))
    after = store.refresh(fetches_df.where(is_recent))
    return store.side_by_side(before, after)


def _read_latest_bodies(spark: SparkSession, tables: str) -> DataFrame:
    return extract.get_latest_bodies(read_table(spark, tables, "post_bodies"))


def _load_posts(spark: SparkSession, tables: str) -> DataFrame:
    return extract.extract_posts(
        post_scan(spark, tables), _read_latest_bodies(spark, tables)
    )
