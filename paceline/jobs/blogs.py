"""Jobs that extract blog posts into a corpus and statistics, and report on the saved data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.functions.text import word_count
from paceline.functions.treebank import treebank_word_count
from paceline.jobs.outputs import quarantine, run_concurrently, save
from paceline.posts.cadence import length_series, weekly_counts
from paceline.posts.extract import get_latest_bodies, extract_posts
from paceline.posts.phrases import count_terms_with_collocations
from paceline.posts.terms import top_terms
from paceline.scratch import materialize
from paceline.sources.blog_api import get_post_headers
from paceline.sources.blog_store import (
    read_corpus,
    read_post_stats,
    write_corpus,
    write_post_stats,
)
from paceline.sources.stopwords import read_stopwords


def extract(
    listings: DataFrame,
    bodies: DataFrame,
    output_dir: str,
    *,
    whole_platform: bool = False,
    treebank: bool = False,
) -> DataFrame:
    """Overwrite the input blogs in ``corpus`` and ``stats``, and return the full statistics table.

    All tables are written under ``output_dir``. Failed or malformed listings go to ``quarantine``.
    With ``whole_platform``, the input is a full snapshot of all blogs and overwrites the entire
    output. With ``treebank``, words are counted with the slower Treebank tokenizer.
    """
    spark = listings.sparkSession
    count_words = treebank_word_count if treebank else word_count
    posts = materialize(
        extract_posts(
            get_post_headers(listings), get_latest_bodies(bodies), count_words
        )
    )
    run_concurrently(
        spark,
        lambda: write_corpus(
            posts, f"{output_dir}/corpus", whole_platform=whole_platform
        ),
        lambda: write_post_stats(
            posts, f"{output_dir}/stats", whole_platform=whole_platform
        ),
        lambda: quarantine(listings, "listing_id", f"{output_dir}/quarantine"),
    )
    return read_post_stats(spark, f"{output_dir}/stats")


def report(
    spark: SparkSession,
    stats_path: str,
    corpus_path: str,
    stopwords_dir: str | None,
    output_dir: str,
    num_top_terms: int = 50,
) -> DataFrame:
    """Write ``post_lengths``, ``weekly_posts`` and ``top_terms``, and return ``top_terms``."""
    stats = read_post_stats(spark, stats_path)
    corpus = read_corpus(spark, corpus_path)
    stopwords = read_stopwords(spark, stopwords_dir)
    top_terms_df, *_ = run_concurrently(
        spark,
        lambda: save(
            top_terms(count_terms_with_collocations(corpus, stopwords), num_top_terms),
            f"{output_dir}/top_terms",
        ),
        lambda: save(length_series(stats), f"{output_dir}/post_lengths"),
        lambda: save(weekly_counts(stats), f"{output_dir}/weekly_posts"),
    )
    return top_terms_df
