"""Test text extraction, collocations, cadence, ranking and topics on synthetic posts."""

import random
from html.parser import HTMLParser
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col

from paceline.plans import posts
from paceline.posts import cadence, phrases
from paceline.posts.extract import get_latest_bodies, get_latest_posts
from paceline.sources.blog_store import POST_STATS_SCHEMA
from paceline.sources.tables import read_table
from tests.support import make_df, to_pandas, collect_sorted_tuples

TEXTS_SCHEMA = "post_id long, blog_id long, text string"


@pytest.fixture
def stopwords(spark):
    return make_df(spark, "word string", [("the",), (" run",)])


def make_single_blog_df(spark, *texts):
    return make_df(spark, TEXTS_SCHEMA, [(i, 1, text) for i, text in enumerate(texts)])


class VisibleTextParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.words = []
        self.feed(markup or "")
        self.close()

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.words += data.split()


def test_extracted_text_matches_html_parser(spark, tables):
    bodies = collect_sorted_tuples(
        get_latest_bodies(read_table(spark, tables, "post_bodies")), "post_id", "html"
    )
    expected = [
        (post_id, " ".join(VisibleTextParser(markup).words))
        for post_id, markup in bodies
    ]
    assert (
        collect_sorted_tuples(posts.post_text(spark, tables), "post_id", "text")
        == expected
    )


def test_collocation_counts_are_subtracted_from_unigram_counts(spark, stopwords):
    filler = " ".join(f"w{i}" for i in range(400))
    repeated_texts = [
        "Power meters",
        "power meter",
        "power meter",
        "bye bye",
        "up the hill",
        "end",
        "start",
    ]
    blog_df = make_single_blog_df(spark, filler, "powers", "bye", *repeated_texts * 8)
    terms_df = phrases.count_terms_with_collocations(blog_df, stopwords).where(
        "term NOT LIKE 'w%'"
    )
    assert dict(collect_sorted_tuples(terms_df.where("score > 30"), "term", "n")) == {
        "power meter": 24,
        "bye bye": 8,
    }
    assert dict(
        collect_sorted_tuples(terms_df.where("score IS NULL"), "term", "n")
    ) == {
        "power": 1,
        "bye": 1,
        **dict.fromkeys(["up", "hill", "end", "start"], 8),
    }


@pytest.mark.parametrize("threshold", [0.0, 5.0, 30.0])
def test_prefilter_keeps_all_bigrams_above_threshold(spark, threshold):
    counts = (1, 2, 3, 7, 40, 99, 100, 2_000, 90_000, 3 * 10**10)
    rows = [
        (pair_count, first_count, second_count, total_words)
        for pair_count, first_count, second_count, total_words in product(
            counts, repeat=4
        )
        if pair_count <= min(first_count, second_count)
        and max(first_count, second_count) <= total_words
    ]
    cases_df = make_df(spark, "pair long, first long, second long, words long", rows)
    columns = [col(name) for name in cases_df.columns]
    pruned_df = cases_df.where(~phrases.may_exceed_threshold(threshold, *columns))
    scores = [
        score
        for (score,) in pruned_df.select(phrases.likelihood_ratio(*columns)).collect()
    ]
    assert all(score <= threshold for score in scores)
    assert scores or not threshold


def test_blog_with_one_distinct_word_has_no_collocations(spark, stopwords):
    assert collect_sorted_tuples(
        phrases.count_terms_with_collocations(
            make_single_blog_df(spark, "go " * 99), stopwords
        )
    ) == [(1, "go", 99, None)]


def test_weekly_counts_match_pandas(spark):
    timestamps = [
        "2020-06-01T00:00:00Z",
        "2020-06-01T23:59:59Z",
        "2020-06-01T20:00:00-07:00",
        "2020-06-23T08:00:00+02:00",
    ]
    stats_df = make_df(
        spark,
        POST_STATS_SCHEMA,
        [(1, i, "001", t, 5) for i, t in enumerate([*timestamps, "?"])],
    )
    expected = (
        pd.Series(1, pd.to_datetime(timestamps, utc=True)).resample("W-MON").count()
    )
    assert collect_sorted_tuples(cadence.weekly_counts(stats_df)) == [
        (1, week.date(), n) for week, n in expected.items()
    ]


@pytest.mark.usefixtures("either_plan")
def test_latest_posts_without_limit_ranks_all_posts(spark, tables):
    headers_df = posts.post_scan(spark, tables)
    ranked_posts = collect_sorted_tuples(get_latest_posts(headers_df, None))
    assert len(ranked_posts) == headers_df.count()
    assert [post for post in ranked_posts if post[1] <= 100] == collect_sorted_tuples(
        get_latest_posts(headers_df)
    )


def test_topic_shares_sum_to_one_per_blog_and_topics_are_distinct(spark, tables):
    topic_shares = to_pandas(posts.post_topics(spark, tables))
    assert set(topic_shares.blog_id) == set(
        to_pandas(posts.term_frequencies(spark, tables)).blog_id
    )
    assert topic_shares.groupby("blog_id").share.sum().between(0.999, 1.001).all()
    assert topic_shares.leading_terms.nunique() == topic_shares.topic.nunique() == 8
