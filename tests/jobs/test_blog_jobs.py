"""Tests for the blog jobs. All posts are synthetic."""

import pytest

from paceline.jobs import blogs
from paceline.jobs.term_counts import TermCounts
from paceline.sources.blog_store import read_corpus
from tests.samples import make_post_body, make_listing
from tests.support import make_df, stop_before_commit, collect_sorted_tuples

MONDAY = "2020-06-01T10:00:00Z"
TWO_WEEKS_ON = "2020-06-15T10:00:00Z"


def run_extract(spark, bodies, output_dir, **options):
    headers = [
        ("p1", "🙂🙂🙂🙂", MONDAY),
        ("p2", "7", TWO_WEEKS_ON),
        ("p3", None, None),
    ]
    listings = make_df(
        spark,
        "post_listings",
        [make_listing(1, headers), make_listing(2, [], status=503)],
    )
    return blogs.extract(
        listings, make_df(spark, "post_bodies", bodies), str(output_dir), **options
    )


def test_extract_and_report_end_to_end(spark, tmp_path):
    bodies = [
        make_post_body(1, "outdated"),
        make_post_body(1, "<p>The hills, the Hill\nand cake</p>", fetched=1),
        make_post_body(2, "hill<br>update"),
        make_post_body(3, None),
        make_post_body(4, "never listed"),
    ]
    stats = run_extract(spark, bodies, tmp_path)
    assert collect_sorted_tuples(stats, "post_id", "num", "wc") == [
        (1, "🙂🙂🙂", 7),
        (2, "7", 2),
        (3, None, 0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "reason"
    ) == [("http_error",)]

    (tmp_path / "stop").mkdir()
    (tmp_path / "stop" / "mine.txt").write_text("UPDATE")
    word_cloud = blogs.report(
        spark, *(f"{tmp_path}/{name}" for name in ("stats", "corpus", "stop", "out"))
    )
    assert collect_sorted_tuples(word_cloud) == [
        (1, 1, "hill", 3, 1.0),
        (1, 2, "cake", 1, 1 / 3),
    ]
    post_lengths, weekly_posts = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("post_lengths", "weekly_posts")
    )
    assert collect_sorted_tuples(post_lengths, "position", "post_id") == [
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert [count for _, _, count in collect_sorted_tuples(weekly_posts)] == [1, 0, 1]


@pytest.mark.parametrize(
    ("options", "left_over"),
    [({"whole_platform": True}, []), ({}, [(3, 2, "other blog")])],
)
def test_rerun_overwrites_corpus(spark, tmp_path, options, left_over):
    initial_bodies = [
        make_post_body(1, "old"),
        make_post_body(2, "withdrawn"),
        make_post_body(3, "other blog", blog_id=2),
    ]
    run_extract(spark, initial_bodies, tmp_path, **options)
    stats = run_extract(spark, [make_post_body(1, "new")], tmp_path, **options)
    assert collect_sorted_tuples(read_corpus(spark, f"{tmp_path}/corpus")) == [
        (1, 1, "new"),
        *left_over,
    ]
    assert stats.count() == 1 + len(left_over)


def test_saves_treebank_counts_and_rejects_partial_overwrite_of_whole_platform(
    spark, tmp_path
):
    stats = run_extract(
        spark,
        [make_post_body(1, "I cannot")],
        tmp_path,
        whole_platform=True,
        treebank=True,
    )
    with pytest.raises(ValueError, match="whole platform"):
        run_extract(spark, [make_post_body(2, "more", blog_id=2)], tmp_path)
    assert collect_sorted_tuples(stats, "wc") == [(3,)]


def test_term_counts_apply_edits_after_interrupted_commit(spark, tmp_path):
    store = TermCounts(spark, str(tmp_path), make_df(spark, "word string", [("the",)]))
    store.refresh(
        make_df(
            spark,
            "post_bodies",
            [
                make_post_body(1, "The hill Hill cake", fetched=5),
                make_post_body(2, "tea"),
            ],
        )
    )
    with stop_before_commit("counts/commits"):
        store.refresh(
            make_df(spark, "post_bodies", [make_post_body(2, None, fetched=1)])
        )
    edits = make_df(
        spark,
        "post_bodies",
        [
            make_post_body(1, "hill pie", fetched=6),
            make_post_body(2, "stale", fetched=-1),
        ],
    )
    for _ in range(2):
        assert collect_sorted_tuples(store.refresh(edits)) == [
            (1, "hill", 1),
            (1, "pie", 1),
        ]
    assert len(store.counts.commits()) == 3


def test_large_blog_is_counted_and_compared_across_multiple_tasks(spark, tmp_path):
    stopwords = make_df(spark, "word string", [("the",)])
    store = TermCounts(spark, str(tmp_path), stopwords, task_bytes=16_000)
    posts = [
        make_post_body(post, " ".join(f"t{post}x{i}" for i in range(900)))
        for post in range(20)
    ]
    before = store.refresh(make_df(spark, "post_bodies", posts))
    after = store.refresh(
        make_df(spark, "post_bodies", [make_post_body(0, "new", fetched=1)])
    )
    comparison = store.side_by_side(before, after)
    expected = [
        (1, f"t{post}x{i}", 1, int(post > 0)) for post in range(20) for i in range(900)
    ]
    assert collect_sorted_tuples(comparison) == sorted([(1, "new", 0, 1), *expected])
    assert len(before.inputFiles()) > 1 and len(comparison.inputFiles()) > 8
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )
