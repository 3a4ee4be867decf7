"""Quality filter tests, using synthetic lines that include deliberately low-quality text."""

import duckdb
from pyspark.sql.functions import col

from paceline.llm import queries
from paceline.llm.quality import clean_documents, line_failure_reason
from paceline.llm.statements import TEXT_METRICS_SQL
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    assert_expression_cases,
    make_df,
    collect_sorted_tuples,
)


def assert_metrics_match_sql(result, documents):
    with duckdb.connect() as connection:
        expected = connection.register("documents", documents).sql(TEXT_METRICS_SQL)
        assert_same_rows(result.select(expected.columns), expected.to_arrow_table())


def test_line_failure_reason_for_each_rule(spark):
    cases = {
        "We rode up the hill, and it cost us $5 | a lot.": None,
        'She asked: "Why?" and left': None,
        "今日は晴れです。": None,
        "Home | Rides | About us | Shop.": "navigation",
        "» Read more...": "navigation",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! cheap### bikes.": "punctuation",
        "This site uses cookies. Agreed?": "boilerplate",
        f"{make_random_text(1, 50)} and so the privacy policy changed.": None,
    }
    assert_expression_cases(spark, line_failure_reason(col("text")), cases)


def test_rejects_document_when_over_half_its_text_is_removed(spark):
    valid_line = make_random_text(1, 49) + "."
    invalid_line = "x" * len(valid_line.replace(" ", ""))
    texts = [
        f"{invalid_line}\n\n{valid_line}",
        f"x{invalid_line}\n{valid_line}",
        valid_line,
        f"Hello.\n{valid_line}\nHello.",
    ]
    assert collect_sorted_tuples(
        clean_documents(make_corpus(spark, texts)), "doc_id", "clean_text", "kept"
    ) == [
        (0, valid_line, True),
        (1, valid_line, False),
        (2, valid_line, False),
        (3, f"Hello.\n{valid_line}", True),
    ]


def test_edge_case_metrics_match_reference_sql(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a\tb\nc",
        "a b 1 a b 10",
        "x\r\nx\n \n \nx",
        "🙂\xa0<é>",
    ]
    documents = make_df(
        spark, DOCUMENTS_SCHEMA, [*enumerate(texts), *make_edge_case_rows()[3:]]
    ).fillna(-1)
    cleaned = clean_documents(
        with_conflicting_columns(documents.union(documents))
    ).toArrow()
    half = len(cleaned) // 2
    assert cleaned[:half] == cleaned[half:]
    assert not any(cleaned["kept"].to_pylist()) and not cleaned["kept"].null_count
    assert_metrics_match_sql(cleaned[:half], documents.toArrow())
    assert clean_documents(make_corpus(spark, [])).isEmpty()


def test_sample_filter_decisions_match_labels(spark, small_tables):
    result = queries.quality_rules(spark, small_tables).toArrow()
    assert_metrics_match_sql(result, queries.read_input(spark, small_tables).toArrow())
    kept_by_doc_id = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in load_sample_rows(small_tables, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert sum(
        kept_by_doc_id[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
