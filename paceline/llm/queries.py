"""Queries that run each operator with its production parameters on a directory of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from paceline.llm import (
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    similarity,
    toxicity,
)
from paceline.llm.columns import is_held_out, text_or_empty
from paceline.llm.token_counts import longest_prefix_within, with_prefix_counts
from paceline.sources.tables import table_path

SEQUENCE_LENGTH = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
MIX_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = mixing.MixSettings(volume=1.5, max_epochs=2)


def read_input(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(input_dir, name))


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labels of the training split, which excludes the 25% holdout set."""
    return read_input(spark, input_dir, "labels").where(~is_held_out())


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of 400 bytes or more, and hash the remaining bytes.

    ``n_passage_bytes`` counts the bytes in repeats of 50 words or more, even if under 400 bytes.
    """
    with_repeats = repeats.find_repeats(read_input(spark, sf_dir))
    n_bytes = octet_length(text_or_empty()).cast("long")
    n_passage_bytes = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return with_repeats.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_passage_bytes.alias("n_passage_bytes"),
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed 4,096-token sequences."""
    documents = read_input(spark, sf_dir)
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    segments = packing.pack_documents(
        documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return segments.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    documents = read_input(spark, sf_dir)
    model = toxicity.fit_toxicity_model(documents, read_training_labels(spark, sf_dir))
    scored = toxicity.score_toxicity(documents, model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences that each document declares, and the matching sentences."""
    scanned = licenses.scan_licenses(read_input(spark, sf_dir))
    joined_cols = (
        array_join(name, " ").alias(name) for name in ("licenses", "license_sentences")
    )
    return scanned.select("doc_id", "license", *joined_cols)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level cleaning."""
    cleaned = quality.clean_documents(read_input(spark, sf_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return cleaned.select("doc_id", *metric_cols, "base_failed", "kept", "lost_share")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix of 150% of the corpus."""
    plan = mixing.plan_mix(read_input(spark, sf_dir), MIX_WEIGHTS, MIX_SETTINGS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_input(spark, sf_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % 100 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return similarity.similarity_join(read_input(spark, sf_dir))


def prefix_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, and how many of its characters fit in one sequence."""
    with_counts = with_prefix_counts(
        read_input(spark, sf_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return with_counts.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
        longest_prefix_within(SEQUENCE_LENGTH).cast("long").alias("chars_within_limit"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_input(spark, sf_dir)
    model = language.fit_language_model(documents.where(~is_held_out()))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
