"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from paceline.llm import mixing, packing, queries, repeats, similarity, toxicity
from paceline.llm.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with empty or null text are kept."""
    model = toxicity.fit_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return similarity.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents that become empty."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by mixture weight, emitting each document zero, one or two times."""
    return mixing.mix_documents(docs, queries.MIX_WEIGHTS, queries.MIX_SETTINGS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its position and token ids."""
    tokenizer = queries.tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = packing.pack_documents(docs, tokenizer, queries.END_OF_DOCUMENT)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_input(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
