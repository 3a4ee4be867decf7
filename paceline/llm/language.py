"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paceline.llm.batches import (
    to_letter_code_points,
    map_texts,
    slice_rows_by_bytes,
    valid_utf8_text,
)

UNDETERMINED = "und"
# With the default 2**18 buckets, the broadcast matrix takes one megabyte per language.
MAX_LANGUAGES = 256

_BATCH_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length up to ``longest``, hashed into ``2 ** bits`` buckets.

    N-grams are extracted from lowercased, letter-only words padded with a space on each side.
    """

    longest: int = 4
    bits: int = 18

    @property
    def columns(self) -> int:
        """The number of buckets, including bucket 0, which is reserved for "no n-gram"."""
        return (1 << self.bits) + 1

    def buckets(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each n, the hash bucket of the n-gram starting at each position."""
        length = len(code_points)
        padded = np.pad(code_points, (0, self.longest), constant_values=ord(" "))
        is_letter = padded != ord(" ")
        hashes = np.zeros(length, np.uint32)
        has_letter = np.zeros(length, bool)
        in_one_word = np.ones(length, bool)
        for offset in range(self.longest):
            hashes = (hashes + padded[offset : offset + length]) * _HASH_MULTIPLIER
            has_letter |= is_letter[offset : offset + length]
            buckets = ((hashes >> (32 - self.bits)) + 1) * (has_letter & in_one_word)
            yield buckets.astype(np.intp)
            if offset:
                in_one_word &= is_letter[offset : offset + length]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of bucket log probabilities per language."""

    ngrams: NgramFeatures
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    documents: DataFrame,
    ngrams: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.05,
) -> LanguageModel:
    """Train a model on the ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated within each task, so a dominant language does not skew the shuffle.
    Raises ``ValueError`` if there are more than :data:`MAX_LANGUAGES` languages.
    """
    labelled_df = documents.where(col("lang").isNotNull()).select(
        "lang", valid_utf8_text().alias("text")
    )
    language_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold at most {MAX_LANGUAGES} languages")
    languages = language_counts["lang"].to_pylist()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(ngrams.columns, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = counts_by_language[languages.index(language.as_py())]
                for row_slice in slice_rows_by_bytes(texts, _BATCH_BYTES):
                    for buckets in ngrams.buckets(
                        to_letter_code_points(texts[row_slice])[0]
                    ):
                        np.add.at(counts, buckets, 1)
        for language_index, counts in counts_by_language.items():
            nonzero = np.flatnonzero(counts[1:]) + 1
            columns = {
                "row": np.full(len(nonzero), language_index),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
            yield pa.record_batch(columns)

    ngram_counts = (
        labelled_df.mapInArrow(count_ngrams, "row long, bucket long, n long")
        .groupBy("row", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    matrix = np.full((len(languages), ngrams.columns), smoothing, np.float32)
    matrix[
        ngram_counts["row"].to_numpy(), ngram_counts["bucket"].to_numpy()
    ] += ngram_counts["n"].to_numpy()
    matrix = np.log(matrix / matrix.sum(axis=1, keepdims=True))
    matrix[:, 0] = 0
    doc_counts = language_counts["count"].to_numpy()
    return LanguageModel(
        ngrams, languages, np.log(doc_counts / doc_counts.sum()), matrix
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its posterior probability, ``score``.

    Ties are broken by language name, ascending. Texts with no letters get ``und`` and a score of 0,
    as do all texts if the model has no languages.
    """
    return map_texts(
        documents, model, _predict_batch, "lang_pred string, score double", _BATCH_BYTES
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> dict[str, pa.Array]:
    if not model.languages:
        return {
            "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
            "score": np.zeros(len(texts)),
        }
    code_points, offsets = to_letter_code_points(texts)
    starts = offsets[:-1]
    # The buckets and offsets form a sparse text-by-n-gram matrix in CSR format.
    scores = np.tile(model.log_priors[:, None], len(texts))
    for buckets in model.ngrams.buckets(code_points):
        for language_scores, log_probs in zip(scores, model.log_probabilities):
            language_scores += np.add.reduceat(log_probs.take(buckets), starts)
    posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    has_letter = np.maximum.reduceat(code_points, starts) > ord(" ")
    labels = pa.array([UNDETERMINED, *model.languages])
    return {
        "lang_pred": labels.take((scores.argmax(axis=0) + 1) * has_letter),
        "score": posterior * has_letter,
    }
