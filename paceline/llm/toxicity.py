"""Score the toxicity of deobfuscated texts.

The model is a logistic regression over *cues*: words and word prefixes associated with toxic
examples. Weights are non-negative, so adding benign text cannot lower a score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    log,
    split,
    when,
    xxhash64,
)

from paceline.llm.batches import to_letter_code_points, map_texts, from_code_points
from paceline.llm.columns import pack_passthrough_columns, restore_passthrough_columns
from paceline.llm.deobfuscation import Decoder, fit_decoder
from paceline.llm.storage import materialize_summary

_MAX_MATCHES_PER_CUE = 3
# Each cue's L2 penalty is this value divided by the square of its evidence.
_REGULARIZATION_STRENGTH = 20.0
_FIT_STEPS = 300
# Pseudo-counts of examples with no cues. They determine the score when there is no training data.
_PRIOR_CLEAN, _PRIOR_TOXIC = 5.0, 0.5


@dataclass(frozen=True)
class CueSettings:
    """Settings for cue selection.

    At most ``max_examples`` labelled documents are sampled by a seeded hash of their ids. A cue is
    a whole word or a word prefix with a length in ``prefix_lengths``. At least ``min_precision`` of
    its occurrences must be in toxic examples, and its evidence (log-likelihood ratio against
    chance) must be at least ``min_evidence``. The model keeps the top ``max_cues`` by evidence.
    """

    max_examples: int = 20_000
    prefix_lengths: tuple[int, ...] = (4, 5, 6, 7)
    min_precision: float = 0.4
    min_evidence: float = 9.0
    max_cues: int = 2000
    seed: int = 0


class CueMatcher:
    """Aho-Corasick matcher that finds all cues in one pass. A space in a cue marks a word boundary."""

    def __init__(self, cues: list[str]) -> None:
        self.cues = cues
        self._automaton = ahocorasick.Automaton()
        for cue_id, cue in enumerate(cues):
            self._automaton.add_word(cue, cue_id)
        self._automaton.make_automaton()

    def uses(self, text: str) -> list[int]:
        """Return the sorted indices of cues matched in ``text``, each repeated up to three times."""
        counts = (
            Counter(cue_id for _, cue_id in self._automaton.iter(text))
            if self.cues
            else {}
        )
        return [
            i
            for i in sorted(counts)
            for _ in range(min(counts[i], _MAX_MATCHES_PER_CUE))
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted decoder, cue matcher, cue weights and bias (the log odds of a text with no cues)."""

    decoder: Decoder
    finder: CueMatcher
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, settings: CueSettings = CueSettings()
) -> ToxicityModel:
    """Fit the language model on all documents and the cues on a bounded labelled sample.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored.
    Duplicate texts count once and are treated as toxic if any duplicate is. No cues are selected
    unless both classes are present.
    """
    decoder = fit_decoder(documents)
    examples = materialize_summary(
        _sample_training_examples(documents, labels, decoder, settings),
        "toxicity-examples",
    )
    cues = _select_top_cues(examples, settings)
    matcher = CueMatcher(cues["cue"].to_pylist())
    matched_df = map_texts(examples, matcher, _match_cues_batch, "uses array<int>")
    training_data = (
        matched_df.select("example", "toxic", "uses").toArrow().sort_by("example")
    )
    weights = _fit_weights(
        training_data, _REGULARIZATION_STRENGTH / cues["evidence"].to_numpy() ** 2
    )
    return ToxicityModel(decoder, matcher, weights[:-1], weights[-1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and the sorted ``cues`` in the deobfuscated text that contributed to it.

    All texts with no cues, including empty texts, get the same minimum score.
    """
    return map_texts(documents, model, _score_batch, "score double, cues array<string>")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(pack_passthrough_columns(documents), model)
    return restore_passthrough_columns(
        scored_df.where(col("score") < threshold), col("text")
    )


def _score_batch(model: ToxicityModel, texts: pa.Array) -> dict[str, pa.Array]:
    matches = [
        model.finder.uses(text)
        for text in _normalize_batch(model.decoder, texts)["text"]
    ]
    log_odds = np.array(
        [model.bias + model.weights[cue_ids].sum() for cue_ids in matches]
    )
    cues = [
        {model.finder.cues[i].strip() for i in cue_ids if model.weights[i]}
        for cue_ids in matches
    ]
    return {
        "score": _sigmoid(log_odds),
        "cues": pa.array(map(sorted, cues), pa.list_(pa.string())),
    }


def _match_cues_batch(finder: CueMatcher, texts: pa.Array) -> dict[str, pa.Array]:
    return {"uses": pa.array(map(finder.uses, texts.to_pylist()), pa.list_(pa.int32()))}


def _normalize_batch(decoder: Decoder, texts: pa.Array) -> dict[str, list[str]]:
    """Deobfuscate texts and normalize them to lowercase, space-delimited words."""
    return {"text": from_code_points(*to_letter_code_points(decoder.restore(texts)))}


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, decoder: Decoder, settings: CueSettings
) -> DataFrame:
    """Sample labelled documents and return their deduplicated, normalized texts with labels."""
    sampled_labels = (
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") == 1).alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(xxhash64("text").alias("example"), F.max("toxic").alias("toxic"))
    )
    return map_texts(texts, decoder, _normalize_batch, "text string")


def _select_top_cues(examples: DataFrame, settings: CueSettings) -> pa.Table:
    """Return the top cues with their ``evidence``. Each word is counted once per example."""
    word_counts = materialize_summary(
        examples.select(
            "toxic", explode(array_distinct(split("text", " "))).alias("word")
        )
        .where("word != ''")
        .groupBy("word")
        .agg(count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all")),
        "toxicity-words",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("in_toxic", "in_all")]
    toxic_total, total = word_counts.agg(*sum_exprs).fillna(0).first()
    in_toxic = col("in_toxic")
    in_all = col("in_all")
    word = col("word")

    def llr_term(count: Column, class_total: int) -> Column:
        return when(
            count > 0, count * log(count / in_all * total / class_total)
        ).otherwise(0)

    evidence = llr_term(in_toxic, toxic_total) + llr_term(
        in_all - in_toxic, total - toxic_total
    )
    prefixes = [
        when(length(word) >= n, word.substr(1, n)) for n in settings.prefix_lengths
    ]
    min_toxic_ratio = max(settings.min_precision, toxic_total / max(total, 1))
    return (
        word_counts.withColumn(
            "form", explode(array(concat(word, lit(" ")), *prefixes))
        )
        .where(isnotnull("form"))
        .groupBy(concat(lit(" "), "form").alias("cue"))
        .agg(*sum_exprs)
        .withColumn("evidence", evidence)
        .where(
            (in_toxic >= min_toxic_ratio * in_all)
            & (col("evidence") >= settings.min_evidence)
        )
        .orderBy(desc("evidence"), "cue")
        .limit(settings.max_cues)
        .toArrow()
    )


def _fit_weights(examples: pa.Table, penalties: np.ndarray) -> np.ndarray:
    """Fit with Rprop (Riedmiller and Braun) and return the cue weights followed by the bias."""
    row_indices = pc.list_parent_indices(examples["uses"]).to_numpy()
    cue_ids = pc.list_flatten(examples["uses"]).to_numpy()
    labels = examples["toxic"].to_numpy()
    weights, direction = np.zeros((2, len(penalties) + 1))
    step_sizes = np.full(len(weights), 0.1)
    for _ in range(_FIT_STEPS):
        errors = (
            _sigmoid(
                np.bincount(row_indices, weights[cue_ids], len(labels)) + weights[-1]
            )
            - labels
        )
        prior_error = (_PRIOR_CLEAN + _PRIOR_TOXIC) * _sigmoid(
            weights[-1]
        ) - _PRIOR_TOXIC
        gradients = (
            np.bincount(cue_ids, errors[row_indices], len(penalties))
            + penalties * weights[:-1]
        )
        prev_direction = direction
        direction = np.sign(np.append(gradients, errors.sum() + prior_error))
        step_sizes = np.minimum(
            step_sizes * np.where(prev_direction * direction < 0, 0.5, 1.2), 0.1
        )
        weights -= step_sizes * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
