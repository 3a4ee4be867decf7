"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A suffix array of the whole corpus does not fit in one task, so the corpus is partitioned to
co-locate identical windows. The *anchor* (minimizer) of a window is the minimum hash of its
fixed-length substrings, so identical windows have the same anchor. Consecutive windows with the
same anchor form an *excerpt*.

1. Split the texts into excerpts, storing only their metadata rather than their bytes.
2. Drop excerpts whose anchor occurs only once, since they cannot contain a repeat.
3. Group the remaining excerpts' bytes by anchor and find repeated windows with suffix arrays.
   Identical excerpts are deduplicated first, and at most two copies of each are searched.
4. Split skewed anchors, which have too many distinct excerpts, by recursing on those excerpts
   with longer anchors. The recursion ends at the latest when the anchor spans the whole window.

Windows are measured in bytes or in words. Both use the same steps, with either a byte or the
64-bit hash of a word as the symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    inline_outer,
    least,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from paceline.llm.batches import (
    flatten_bytes,
    concat_ranges,
    with_memory_release,
    slice_rows_by_bytes,
)
from paceline.llm.columns import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    deduplicate_by_key,
    pack_passthrough_columns,
    restore_passthrough_columns,
    unique_column_name,
    text_or_empty,
)
from paceline.llm.hashing import span_hashes, rolling_hashes, rolling_min
from paceline.llm.storage import materialize, materialize_summary
from paceline.llm.suffix_array import find_repeated_windows

_EXCERPT_BATCH_BYTES = 1 << 16
_SUFFIX_SORT_BATCH_BYTES = 1 << 18
_VARIANT_KEYS = ["anchor", "fingerprint"]


@dataclass(frozen=True)
class RepeatSettings:
    """Repeat thresholds: at least ``min_bytes`` bytes, or at least ``min_words`` words of any size.

    An anchor whose excerpts exceed ``max_anchor_bytes`` is treated as skewed and split.
    """

    min_bytes: int = 400
    max_anchor_bytes: int = 400_000
    min_words: int = 50

    def __post_init__(self) -> None:
        if self.min_bytes < 4 or self.max_anchor_bytes < 1:
            raise ValueError(
                "min_bytes must be at least 4, and max_anchor_bytes positive"
            )
        if self.min_words < 4:
            raise ValueError("min_words must be at least 4")


class _SymbolBatch(NamedTuple):
    """Concatenated symbols of a batch of texts, with per-text offsets and per-symbol byte ranges."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _WindowConfig:
    """The window ``length`` in symbols, and a function to ``read`` them from bytes and offsets."""

    length: int
    read: Callable[[np.ndarray, np.ndarray], _SymbolBatch]


def find_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Find the UTF-8 bytes covered by any ``min_bytes``-byte substring that occurs more than once.

    Occurrences may be in the same text and may overlap. All of them count, including the first, so
    duplicate rows of at least ``min_bytes`` lose all their text. Matches never cross document
    boundaries, and shorter texts are unchanged. Adds these columns:

    * ``removed``: the sorted maximal runs of repeated bytes, as ``start`` and ``end`` offsets;
    * ``kept_bytes``: the remaining bytes, concatenated;
    * ``kept_text``: the remaining bytes as text, without partial characters at run boundaries.

    Also adds ``passages``, with the same schema as ``removed``: the spans covered by any sequence
    of ``min_words`` words that occurs more than once, ignoring differences in whitespace. These
    are only reported here; :func:`remove_repeats` removes both kinds.
    """
    byte_runs, word_runs = _find_byte_and_word_runs(documents, settings)
    return _with_retained_text(
        _join_runs(documents, removed=byte_runs, passages=word_runs)
    )


def remove_repeats(
    documents: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the runs and passages found by :func:`find_repeats` from each document's ``text``.

    Documents left with no words after removal are dropped. Those without repeats are unchanged.
    """
    packed = pack_passthrough_columns(documents, "doc_id")
    byte_runs, word_runs = _find_byte_and_word_runs(packed, settings)
    runs = _merge_spans(byte_runs.unionByName(word_runs).select("id", inline("runs")))
    deduplicated = _with_retained_text(_join_runs(packed, removed=runs))
    is_unchanged = size("removed") == 0
    retained = deduplicated.where(is_unchanged | col("kept_text").rlike(WORD_PATTERN))
    return restore_passthrough_columns(
        retained, when(is_unchanged, col("text")).otherwise(col("kept_text"))
    )


def _find_byte_and_word_runs(
    documents: DataFrame, settings: RepeatSettings
) -> list[DataFrame]:
    """Return the byte-level and word-level repeated runs, both computed on the original texts."""
    data = text_or_empty().cast("binary")
    texts = documents.select(document_key(), lit(1), data).toDF("id", "copies", "data")
    return [
        materialize_summary(
            _find_repeated_runs(texts, config, settings, config.length * 2 // 3),
            "repeated-runs",
        )
        for config in (
            _WindowConfig(settings.min_bytes, _read_byte_symbols),
            _WindowConfig(settings.min_words, _read_word_symbols),
        )
    ]


def _join_runs(documents: DataFrame, **runs_by_column: DataFrame) -> DataFrame:
    """Left-join each DataFrame of runs to the documents, as a column named after its keyword."""
    join_key = unique_column_name(documents, "_key")
    runs_col = unique_column_name(documents, "_runs")
    with_runs = documents.withColumn(join_key, document_key())
    for name, runs_df in runs_by_column.items():
        # The runs grow with the corpus, so they are not broadcast. A hash join avoids sorting text.
        with_runs = (
            with_runs.join(
                runs_df.toDF(join_key, runs_col).hint("shuffle_hash"), join_key, "left"
            )
            .withColumn(name, coalesce(runs_col, array()))
            .drop(runs_col)
        )
    return with_runs.drop(join_key)


def _with_retained_text(documents: DataFrame) -> DataFrame:
    slices = evaluate_once(
        text_or_empty().cast("binary"),
        lambda data: _slices_outside_runs(data, col("removed")),
    )
    return documents.withColumns(
        {
            "kept_bytes": array_join(slices, "").cast("binary"),
            "kept_text": array_join(transform(slices, _drop_partial_utf8_chars), ""),
        }
    )


def _read_byte_symbols(data: np.ndarray, offsets: np.ndarray) -> _SymbolBatch:
    boundaries = np.arange(len(data) + 1)
    return _SymbolBatch(data, offsets, boundaries[:-1], boundaries[1:])


def _read_word_symbols(data: np.ndarray, offsets: np.ndarray) -> _SymbolBatch:
    padded = np.insert(data, offsets, ord(" "))
    boundaries = (
        np.flatnonzero(np.diff((padded == ord(" ")) | (padded - np.uint8(9) < 5))) + 1
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    padding_shift = np.repeat(np.arange(1, len(offsets)), np.diff(word_offsets))
    hashes = span_hashes(padded, starts, ends)
    return _SymbolBatch(
        hashes, word_offsets, starts - padding_shift, ends - padding_shift
    )


def _find_repeated_runs(
    texts: DataFrame, config: _WindowConfig, settings: RepeatSettings, slack: int
) -> DataFrame:
    """Return ``runs`` for each ``id`` with repeats. Anchors are ``slack`` shorter than windows."""
    excerpts = materialize(_extract_excerpts(texts, config, slack), "excerpts")
    # An excerpt can contain an internal repeat only if its anchor occurs in it twice.
    weight = col("copies") * when(col("recurs"), 2).otherwise(1)
    shared_anchors = (
        excerpts.groupBy("anchor").agg(F.sum(weight).alias("n")).where("n > 1")
    )
    shared_anchors = materialize_summary(shared_anchors, "shared-anchors")
    candidates = materialize(
        excerpts.join(shared_anchors, "anchor", "left_semi"), "shared-excerpts"
    )
    variants = materialize(_deduplicate_excerpts(candidates, texts), "excerpt-variants")

    anchor_sizes = variants.groupBy("anchor").agg(
        F.sum(col("length") * col("copies")).alias("n")
    )
    skewed_anchors = materialize_summary(
        anchor_sizes.where(col("n") > settings.max_anchor_bytes), "crowded-anchors"
    )
    if not slack or skewed_anchors.isEmpty():
        spans = _find_repeated_spans(variants, config)
    else:
        skewed_variants = variants.join(skewed_anchors, "anchor", "left_semi")
        skewed_texts = skewed_variants.select(
            struct(*_VARIANT_KEYS).alias("id"), "copies", "data"
        )
        skewed_runs = _find_repeated_runs(skewed_texts, config, settings, slack // 16)
        non_skewed_spans = _find_repeated_spans(
            variants.join(skewed_anchors, "anchor", "left_anti"), config
        )
        spans = non_skewed_spans.unionByName(skewed_runs.select("id.*", inline("runs")))
    absolute_bounds = (
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
    )
    return _merge_spans(
        candidates.join(spans, _VARIANT_KEYS).select("id", *absolute_bounds)
    )


def _extract_excerpts(texts: DataFrame, config: _WindowConfig, slack: int) -> DataFrame:
    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            for rows in slice_rows_by_bytes(batch["data"], _EXCERPT_BATCH_BYTES):
                data, offsets = flatten_bytes(batch["data"][rows])
                symbols = config.read(data, offsets)
                if len(symbols.values) < config.length:
                    continue
                text_indices, columns = _compute_batch_excerpts(
                    data, offsets, symbols, config.length, slack
                )
                source_columns = {
                    name: batch[name][rows].take(text_indices)
                    for name in ("copies", "id")
                }
                yield pa.record_batch(columns | source_columns)

    schema = StructType.fromDDL(
        "anchor long, fingerprint long, recurs boolean, offset long, length long, copies int"
    )
    eligible_texts = texts.where(F.length("data") >= config.length)
    return eligible_texts.mapInArrow(
        extract_from_partition, schema.add(texts.schema["id"])
    )


def _compute_batch_excerpts(
    data: np.ndarray,
    offsets: np.ndarray,
    symbols: _SymbolBatch,
    length: int,
    slack: int,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each excerpt's source text index and metadata. Each window belongs to one excerpt."""
    hashes = rolling_hashes(symbols.values, length - slack)
    anchors = rolling_min(hashes, slack + 1)
    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    is_run_start[symbols.offsets[symbols.offsets < len(anchors)]] = True
    run_starts = np.flatnonzero(is_run_start)
    # Periodic text has the same anchor throughout, so split long runs to bound the excerpt size.
    max_windows = 8 * (slack + 1)
    n_chunks = -(-np.diff(run_starts, append=len(anchors)) // max_windows)
    starts = (
        np.repeat(run_starts, n_chunks)
        + concat_ranges(np.zeros_like(run_starts), n_chunks) * max_windows
    )
    # A window can match a later one in its excerpt only if the anchor re-enters the sliding window.
    anchor_reenters = (hashes[slack:] == anchors) & ~is_run_start
    recurs = np.logical_or.reduceat(anchor_reenters, starts)

    text_indices = np.searchsorted(symbols.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)) + length - 1,
        symbols.offsets[text_indices + 1],
    )
    starts, ends, text_indices, recurs = (
        x[ends - starts >= length] for x in (starts, ends, text_indices, recurs)
    )
    anchors, starts, ends = (
        anchors[starts],
        symbols.starts[starts],
        symbols.ends[ends - 1],
    )
    buffer = memoryview(data)
    fingerprints = [
        xxhash.xxh3_64_intdigest(buffer[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return text_indices, {
        "anchor": anchors.view(np.int64),
        "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
        "recurs": recurs,
        "offset": starts - offsets[text_indices],
        "length": ends - starts,
    }


def _deduplicate_excerpts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct excerpt's bytes, read from one occurrence, with ``copies`` capped at 2."""
    distinct_excerpts = candidates.groupBy(*_VARIANT_KEYS).agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("id", "offset", "length")).alias("first"),
    )
    request = struct(*_VARIANT_KEYS, "copies", "first.offset", "first.length")
    requests_by_text = distinct_excerpts.groupBy("first.id").agg(
        collect_list(request).alias("wanted")
    )

    def read_excerpt(text_bytes: Column, excerpt: Column) -> Column:
        data = substring(text_bytes, excerpt["offset"] + 1, excerpt["length"])
        return excerpt.withField("data", data).dropFields("offset")

    excerpts = evaluate_once(
        col("data"), lambda data: transform("wanted", lambda e: read_excerpt(data, e))
    )
    return (
        deduplicate_by_key(texts, "id")
        .join(requests_by_text, "id")
        .select(inline_outer(excerpts))
    )


def _find_repeated_spans(variants: DataFrame, config: _WindowConfig) -> DataFrame:
    """Find each variant's repeated spans, using one suffix array per batch of whole anchor groups."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(with_memory_release(batches)):
            duplicate_rows = np.flatnonzero(batch["copies"].to_numpy() > 1)
            data, offsets = flatten_bytes(
                pa.concat_arrays([batch["data"], batch["data"].take(duplicate_rows)])
            )
            symbols = config.read(data, offsets)
            windows = find_repeated_windows(
                symbols.values, symbols.offsets, config.length
            )
            windows = windows[windows < symbols.offsets[len(batch)]]
            first_windows = windows[np.diff(windows, prepend=-2) > 1]
            last_windows = windows[np.diff(windows, append=len(data) + 1) > 1]
            rows = np.searchsorted(symbols.offsets, first_windows, "right") - 1
            starts = symbols.starts[first_windows]
            ends = symbols.ends[last_windows + config.length - 1]
            spans = {"start": starts - offsets[rows], "end": ends - offsets[rows]}
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in _VARIANT_KEYS} | spans
            )

    partitioned = (
        variants.drop("length").repartition("anchor").sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        search_partition, "anchor long, fingerprint long, start long, end long"
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches without splitting any anchor group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for rows in slice_rows_by_bytes(batch["data"], _SUFFIX_SORT_BATCH_BYTES):
            combined = pa.concat_batches([*pending, batch[rows]])
            anchors = combined["anchor"].to_numpy()
            if last_group_start := int(np.searchsorted(anchors, anchors[-1])):
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    yield from pending


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping and adjacent spans into one sorted array."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("id")
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select("id", inline("spans"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
    )


def _slices_outside_runs(data: Column, runs: Column) -> Column:
    """Return the slices outside the runs, as unvalidated strings since ``array_join`` needs strings."""
    starts = array_prepend(runs["end"], lit(0).cast("long"))
    ends = array_append(runs["start"], F.length(data).cast("long"))
    return zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )


def _drop_partial_utf8_chars(piece: Column) -> Column:
    sanitized = btrim(make_valid_utf8(piece), lit("\N{REPLACEMENT CHARACTER}"))
    return coalesce(try_validate_utf8(piece), sanitized)
