"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes how its end is tokenised, so prefix counts cannot be derived from the
tokens of the full text and may even decrease as the prefix grows. Under byte-pair encoding (BPE),
however, a sequence of pieces is the encoding of its text if and only if every adjacent pair is the
encoding of that pair's text. Exactly one piece can therefore end the prefix of length ``i``: the one
compatible with the last piece of the preceding prefix. For that piece,
``count[i] = count[i - len(piece)] + 1``.

The recurrence resets between any two characters that are never adjacent within a piece. The segments
between these boundaries are mostly words, and each distinct segment is computed once.
"""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    get,
    left,
    size,
    transform,
    when,
)
from sentencepiece import SentencePieceProcessor

from paceline.llm.batches import (
    to_code_points,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    from_code_points,
)

_SPACE_MARK = "▁"
# SentencePiece prepends a space. This noncharacter is in no piece, so it stops that space from
# merging with the text.
_SENTINEL = "\U0010ffff"
_SUFFIX_LENGTH = 4
_CACHE_MAX_ENTRIES = 1_200_000
_CACHE_MAX_KEY_CHARS = 32
# Synthetic text that detects models that normalise case, width or whitespace, or lack byte fallback.
_PROBE_TEXT = (
    "  The ﬁrst  TOKENISATIONS\tof Ａ 12345\n\U00013000\U00013001 aaaaaaa unusually. "
)


def with_prefix_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    Also adds ``n_tokens``, the token count of the full text. An empty text yields ``[0]``. BOS and
    EOS tokens are not counted. ``model_path`` is read on the driver and must point to a
    SentencePiece BPE model with byte fallback and no normalisation.
    """
    counter = PrefixCounter(Path(model_path).read_bytes())
    counted_df = map_texts(
        documents, counter, _count_prefix_tokens_batch, "prefix_tokens array<int>"
    )
    return counted_df.withColumn(
        "n_tokens", element_at("prefix_tokens", -1).cast("long")
    )


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget``, using ``prefix_tokens``."""
    counts = col("prefix_tokens")
    valid_lengths = transform(
        counts, lambda count, length: when(count <= budget, length)
    )
    whole_text_fits = element_at(counts, -1) <= budget
    return when(whole_text_fits, size(counts) - 1).otherwise(array_max(valid_lengths))


def truncate_to_budget(counted_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each text from :func:`with_prefix_counts` to its longest prefix within ``budget``.

    In the result, ``n_chars``, ``n_tokens`` and ``prefix_tokens`` describe the truncated text.
    """
    length = col("n_chars")
    return counted_df.withColumn("n_chars", longest_prefix_within(budget)).withColumns(
        {
            "text": left("text", length),
            "n_chars": length.cast("long"),
            "n_tokens": get("prefix_tokens", length).cast("long"),
            "prefix_tokens": F.slice("prefix_tokens", 1, length + 1),
        }
    )


class PrefixCounter:
    """Prefix token counter for one vocabulary, with bounded caches of prefixes and piece pairs."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        }
        pieces_by_length = sorted(self._ids, key=len)
        self._longest_by_ending = {
            piece[-_SUFFIX_LENGTH:]: len(piece) for piece in pieces_by_length
        }
        bigrams = {(ord(a), ord(b)) for piece in self._ids for a, b in pairwise(piece)}
        alphabet, char_indices = np.unique(list(bigrams), return_inverse=True)
        self._place = np.zeros(alphabet[-1] + 2, np.int32)
        self._place[alphabet] = np.arange(len(alphabet)) + 1
        self._breaks = np.ones((len(alphabet) + 1,) * 2, bool)
        self._breaks[tuple(char_indices.reshape(-1, 2).T + 1)] = False
        self._guard_tokens = len(processor.encode(_SENTINEL))
        self._solved: dict[str, bytes] = {}
        self._neighbours: dict[str, bool] = {}
        expected = [
            len(processor.encode(_PROBE_TEXT[:length]))
            for length in range(len(_PROBE_TEXT) + 1)
        ]
        if self.tables([_PROBE_TEXT]).to_pylist() != [expected]:
            raise ValueError(
                "prefix counts need a BPE model with byte fallback and no normalising"
            )

    def tables(self, texts: list[str]) -> pa.ListArray:
        """Return the token count of every prefix of each text, starting with the empty prefix."""
        if len(self._solved) + len(self._neighbours) > _CACHE_MAX_ENTRIES:
            self._solved.clear()
            if len(self._neighbours) > _CACHE_MAX_ENTRIES // 2:
                self._neighbours.clear()
        code_points, offsets = to_code_points(
            [" " + text.replace(_SPACE_MARK, " ") for text in texts]
        )
        char_indices = self._place.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._breaks.take(
            char_indices[:-1] * len(self._breaks) + char_indices[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(code_points, boundaries).dictionary_encode()
        data, byte_offsets = flatten_bytes(segments.dictionary)
        deltas, starts = self._count_steps(
            from_code_points(data.view("<u4"), byte_offsets // code_points.itemsize)
        )
        delta_indices = concat_ranges(
            starts[segments.indices.to_numpy()], np.diff(boundaries)
        )
        counts = np.cumsum(deltas.take(delta_indices), dtype=np.int32)
        counts -= np.repeat(counts[offsets[:-1]] - 1, np.diff(offsets))
        counts[offsets[:-1]] = 0
        return to_list_array(counts, offsets)

    def _count_steps(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each character and the start offset of each segment."""
        piece_lengths = np.frombuffer(
            b"".join(map(self._last_pieces, segments)), np.uint8
        )
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        starts = lengths_to_offsets(lengths)[:-1]
        predecessors = np.arange(len(piece_lengths)) - piece_lengths
        predecessors[predecessors < np.repeat(starts, lengths)] = -1
        counts = np.ones(len(piece_lengths), np.int32)
        while len(pending := np.flatnonzero(predecessors >= 0)):
            counts[pending] += counts[predecessors[pending]]
            predecessors[pending] = predecessors[predecessors[pending]]
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[starts] = 1
        for i in np.flatnonzero(lengths == 1):
            deltas[starts[i]] = len(self._encode(segments[i]))
        return deltas, starts

    def _last_pieces(self, segment: str) -> bytes:
        """Return the length of the last piece for each prefix of ``segment``."""
        cache, piece_ids = self._solved, self._ids
        if cached := cache.get(segment):
            return cached
        cached_length = min(len(segment), _CACHE_MAX_KEY_CHARS)
        while cached_length and segment[:cached_length] not in cache:
            cached_length -= 1
        lengths = bytearray(cache.get(segment[:cached_length], b""))
        for end in range(cached_length + 1, len(segment) + 1):
            max_length = end
            if end >= _SUFFIX_LENGTH:
                max_length = self._longest_by_ending.get(
                    segment[end - _SUFFIX_LENGTH : end], _SUFFIX_LENGTH - 1
                )
            for start in range(max(end - max_length, 0), end - 1):
                if (piece := segment[start:end]) in piece_ids:
                    previous = (
                        segment[start - lengths[start - 1] : start] if start else ""
                    )
                    if self._may_follow(previous, piece):
                        break
            else:
                start = end - 1
            lengths.append(end - start)
            if end <= _CACHE_MAX_KEY_CHARS:
                cache[segment[:end]] = bytes(lengths)
        return bytes(lengths)

    def _may_follow(self, previous: str, piece: str) -> bool:
        cache_key = f"{previous}\0{piece}"
        is_compatible = self._neighbours.get(cache_key)
        if is_compatible is None:
            ids = [self._ids[part] for part in (previous, piece) if part]
            is_compatible = self._neighbours[cache_key] = (
                self._encode(previous + piece) == ids
            )
        return is_compatible

    def _encode(self, fragment: str) -> list[int]:
        return self._library.encode(_SENTINEL + fragment)[self._guard_tokens :]


def _count_prefix_tokens_batch(
    counter: PrefixCounter, texts: pa.Array
) -> dict[str, pa.Array]:
    return {"prefix_tokens": counter.tables(texts.to_pylist())}
