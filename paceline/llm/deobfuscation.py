"""Text deobfuscation using noisy-channel decoding.

Writers evade filters by substituting look-alike characters ("1d10t"), inserting separators
("i d i o t") or repeating letters ("idiooot"). Each observed character therefore has several
candidate readings, each with a channel cost. Viterbi decoding finds the path through this lattice
that minimises channel cost plus surprisal under a character language model. All costs are in nats.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_letter_code_points,
    map_texts,
    slice_rows_by_bytes,
    valid_utf8_text,
)

# Characters substituted for letters: leetspeak, a masking asterisk, and Cyrillic homoglyphs.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Characters inserted between letters; the last four are invisible.
SEPARATORS = " .-_*/~\xad\u200b\u200c\u200d"

_SUBSTITUTION_COST = 2.5
_STRAY_SYMBOL_COST = 5.0
_SPACING_COST = 0.1
_SPLIT_COST = 6.0
_CHAR_REPEAT_COST = 0.3
_DOUBLING_COST = 9.0

# The model predicts each symbol from the previous three. Symbol 0 is a word boundary, 1 to 26 are
# "a" to "z", and all other letters are hashed into the remaining ids.
_NGRAM_ORDER = 4
_NUM_SYMBOLS = 32
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_NGRAM_ORDER - 1)
_NUM_SHARED_SYMBOLS = _NUM_SYMBOLS - 27

_CACHE_MAX_ENTRIES = 200_000
_CACHE_MAX_KEY_CHARS = 64
_SUBSTITUTION_PATTERN = f"[{re.escape(''.join(CHAR_SUBSTITUTIONS))}]"
_SEPARATOR_PATTERN = f"[{re.escape(SEPARATORS)}]"
# Matches a look-alike before a letter, one after a letter (except in a run of punctuation), or a
# separator between two letters.
_OBFUSCATION_PATTERN = (
    rf"(?i){_SUBSTITUTION_PATTERN}{_SEPARATOR_PATTERN}?[a-z]"
    rf"|[a-z]{_SEPARATOR_PATTERN}?(?:\d|{_SUBSTITUTION_PATTERN}[^!$*])"
    rf"|\pL{_SEPARATOR_PATTERN}\pL"
)

type Reading = tuple[str, float]


def fit_decoder(documents: DataFrame) -> Decoder:
    """Fit a character n-gram language model on all texts and return a decoder that uses it."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER, np.int64)
        for batch in batches:
            for row_slice in slice_rows_by_bytes(batch["text"], 1 << 18):
                np.add.at(
                    partition_counts,
                    _ngram_ids(to_letter_code_points(batch["text"][row_slice])[0]),
                    1,
                )
        observed_ids = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"gram": observed_ids, "n": partition_counts[observed_ids]}
        )

    sparse_counts = (
        documents.select(valid_utf8_text().alias("text"))
        .mapInArrow(count_ngrams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(_NUM_SYMBOLS**_NGRAM_ORDER)
    counts[sparse_counts["gram"].to_numpy()] = sparse_counts["n"].to_numpy()
    return Decoder(_surprises(counts.reshape((_NUM_SYMBOLS,) * _NGRAM_ORDER)))


def deobfuscate_texts(documents: DataFrame, decoder: Decoder) -> DataFrame:
    """Add a ``restored_text`` column. Text the decoder does not correct is preserved exactly."""
    return map_texts(documents, decoder, _deobfuscate_batch, "restored_text string")


class Decoder:
    """Viterbi decoder backed by a fixed-size (4 MB) table of n-gram surprisals."""

    def __init__(self, surprisals: np.ndarray) -> None:
        self._surprises = surprisals
        self._memo: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate a batch of texts, decoding each distinct word that looks obfuscated once."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "\n", "")
        )
        word_offsets = _word_boundaries(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        vocab = words.dictionary.cast(pa.string())
        is_suspect = pc.or_(
            pc.match_substring_regex(vocab, _OBFUSCATION_PATTERN),
            self._stretched(vocab),
        )
        decoded = pa.array(
            map(self._recall, vocab.filter(is_suspect).to_pylist()), pa.string()
        )
        restored_vocab = pc.replace_with_mask(vocab, is_suspect, decoded)
        data, restored_offsets = flatten_bytes(restored_vocab.take(words.indices))
        restored = to_binary_array(
            data, restored_offsets[np.searchsorted(word_offsets, offsets)]
        )
        return pc.binary_slice(restored, 0, -1).cast(pa.string())

    def decode(self, word: str) -> str:
        """Return the lowest-cost decoding of a word. Viterbi states are language model contexts."""
        surprisals = memoryview(self._surprises)
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in build_lattice(word + "\n"):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for character, channel_cost in candidates:
                symbol = _symbol_id(character)
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if character:
                        ngram_id = context * _NUM_SYMBOLS + symbol
                        cost += surprisals[ngram_id]
                        context = ngram_id % _NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (character, backpointer))
            paths = next_paths
        characters, backpointer = [], paths[0][1]
        while backpointer:
            character, backpointer = backpointer
            characters.append(character)
        return "".join(reversed(characters))[:-1]

    def surprise(self, text: str) -> float:
        """Return the negative log probability of a text's words under the language model."""
        return float(
            self._surprises[
                _ngram_ids(to_letter_code_points(pa.array([text]))[0])
            ].sum()
        )

    def _recall(self, word: str) -> str:
        if len(word) > _CACHE_MAX_KEY_CHARS:
            return self.decode(word)
        if word not in self._memo:
            if len(self._memo) >= _CACHE_MAX_ENTRIES:
                self._memo.clear()
            self._memo[word] = self.decode(word)
        return self._memo[word]

    def _stretched(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words with a tripled letter, or a doubled one the model finds unlikely."""
        letters, offsets = to_letter_code_points(words)
        ngram_ids = _ngram_ids(letters)
        repeat_idx = (
            np.flatnonzero((letters[1:] == letters[:-1]) & (letters[1:] != ord(" ")))
            + 1
        )
        surprisal = (
            self._surprises[ngram_ids[repeat_idx]]
            + self._surprises[ngram_ids[repeat_idx + 1]]
        )
        suspect_idx = repeat_idx[
            (letters[repeat_idx + 1] == letters[repeat_idx])
            | (surprisal > _DOUBLING_COST)
        ]
        is_elongated = np.zeros(len(words), bool)
        is_elongated[np.searchsorted(offsets, suspect_idx, "right") - 1] = True
        return is_elongated


def build_lattice(word: str) -> Iterator[list[Reading]]:
    """Yield each character's candidate readings and costs. An empty reading is a deletion."""
    lowered = ["\n", "\n", *map(str.lower, word), "\n", "\n"]
    is_letter_like = [
        character.isalpha() or character in CHAR_SUBSTITUTIONS for character in lowered
    ]
    char_after_run = lowered[1:]
    for i in reversed(range(len(lowered) - 2)):
        if lowered[i] == lowered[i + 1]:
            char_after_run[i] = char_after_run[i + 1]
    for i, character in enumerate(word, 2):
        current, is_letter = lowered[i], character.isalpha()
        is_repeat = current == lowered[i - 1]
        if is_letter and not is_repeat and current not in CHAR_SUBSTITUTIONS:
            yield [(character, 0.0)]
            continue
        is_stray_symbol = current in CHAR_SUBSTITUTIONS and (
            current.isalnum() or char_after_run[i].isalnum()
        )
        is_tripled = is_letter and is_repeat and current == lowered[i - 2]
        candidates = [
            (character, _STRAY_SYMBOL_COST if is_stray_symbol or is_tripled else 0.0)
        ]
        if is_stray_symbol or not (is_repeat or current == lowered[i + 1]):
            candidates += [
                (letter, _SUBSTITUTION_COST)
                for letter in CHAR_SUBSTITUTIONS.get(current, "")
            ]
        if is_repeat and (is_letter or is_stray_symbol):
            is_elongated = current in (lowered[i - 2], lowered[i + 1])
            candidates.append(
                ("", _CHAR_REPEAT_COST if is_elongated else _DOUBLING_COST)
            )
        elif current in SEPARATORS and is_letter_like[i - 1] and is_letter_like[i + 1]:
            is_spaced = not (lowered[i - 2].isalnum() or lowered[i + 2].isalnum())
            candidates.append(
                (
                    "",
                    (
                        _SPLIT_COST
                        if current.isascii() and not is_spaced
                        else _SPACING_COST
                    ),
                )
            )
        yield candidates


def _deobfuscate_batch(decoder: Decoder, texts: pa.Array) -> dict[str, pa.Array]:
    return {"restored_text": decoder.restore(texts)}


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word boundary offsets, merging runs of three or more single-character tokens."""
    is_whitespace = data <= ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[:-1] & ~is_whitespace[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    lead_bytes = data[starts]
    next_lead_bytes = data.take(
        starts + 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0),
        mode="clip",
    )
    is_word_byte = np.arange(256) >= 0x80
    is_word_byte[list((string.ascii_letters + string.digits).encode())] = True
    is_single_char = ~is_word_byte[next_lead_bytes]
    interior_idx = (
        np.flatnonzero(is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:])
        + 1
    )
    is_boundary[starts[interior_idx]] = is_boundary[starts[interior_idx + 1]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _symbol_id(character: str) -> int:
    if not character.isalpha():
        return 0
    code_point = ord(character.lower()[0])
    return (
        code_point % _NUM_SYMBOLS
        if code_point <= ord("z")
        else 27 + code_point % _NUM_SHARED_SYMBOLS
    )


def _ngram_ids(letters: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each position. Contexts stop at word boundaries."""
    code_points = np.arange(letters.max(initial=0) + 1)
    lookup_table = np.where(
        code_points <= ord("z"),
        code_points % _NUM_SYMBOLS,
        27 + code_points % _NUM_SHARED_SYMBOLS,
    )
    symbols = np.pad(lookup_table.astype(np.int32).take(letters), (_NGRAM_ORDER - 1, 0))
    ngram_ids = symbols[_NGRAM_ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = symbols[_NGRAM_ORDER - 1 - lag : -lag] * in_word
        ngram_ids += lagged_symbols * _NUM_SYMBOLS**lag
        in_word = lagged_symbols > 0
    return ngram_ids


def _surprises(counts: np.ndarray) -> np.ndarray:
    """Compute the surprisal (-log p) of each n-gram's last symbol with Witten-Bell interpolation."""
    counts.flat[0] = 0
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
        num_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (order_counts + num_types * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + num_types
        )
    # Additional spaces and punctuation after a word boundary have zero cost.
    probabilities.flat[0] = 1
    return -np.log(probabilities).astype(np.float32).ravel()
