"""Encode texts as little-endian uint32 token ids using a ``tokenizers`` file."""

from __future__ import annotations

from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from paceline.llm.batches import to_binary_array, flatten_bytes

ID_BYTES = 4

_WORDS_PER_CALL = 256
_CACHE_MAX_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120
# Synthetic text whose per-word and full-text ids match only if the tokenizer ignores case and whitespace.
_PROBE_TEXT = " It's  Two\twords, Then\n\n12 (or\r\nmore) end. "


class TextEncoder:
    """Encoder that matches ``tokenizers`` output without special tokens and appends an end id.

    A tokenizer that ignores case and whitespace and splits on punctuation encodes each word
    independently of its context. In that case, each distinct word is tokenized once and stored in a
    bounded cache. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end = end_id.to_bytes(ID_BYTES, "little")
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0
        self._by_word = self._encode_by_word(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, followed by the end id."""
        if self._by_word:
            ids = self._encode_by_word(texts)
        else:
            ids = pa.array(map(self._ids, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(_normalize_ascii_words(texts))
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _recall(self, words: np.ndarray) -> pa.Array:
        if self._memo_bytes > _CACHE_MAX_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache = self._memo
        uncached = [word for word in words if word not in cache]
        alpha_batches = batched(filter(str.isalpha, uncached), _WORDS_PER_CALL)
        for batch in chain(
            alpha_batches, ((word,) for word in uncached if not word.isalpha())
        ):
            ids = self._ids_of_words(batch)
            cache.update(zip(batch, ids))
            self._memo_bytes += _CACHE_ENTRY_BYTES * len(batch) + sum(
                map(len, chain(batch, ids))
            )
        return pa.array(list(map(cache.get, words)), pa.binary())

    def _ids_of_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode words in one call if each yields one end-of-word token, otherwise individually."""
        if len(words) > 1:
            joined_ids = self._ids(" ".join(words))
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(joined_ids, "<u4")]) + 1
            ) * ID_BYTES
            if len(ends) == len(words):
                return [
                    joined_ids[start:end]
                    for start, end in pairwise([0, *ends.tolist()])
                ]
        return list(map(self._ids, words))

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4").tobytes()


def _normalize_ascii_words(texts: pa.Array) -> pa.Array:
    """Lowercase capitalized ASCII words and split off trailing periods and commas.

    For example, " Word, " becomes " word , ".
    """
    data, offsets = flatten_bytes(texts)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_lower = data - np.uint8(ord("a")) < 26
    upper_indices = (
        np.flatnonzero(
            is_space[:-2] & (data[1:-1] - np.uint8(ord("A")) < 26) & is_lower[2:]
        )
        + 1
    )
    is_punct = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
    punct_indices = np.flatnonzero(is_lower[:-2] & is_punct & is_space[2:]) + 1
    data = data.copy()
    data[upper_indices] += ord("a") - ord("A")
    normalized = to_binary_array(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
    return normalized.view(pa.large_string())
