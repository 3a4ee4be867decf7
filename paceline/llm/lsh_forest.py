"""Word shingling, MinHash signatures and the LSH forest (Bawa, Condie and Ganesan, 2005)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from paceline.llm.batches import flatten_bytes, slice_rows_by_bytes
from paceline.llm.hashing import mix_bits, span_hashes, rolling_hashes

_BATCH_BYTES = 1 << 17
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries, each indexing sets by a signature of ``depth`` MinHash values."""

    trees: int = 40
    depth: int = 10
    seed: int = 0

    def recall(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two sets with this similarity share a prefix in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def shortest_prefix(self, similarity: float, target_recall: float) -> int:
        """Return the prefix length a search must back off to in order to reach ``target_recall``."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(similarity, prefix_length) >= target_recall:
                return prefix_length
        raise ValueError(f"{self.trees} trees cannot reach a recall of {target_recall}")

    def labels(self, sets: list[np.ndarray], prefix_length: int) -> np.ndarray:
        """Return the first ``prefix_length`` MinHash values of each set's signature in each tree."""
        hash_seeds = np.arange(self.trees * self.depth, dtype=np.uint64) + np.uint64(
            self.seed << 32
        )
        odd_multipliers = mix_bits(hash_seeds + 1).astype(np.uint32) | 1
        multipliers = odd_multipliers.reshape(self.trees, self.depth)[
            :, :prefix_length
        ].ravel()
        signatures = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            hashes = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures.reshape(len(sets), self.trees, prefix_length)

    def subtrees(self, sets: list[np.ndarray], prefix_length: int) -> np.ndarray:
        """Return, for each set and tree, a hash key for the set's node at depth ``prefix_length``."""
        node_keys = np.arange(self.trees, dtype=np.uint64) << 32
        for minhashes in np.moveaxis(self.labels(sets, prefix_length), 2, 0):
            node_keys = mix_bits(node_keys + minhashes)
        return node_keys.view(np.int64)

    def candidates(
        self,
        sets: list[np.ndarray],
        eligible: np.ndarray,
        similarity: float,
        target_recall: float,
    ) -> np.ndarray:
        """Return a mask of the ``eligible`` pairs of sets that collide in at least one tree.

        Each trie is stored as sorted signatures, so a node is a contiguous run with a common prefix.
        The search starts at the leaves and shortens the prefix in all trees synchronously. It stops
        for a set once all its eligible pairs have collided, or once a pair with the given
        ``similarity`` would have collided with probability at least ``target_recall``.
        """
        signatures = self.labels(sets, self.depth).T
        order = np.lexsort(signatures[::-1])
        sorted_signatures = np.take_along_axis(signatures, order[None], axis=2)
        common_lengths = np.logical_and.accumulate(
            sorted_signatures[..., 1:] == sorted_signatures[..., :-1]
        ).sum(axis=0)

        collided = np.zeros_like(eligible)
        node_ids = np.zeros(order.shape, np.min_scalar_type(len(sets)))
        for prefix_length in range(self.depth, 0, -1):
            active = np.flatnonzero((eligible & ~collided).any(axis=1))
            if not len(active):
                break
            np.put_along_axis(
                node_ids,
                order[:, 1:],
                np.cumsum(common_lengths < prefix_length, axis=1),
                axis=1,
            )
            collided[active] = (node_ids[:, active, None] == node_ids[:, None, :]).any(
                axis=0
            )
            if self.recall(similarity, prefix_length) >= target_recall:
                break
        return collided & eligible


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Words are split on ASCII whitespace. A shorter text has one shingle, or none if it is empty.
    """
    for row_slice in slice_rows_by_bytes(texts, _BATCH_BYTES):
        data, offsets = flatten_bytes(texts[row_slice])
        data = np.insert(data, offsets, ord(" "))
        boundaries = (
            np.flatnonzero(np.diff((data == ord(" ")) | (data - np.uint8(9) < 5))) + 1
        )
        word_hashes = span_hashes(data, boundaries[::2], boundaries[1::2])
        shingles = mix_bits(rolling_hashes(word_hashes, shingle_size))
        word_offsets = np.searchsorted(
            boundaries[::2], offsets + np.arange(len(offsets))
        )
        for start, end in pairwise(word_offsets.tolist()):
            if end - start >= shingle_size:
                text_shingles = np.sort(shingles[start : end - shingle_size + 1])
                yield text_shingles[
                    np.append(True, text_shingles[1:] != text_shingles[:-1])
                ]
            else:
                yield mix_bits(rolling_hashes(word_hashes[start:end], end - start))


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact intersection size for each pair of sets. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)))
    num_shared = shingle_ids.max(initial=-1) + 1
    chunk_size = (1 << 21) // len(sets)
    for start in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        counts += incidence @ incidence.T
    return counts
