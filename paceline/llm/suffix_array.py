"""Suffix array construction by Lyndon grouping, and detection of repeated windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from paceline.llm.hashing import rolling_hashes, rolling_min


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Baier's algorithm (2016).

    Phase one groups the suffixes by their longest Lyndon prefix. Phase two scans the array left to
    right. For each suffix, it places the suffixes whose Lyndon prefix ends just before it into the
    next free slot of their groups. The algorithm needs no symbol renaming or recursion.
    """
    group, prev_smaller = _lyndon_groups(np.append(symbols.astype(np.int64), -1))
    n = len(symbols)
    result = [n] * (n + 1)
    free_slot = list(range(n + 1))
    for suffix in result:
        start = suffix - 1
        while start >= 0 and (group_id := group[start]):
            result[free_slot[group_id]] = start
            free_slot[group_id] += 1
            group[start] = 0
            start = prev_smaller[start]
    return np.array(result[1:], np.int64)


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of ``length``-symbol windows that occur more than once.

    Occurrences may be in the same text or in different texts. A symbol is an unsigned integer of
    any width, such as a byte or a word hash.

    Only suffixes at synchronising positions are sorted. Equal windows have their first such
    position at the same offset, so two windows are equal if and only if those suffixes share an LCP
    interval covering the rest of the window and the preceding symbols match.
    """
    radius = length // 4
    context_length = radius + min(length - 2 * radius, 8)
    starts, text_indices = _synchronising_positions(
        data, offsets, radius, context_length
    )
    if len(starts) < 2:
        return np.zeros(0, np.int64)
    ends = offsets[text_indices + 1]
    # Assign each window to the first synchronising position at or after its start.
    window_counts = starts - np.maximum(
        np.append(-1, starts[:-1]), offsets[text_indices] - 1
    )

    order = suffix_array(_phrase_ranks(data, starts, ends, context_length))
    starts, window_counts = starts[order], window_counts[order]
    lcp = _lcp_array(data, starts, ends[order], length)

    matches = []
    active = np.arange(len(starts))
    prefix_ids = np.zeros(len(starts), np.int64)
    for shift in range(radius + 1):
        interval_ids = np.cumsum(lcp < length - shift)[active]
        is_duplicate = (interval_ids[1:] == interval_ids[:-1]) & (
            prefix_ids[1:] == prefix_ids[:-1]
        )
        matches += [
            starts[side[is_duplicate]] - shift for side in (active[1:], active[:-1])
        ]
        # A stable sort on the preceding symbol keeps the extended suffixes in order.
        remaining = np.flatnonzero(window_counts[active] > shift + 1)
        prev_symbols = data[starts[active[remaining]] - shift - 1]
        symbol_order = np.argsort(prev_symbols, kind="stable")
        active, old_prefix_ids = (
            active[remaining[symbol_order]],
            prefix_ids[remaining[symbol_order]],
        )
        is_new_prefix = np.diff(old_prefix_ids, prepend=-1) != 0
        is_new_prefix[1:] |= np.diff(prev_symbols[symbol_order]) != 0
        prefix_ids = np.cumsum(is_new_prefix)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[np.concatenate(matches)] = True
    return np.flatnonzero(is_repeated)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id (the group's first slot) and its previous smaller suffix."""
    symbol_order = np.argsort(symbols, kind="stable")
    first_slots = np.searchsorted(symbols[symbol_order], symbols)
    suffix_at = symbol_order.tolist()
    slot_of = np.argsort(symbol_order).tolist()
    group = first_slots.tolist()
    group_size = np.bincount(first_slots, minlength=len(symbols)).tolist()
    prev_smaller = [-1] * len(symbols)

    group_end = len(symbols)
    while group_end:
        group_start = group[suffix_at[group_end - 1]]
        child_counts: dict[int, int] = {}
        for suffix in sorted(suffix_at[group_start:group_end]):
            parent = suffix - 1
            while parent >= 0 and group[parent] >= group_start:
                parent = prev_smaller[parent]
            prev_smaller[suffix] = parent
            if parent >= 0:
                child_counts[parent] = child_counts.get(parent, 0) + 1
        group_end = group_start

        # A parent's prefix is extended by this group's prefix once per child. It therefore sorts
        # after the rest of its own group, and parents with more children sort later.
        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, count in child_counts.items():
            subgroups.setdefault((-count, group[parent]), []).append(parent)
        for (_, old_group), parents in sorted(subgroups.items()):
            group_size[old_group] -= len(parents)
            new_group = old_group + group_size[old_group]
            group_size[new_group] = len(parents)
            for slot, parent in enumerate(parents, new_group):
                displaced = suffix_at[slot]
                suffix_at[slot_of[parent]], slot_of[displaced] = (
                    displaced,
                    slot_of[parent],
                )
                suffix_at[slot], slot_of[parent], group[parent] = (
                    parent,
                    slot,
                    new_group,
                )
    return group, prev_smaller


def _synchronising_positions(
    data: np.ndarray, offsets: np.ndarray, radius: int, context_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the synchronising positions and the index of the text containing each.

    Selection depends only on the next ``context_length`` symbols: a position is selected if the
    minimum of its next ``radius + 1`` hashes is the first or the last. This selects at least one of
    any ``radius + 1`` consecutive positions (Kempa and Kociumaka, 2019).
    """
    hashes = rolling_hashes(data, context_length - radius)
    min_hashes = rolling_min(hashes, radius)[:-1]
    last_hashes = hashes[radius:]
    starts = np.flatnonzero(
        (last_hashes < min_hashes) | (hashes[: len(min_hashes)] == min_hashes)
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + context_length <= offsets[text_indices + 1]
    return starts[in_bounds], text_indices[in_bounds]


def _phrase_ranks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray, context_length: int
) -> np.ndarray:
    """Dense-rank the phrases that span from each position through the context of the next one.

    With this overlap, only a text's last phrase can be a proper prefix of another, so phrase
    sequences sort in the same order as their underlying symbols.
    """
    ends = np.minimum(np.append(starts[1:], len(data)) + context_length, text_ends)
    raw_bytes = data.tobytes()
    byte_ranges = zip(
        (starts * data.itemsize).tolist(), (ends * data.itemsize).tolist()
    )
    phrases = [raw_bytes[start:end] for start, end in byte_ranges]
    return pc.rank(pa.array(phrases, pa.large_binary()), tiebreaker="dense").to_numpy()


def _lcp_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, capped at ``limit``."""
    windows = sliding_window_view(np.pad(data, (0, limit)), limit)
    lcp = np.zeros(len(starts), np.int64)
    chunk_size = max((1 << 20) // limit, 1)
    for offset in range(1, len(starts), chunk_size):
        chunk = windows[starts[offset - 1 : offset + chunk_size]]
        mismatches = chunk[1:] != chunk[:-1]
        lcp[offset : offset + chunk_size] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), limit
        )
    return np.minimum(lcp, np.minimum(ends - starts, np.roll(ends - starts, 1)))
