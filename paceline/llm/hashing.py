"""Vectorised 64-bit hashing of sliding windows and spans. All arithmetic is modulo 2**64."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MODULUS = 1 << 64
# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of ``window_size`` values."""
    hashes = (values + np.uint64(1)) * np.uint64(_FIRST_MIX)
    for step in _doubling_steps(window_size):
        combined = hashes[:-step] * np.uint64(pow(_BASE, step, _MODULUS))
        combined += hashes[step:]
        hashes = combined
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the hash of ``values[start:end]`` for each start and end."""
    powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers, out=prefix_sums[1:])
    inverse_powers = np.cumprod(
        np.full(len(values), pow(_BASE, -1, _MODULUS), np.uint64)
    )
    return mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _doubling_steps(window_size: int) -> Iterator[int]:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        yield step
        span += step
