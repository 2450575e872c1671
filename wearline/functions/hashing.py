"""Hash-based random sampling that is deterministic across partitioning and task retries."""

from __future__ import annotations

import math

import numpy as np

# The increment and the two multipliers of SplitMix64 (Steele et al., 2014).
_INCREMENT, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


def hash_keys(*keys: np.ndarray | int) -> np.ndarray:
    """Return a uniform 64-bit hash for each combination of integer keys, using NumPy broadcasting."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = (state ^ np.asarray(key).astype(np.uint64)) + _INCREMENT
        state = (state ^ state >> 30) * _FIRST
        state = (state ^ state >> 27) * _SECOND
        state ^= state >> 31
    return state


def poisson_counts(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to Poisson(1) bootstrap counts, so that each row is resampled independently of the others."""
    return np.searchsorted(_POISSON_CDF, hashes * 2.0**-64)
