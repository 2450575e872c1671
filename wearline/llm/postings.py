"""Set operations on sorted lists of unique ids, using galloping search (Bentley and Yao, 1976; Demaine et al., 2000)."""

from __future__ import annotations

from itertools import permutations

import numpy as np

_SENTINEL_ID = np.iinfo(np.int64).max


def galloping_search(ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the number of ``ids`` less than each value in ``targets``, which must be sorted in ascending order.

    Each search starts from an earlier result, doubles its step until it overshoots, and then switches to binary search.
    Its cost is therefore logarithmic in the distance covered rather than in the list length. Searches run in vectorized
    batches: first the middle target, then the targets halfway between completed searches, and so on.
    """
    padded = np.append(ids, _SENTINEL_ID)
    positions = np.zeros(len(targets) + 1, np.int64)
    for stride in (1 << level for level in reversed(range(len(targets).bit_length()))):
        batch_targets = targets[stride - 1 :: 2 * stride]
        step = 1
        cursors = positions[: -stride : 2 * stride].copy()
        while (
            is_below_target := padded.take(cursors + (step - 1), mode="clip")
            < batch_targets
        ).any():
            cursors += step * is_below_target
            step *= 2
        while step := step // 2:
            cursors += step * (
                padded.take(cursors + (step - 1), mode="clip") < batch_targets
            )
        positions[stride :: 2 * stride] = cursors
    return positions[1:]


def difference(ids: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return the ``ids`` that do not appear in any of ``others``."""
    for other in filter(len, others):
        ids = ids[other.take(galloping_search(other, ids), mode="clip") != ids]
    return ids


def union(*posting_lists: np.ndarray) -> np.ndarray:
    """Return the sorted union of the lists. An id's output index is the sum of its ranks in the deduplicated lists."""
    disjoint = []
    for ids in sorted(posting_lists, key=len, reverse=True):
        disjoint.append(difference(ids, *disjoint))
    positions = [np.arange(len(ids)) for ids in disjoint]
    for i, j in permutations(range(len(disjoint)), 2):
        positions[i] += galloping_search(disjoint[j], disjoint[i])
    merged = np.empty(sum(map(len, disjoint)), np.int64)
    for indices, ids in zip(positions, disjoint):
        merged[indices] = ids
    return merged
