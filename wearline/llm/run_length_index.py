"""Run-length index (r-index; Gagie et al., 2020) and matching statistics for one block of strings.

A *row* is a suffix in sorted order, and the Burrows-Wheeler transform (BWT) lists the symbol before each row's suffix.
Duplicates and near duplicates lengthen BWT runs rather than adding new ones. The index stores a few values per run,
including suffix array samples at both ends, so its size scales with a block's distinct content, not its total length.

Matching statistics are streamed as in Boucher et al. (2021): each string is traversed backwards through the BWT. Within
a run, the match grows by one byte without accessing the text; at a run boundary, it resumes from the sample of the
nearest run of the same symbol. The strings are themselves indexed, so each is matched against its adjacent rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Byte b is encoded as symbol b + 1, reserving 0 as the string terminator. Seven symbols fit in one sort key.
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 7


class RunLengthIndex:
    """Run-length BWT index over ``copies[i]`` copies of each non-empty string ``content[bounds[i]:bounds[i + 1]]``.

    Run j starts at row ``starts[j]``. Prepending its symbol (LF mapping) maps it to the rows from ``targets[j]`` on.
    ``samples`` holds the text positions of the suffixes in each run's first and last rows.
    """

    def __init__(self, content: np.ndarray, bounds: np.ndarray, copies: np.ndarray):
        self.bounds = bounds
        text = np.insert(content + np.uint16(1), bounds[1:], 0)
        ends = np.flatnonzero(text == 0)
        string_ids = np.repeat(np.arange(len(copies)), np.diff(bounds) + 1)
        suffixes = build_suffix_array(text)
        # A duplicate's suffixes sort next to those of the original, so sort once and then repeat them.
        suffixes = suffixes.repeat(copies[string_ids[suffixes]])
        bwt = text[suffixes - 1]

        self.starts = np.flatnonzero(
            np.concatenate([[True], bwt[1:] != bwt[:-1], [True]])
        )
        self.symbols = bwt[self.starts[:-1]]
        self.samples = suffixes[self.starts[:-1]], suffixes[self.starts[1:] - 1]
        runs_by_symbol = np.argsort(self.symbols, kind="stable")
        run_lengths = np.diff(self.starts)[runs_by_symbol]
        self.targets = np.empty_like(runs_by_symbol)
        self.targets[runs_by_symbol] = run_lengths.cumsum() - run_lengths
        self._end_rows = np.unique(
            string_ids[suffixes[: copies.sum()]], return_index=True
        )[1]

        # LCP length between a run's last sample and the first sample of the next run of that symbol; -1 if none exists.
        is_same_symbol = np.diff(self.symbols[runs_by_symbol]) == 0
        prev_runs = runs_by_symbol[:-1][is_same_symbol]
        next_runs = runs_by_symbol[1:][is_same_symbol]
        left = self.samples[1][prev_runs]
        right = self.samples[0][next_runs]
        self._shared_above, self._shared_below = np.full(
            (2, len(self.symbols)), -1, np.int32
        )
        lcp = np.minimum(
            _common_prefix_lengths(text, left, right), ends[string_ids[left]] - left
        )
        self._shared_below[prev_runs] = self._shared_above[next_runs] = lcp

    def matching_statistics(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield content positions and the length of the longest repeated substring starting at each.

        Each iteration steps one byte backwards in every string. Matches never cross a string boundary.
        """
        order = np.argsort(-np.diff(self.bounds))
        string_starts = self.bounds[order]
        positions = self.bounds[order + 1]
        rows = self._end_rows[order]
        lcp_above = lcp_below = np.zeros(len(order), np.int32)
        while n_active := np.count_nonzero(positions > string_starts[: len(positions)]):
            positions = positions[:n_active] - 1
            rows = rows[:n_active]
            run = np.searchsorted(self.starts, rows, side="right") - 1
            run_offset = rows - self.starts[run]
            lcp_above = (
                np.where(run_offset == 0, self._shared_above[run], lcp_above[:n_active])
                + 1
            )
            lcp_below = (
                np.where(
                    rows + 1 == self.starts[run + 1],
                    self._shared_below[run],
                    lcp_below[:n_active],
                )
                + 1
            )
            rows = self.targets[run] + run_offset
            yield positions, np.maximum(lcp_above, lcp_below)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied suffixes in each round (Larsson and Sadakane, 2007).

    The text must end with 0 and must not contain consecutive zeros.
    """
    size = len(text)
    padded = np.append(text, np.zeros(_KEY_SYMBOLS, np.int64))
    keys = np.zeros(size, np.int64)
    prefix_length = _KEY_SYMBOLS
    for offset in range(prefix_length):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    suffixes = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    rows = tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[rows] = tied = tied[order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        group_rank = rank[tied] = np.maximum.accumulate(rows * is_group_start[:-1]) + 1
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = group_rank[still_tied] * (size + 1) + rank[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length for each pair of distinct positions, four symbols at a time."""
    padded = np.append(text, np.full(4, 2**16 - 1, np.uint16))
    packed_symbols = np.ndarray(
        len(text) + 1, "<u8", padded, strides=padded.strides
    ).copy()
    lengths = np.empty(len(left), np.int64)
    pairs = np.arange(len(left))
    offset = 0
    while len(pairs):
        diff_bits = packed_symbols[left + offset] ^ packed_symbols[right + offset]
        lengths[pairs] = (
            np.int64(np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4) + offset
        )
        matching = np.flatnonzero(diff_bits == 0)
        pairs = pairs[matching]
        left = left[matching]
        right = right[matching]
        offset = offset + 4
    return lengths
