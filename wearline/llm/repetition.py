"""Quality filters that reject short or repetitive documents, using a suffix array to detect repetition.

Suffixes that start with the same k words form an interval of the suffix array whose longest common prefixes (LCP) are
all at least k. The deepest interval containing a suffix thus gives the longest repeat starting at that position. All
documents in a batch share one suffix array, because the same word maps to a different symbol in each document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.batches import (
    apply_kernel,
    to_struct_array,
    lengths_to_offsets,
    spans_to_mask,
    mask_to_spans,
    offsets_to_row_indices,
)
from wearline.llm.frames import wrap_row, unwrap_row
from wearline.llm.text import WHITESPACE, null_to_empty, split_words

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_covered_words bigint, longest_repeat bigint, repeat_spans array<struct<start: int, stop: int>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them in repeated windows
    of ``window_words``. In addition, repeats of ``min_repeat_words`` or more may cover at most ``max_covered_share`` of
    the words, and no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 10
    window_words: int = 5
    max_window_percent: int = 20
    min_repeat_words: int = 3
    max_covered_share: float = 0.75
    max_repeat_words: int = 200

    def __post_init__(self) -> None:
        if min(self.window_words, self.min_repeat_words) < 1:
            raise ValueError(f"A repeat has at least one word: {self}")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each full text, plus the ``base_failed`` and ``kept`` flags. Requires no shuffle.

    - ``n_words``, ``word_chars``: number of words and of their code points; ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in windows that occur at least twice, including the first and overlapping occurrences.
    - ``repeat_spans``: the union of the maximal repeats, as word positions; ``n_covered_words``: its size.
    - ``longest_repeat``: length of the longest repeated word sequence.

    Null or empty text scores 0 on every metric, so it is rejected as too short. Rows are evaluated independently.
    """
    return unwrap_row(
        _apply_quality_rules(docs, rules), "measures.*", "base_failed", "kept"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only the input columns."""
    return unwrap_row(_apply_quality_rules(docs, rules).filter("kept"))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    metrics = F.col("measures")
    base_failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_window_percent * metrics.n_words
    )
    is_repetitive = (
        metrics.n_covered_words > rules.max_covered_share * metrics.n_words
    ) | (metrics.longest_repeat > rules.max_repeat_words)
    metrics_df = wrap_row(
        docs,
        measures=apply_kernel(
            partial(_compute_metrics, rules=rules),
            null_to_empty("text"),
            _METRICS_SCHEMA,
        ),
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    )


def _compute_metrics(texts: pa.StringArray, rules: QualityRules) -> pa.StructArray:
    words, offsets = split_words(texts)
    doc_indices = offsets_to_row_indices(offsets)
    lengths = compute_repeat_lengths(
        words.dictionary_encode().indices.to_numpy(), offsets
    )
    # Keep only maximal repeats: one that extends to the preceding word is contained in a longer repeat.
    maximal_starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))

    def build_repeat_mask(min_words: int) -> np.ndarray:
        starts = maximal_starts[lengths[maximal_starts] >= min_words]
        return spans_to_mask(starts, starts + lengths[starts], len(words))

    repeat_mask = build_repeat_mask(rules.min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[maximal_starts], lengths[maximal_starts])
    word_chars, n_symbols, n_dup_lines = np.int64(
        [*map(_compute_basic_counts, texts.cast(pa.binary()).to_pylist())]
    ).T
    return to_struct_array(
        n_words=np.diff(offsets),
        word_chars=word_chars,
        n_symbols=n_symbols,
        n_dup_lines=n_dup_lines,
        n_repeat_words=np.diff(
            lengths_to_offsets(build_repeat_mask(rules.window_words))[offsets]
        ),
        n_covered_words=np.diff(lengths_to_offsets(repeat_mask)[offsets]),
        longest_repeat=longest_repeat,
        repeat_spans=mask_to_spans(repeat_mask, offsets),
    )


def _compute_basic_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES))
    return (
        word_chars,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
    )


def compute_repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each word position, return the length of the longest sequence starting there that repeats in its document."""
    # Append a unique sentinel to each document so that common prefixes never cross a document boundary.
    symbols = np.insert(
        offsets_to_row_indices(offsets) << 32 | word_ids,
        offsets[1:],
        -np.arange(1, len(offsets)),
    )
    suffixes, ranks = _build_suffix_array(symbols)
    lcp = np.concatenate(
        [[0], _common_prefix_lengths(suffixes[:-1], suffixes[1:], ranks), [0]]
    )
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return np.delete(lengths, offsets[1:] + np.arange(len(offsets) - 1))


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes in each round.

    ``ranks[k]`` is equal for suffixes that share their first 2^k symbols.
    """
    suffixes = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int32)
    ranks, tied, keys = [], suffixes.copy(), symbols
    while True:
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        ranks.append(rank.copy())
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        if not len(tied):
            return suffixes, ranks
        starts = suffixes[tied]
        keys = (
            rank[starts].astype(np.int64) << 32 | rank[starts + 2 ** (len(ranks) - 1)]
        )


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the LCP length of each suffix pair by binary lifting, starting with the largest power of two."""
    pairs_by_level, pairs = [], np.arange(len(left))
    for rank in ranks:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        pairs_by_level.append(pairs)
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks))):
        rank, pairs = ranks[level], pairs_by_level[level]
        n_matched = lcp[pairs]
        lcp[pairs[rank[left[pairs] + n_matched] == rank[right[pairs] + n_matched]]] += (
            2**level
        )
    return lcp
