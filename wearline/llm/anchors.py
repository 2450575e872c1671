"""Split texts into overlapping segments so that identical byte windows can be shuffled to the same partition.

A window's *anchor* is its minimizer (Roberts et al., 2004): the lowest hash of its fixed-length substrings, so it
depends only on the window. A *segment* holds consecutive windows with the same anchor; each window is in exactly one.

Boilerplate causes skew by mapping many distinct segments to one anchor. The windows of such a *hot* anchor are
re-anchored on longer substrings, which include the context around the boilerplate, up to the entire window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    slice_by_bytes,
)
from wearline.storage import checkpoint_dataframe

# Bytes of text hashed per block. Hashes take eight bytes per input byte and should fit in the CPU cache.
_HASHED_BYTES = 2**15

# Hot anchors are detected on a sample of text chunks, much as a range partitioner samples to choose its bounds.
_CHUNK_BYTES = 2**14
_CHUNKS_PER_PROBE = 64

# Maximum number of hot anchors sent to the tasks per anchor length (2 MB). The hottest ones are kept.
_MAX_HOT_ANCHORS = 2**18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Parallel arrays of each segment's source row, ``start`` and exclusive ``stop`` within that row, and anchor.

    A segment can contain duplicate windows only if its anchor occurs in it more than once (``recurs``).
    """

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    def only(self, mask: np.ndarray) -> Segments:
        return Segments(*(field[mask] for field in self))

    def contents(self, texts: pa.Array) -> pa.BinaryArray:
        text_bytes = texts.cast(pa.binary()).to_pylist()
        spans = zip(self.row.tolist(), self.start.tolist(), self.stop.tolist())
        return pa.array(
            [text_bytes[row][start:stop] for row, start, stop in spans], pa.binary()
        )


@dataclass(frozen=True)
class AnchorScheme:
    """Assigns anchors to ``window``-byte windows. ``crowded[level]`` lists the hot anchors to replace with longer ones.

    These lists only affect load balancing: identical windows always get the same anchor.
    """

    window: int
    crowded: tuple[np.ndarray, ...] = ()

    def anchor_bytes(self, level: int) -> int:
        """Return the anchor length: a third of the window at level 0, with each level adding 7/8 of the remainder."""
        return self.window - 2 * self.window // 3 // 8**level

    def segments(self, texts: pa.Array, level: int = 0) -> Segments:
        """Split all texts into segments, each shorter than two windows."""
        segments = self._cut(texts, self.anchor_bytes(level))
        if level == len(self.crowded):
            return segments
        hot_anchors = self.crowded[level]
        is_hot = (
            hot_anchors[
                np.searchsorted(hot_anchors, segments.anchor) % len(hot_anchors)
            ]
            == segments.anchor
        )
        coarse = segments.only(is_hot)
        fine = self.segments(coarse.contents(texts), level + 1)
        base = coarse.start[fine.row]
        rebased = fine._replace(
            row=coarse.row[fine.row], start=base + fine.start, stop=base + fine.stop
        )
        return Segments(*map(np.concatenate, zip(segments.only(~is_hot), rebased)))

    def _cut(self, texts: pa.Array, anchor_bytes: int) -> Segments:
        content, offsets = flatten_bytes(texts)
        minimizers = np.empty(max(len(content) - self.window + 1, 0), np.int64)
        # Store each hash's position in its low bits to distinguish occurrences of the same anchor.
        hash_mask = -1 << (_HASHED_BYTES + self.window).bit_length()
        for pos in range(0, len(minimizers), _HASHED_BYTES):
            hashes = _substring_hashes(
                content[pos : pos + _HASHED_BYTES + self.window - 1], anchor_bytes
            )
            packed = hashes & hash_mask | np.arange(len(hashes))
            minimizers[pos : pos + _HASHED_BYTES] = _running_minimum(
                packed, self.window - anchor_bytes + 1
            )

        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        hash_changes = changes[
            (minimizers[changes] ^ minimizers[changes - 1]) & hash_mask != 0
        ]
        run_starts = np.sort(
            np.concatenate(
                [hash_changes, offsets[:-1][np.diff(offsets) >= self.window]]
            )
        )
        row = np.searchsorted(offsets, run_starts, side="right") - 1
        run_stops = np.minimum(
            np.append(run_starts[1:], len(minimizers)),
            offsets[row + 1] - self.window + 1,
        )
        # Split long runs, since in periodic text any number of consecutive windows can share an anchor.
        segment_offsets = lengths_to_offsets(
            np.maximum(-((run_starts - run_stops) // self.window), 0)
        )
        run_idx = offsets_to_row_indices(segment_offsets)
        start = (
            run_starts[run_idx]
            + (np.arange(len(run_idx)) - segment_offsets[run_idx]) * self.window
        )
        last = np.minimum(start + self.window, run_stops[run_idx]) - 1
        recurs = np.searchsorted(changes, start, side="right") < np.searchsorted(
            changes, last, side="right"
        )
        base = offsets[row[run_idx]]
        return Segments(
            row[run_idx],
            start - base,
            last + self.window - base,
            minimizers[start] & hash_mask,
            recurs,
        )


def build_balanced_anchor_scheme(
    texts: DataFrame, window: int, crowd_segments: int
) -> AnchorScheme:
    """Lengthen hot anchors until none has significantly more than ``crowd_segments`` distinct segments.

    ``texts`` must have a non-null ``text`` column and a ``lot`` column, a hash that differs between documents.
    """
    offsets = f"sequence(1, length(content) + 1, {_CHUNK_BYTES})"
    sampled_offsets = f"filter({offsets}, offset -> pmod(xxhash64(lot, offset), {_CHUNKS_PER_PROBE}) = 0)"
    chunks = f"transform({sampled_offsets}, offset -> substring(content, offset, {_CHUNK_BYTES + window - 1}))"
    sample = checkpoint_dataframe(
        texts.selectExpr("lot", "binary(text) AS content").selectExpr(
            f"explode({chunks}) AS chunk"
        )
    )

    scheme = AnchorScheme(window)
    while scheme.anchor_bytes(len(scheme.crowded)) < window:
        counts = (
            sample.mapInArrow(
                partial(_extract_anchors, anchoring=scheme),
                "anchor bigint, content binary",
            )
            .groupBy("anchor")
            .agg((F.count_distinct(F.xxhash64("content")) - 1).alias("n_others"))
            .filter(F.col("n_others") * _CHUNKS_PER_PROBE >= crowd_segments)
        )
        hot_keys = (
            counts.orderBy(F.desc("n_others"), "anchor")
            .limit(_MAX_HOT_ANCHORS)
            .toArrow()["anchor"]
            .to_numpy()
        )
        if not len(hot_keys):
            break
        scheme = replace(scheme, crowded=(*scheme.crowded, np.sort(hot_keys)))
    return scheme


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    for chunks in (
        batch["chunk"][rows]
        for batch in batches
        for rows in slice_by_bytes(batch["chunk"])
    ):
        segments = anchoring.segments(chunks)
        yield pa.record_batch(
            {"anchor": segments.anchor, "content": segments.contents(chunks)}
        )


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining the hashes of two shorter substrings."""
    covered = min(length, 8)
    padded = np.append(content, np.zeros(8, np.uint8))
    hashes = np.ndarray(
        len(content) - covered + 1, ">u8", padded, strides=(1,)
    ) >> 8 * (8 - covered)
    while True:
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32
        if not (step := min(covered, length - covered)):
            return hashes.view(np.int64)
        hashes = 3 * hashes[:-step] + hashes[step:]
        covered = covered + step


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
