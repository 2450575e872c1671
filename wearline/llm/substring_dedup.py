"""Remove every passage that occurs more than once, with a count-min sketch as a prefilter.

1. Each partition counts its windows in a count-min sketch (Cormode and Muthukrishnan, 2005). A window is keyed by its
   *anchor*, its n-gram with the lowest hash. Identical windows have identical anchors, so the sketch never undercounts.
   A *run* of consecutive windows shares one anchor, so it is counted and queried only once.
2. The sketch grows with the corpus, so it is never collected or broadcast. It is split into fixed-size shards, and one
   task merges the partial counts for each shard. One run per anchor and partition queries the sketch, and the estimates
   are joined back to the documents. A run with an estimate of 1 is unique and needs no digest.
3. A second pass counts the remaining runs exactly, grouping by a 128-bit digest of their words. If a run's exact count
   equals its estimate, all of its windows are duplicates and no other run shares one, so no further check is needed.
4. Any other run is *ambiguous*. Its individual windows are counted in the same way, using one representative per group
   of identical runs. Windows that turn out to be unique are excluded, and the rest are removed.

A passage that makes up a third of the corpus therefore costs one counter, one query and one digest per partition, and
an n-gram that anchors many different runs is distributed by their digests, so neither becomes a hot key.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.batches import (
    apply_kernel,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    spans_to_mask,
    mask_to_spans,
    slice_by_bytes,
)
from wearline.llm.frames import wrap_row, unwrap_row
from wearline.llm.text import digest, null_to_empty, split_words, to_valid_utf8
from wearline.partitioning import get_parallelism

# One odd multiplier per sketch row. Also used for hash mixing.
_MULTIPLIERS = np.uint64([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9])

# Eight counters per run and row give a false positive rate of about 1 in 70. Neither heuristic affects the result.
_COUNTERS_PER_RUN = 8
_BYTES_PER_WORD = 6

# A partition with more than this many slices of text emits multiple sketches.
_SLICES_PER_SKETCH = 32

_POSITION_MASK = np.uint64(2**32 - 1)
_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")
_RUN = "document binary, start int, length int"
_DIGEST = "high bigint, low bigint"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, sketch_width: int = 2**21
) -> DataFrame:
    """Remove from ``text`` the words of any window that also occurs elsewhere, in the same document or another.

    Duplicates are detected on the input, and all occurrences are removed. Adds ``n_words`` (original word count),
    ``n_removed`` (removed word count) and ``removed_spans`` (their positions). Each word is removed with its trailing
    whitespace; all other text is preserved. Texts shorter than a window are unchanged, and nulls become empty strings.
    Repeated rows count as duplicates. ``sketch_width``, the counters per row of a shard, only affects performance.
    """
    if min(window_words, sketch_width) < 1:
        raise ValueError(
            "A window needs at least one word, and the sketch at least one counter."
        )
    keyed_df = with_document_key(docs)
    # Every kernel takes the whole ``row``, so the joins reuse one shuffle of the texts regardless of column pruning.
    prefiltered_df = keyed_df.join(
        estimate_run_counts(keyed_df, window_words, sketch_width), "document", "left"
    )
    unique_windows_df = find_unique_windows(
        keyed_df.join(find_ambiguous_runs(prefiltered_df, window_words), "document"),
        window_words,
    )
    dedup_result = apply_kernel(
        partial(_cut, window=window_words),
        F.struct("row", "estimated", "alone"),
        _RESULT_SCHEMA,
    )
    return unwrap_row(
        prefiltered_df.join(unique_windows_df, "document", "left").withColumn(
            "cut", dedup_result
        ),
        "cut.*",
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row and add ``document``, a 128-bit digest of its ID and text that Spark infers as non-nullable."""
    document_key = digest(
        F.concat(F.xxhash64("doc_id").cast("string"), F.lit(" "), null_to_empty("text"))
    )
    return wrap_row(
        docs.withColumn("text", to_valid_utf8("text")),
        document=F.coalesce(document_key, F.lit(b"")),
    )


def estimate_run_counts(keyed_df: DataFrame, window: int, width: int) -> DataFrame:
    """Build the prefilter sketch and return the queried runs and their estimated counts for each ``document``."""
    n_bytes = keyed_df.agg(F.sum(F.octet_length("row.text"))).first()[0] or 0
    windows_per_run = (window - _anchor_length(window)) / 2 + 1
    n_counters = _COUNTERS_PER_RUN * n_bytes / _BYTES_PER_WORD / windows_per_run
    n_shards = max(
        math.ceil(n_counters / width), get_parallelism(keyed_df.sparkSession)
    )
    sketches_df = keyed_df.select("document", "row.text").mapInArrow(
        partial(_sketch_partition, window=window, n_shards=n_shards, width=width),
        "shard bigint, cells array<int>, counts array<int>, "
        "anchor array<bigint>, document array<binary>, start array<int>, length array<int>",
    )
    estimates_df = sketches_df.groupBy("shard").applyInArrow(
        lambda partial_sketches: _merge_and_query_sketch(partial_sketches, width),
        f"{_RUN}, estimate bigint",
    )
    # A document's runs are in different shards, so partial aggregation before the shuffle would not help.
    run_estimates = F.collect_set(F.struct("start", "length", "estimate")).alias(
        "estimated"
    )
    return estimates_df.repartition("document").groupBy("document").agg(run_estimates)


def find_ambiguous_runs(prefiltered_df: DataFrame, window: int) -> DataFrame:
    """Return, per ``document``, the runs whose ``copies`` differ from their estimate. Identical runs appear once."""
    candidates_df = prefiltered_df.mapInArrow(
        partial(_hash_candidate_runs, window=window),
        f"{_RUN}, estimate bigint, {_DIGEST}",
    )
    return (
        candidates_df.groupBy("high", "low")
        .agg(
            F.count("*").alias("copies"),
            F.max("estimate").alias("estimate"),
            F.min(F.struct("document", "start", "length")).alias("first"),
        )
        .filter("copies <> estimate")
        .groupBy("first.document")
        .agg(
            F.collect_list(F.struct("first.start", "first.length", "copies")).alias(
                "doubtful"
            )
        )
    )


def find_unique_windows(ambiguous_df: DataFrame, window: int) -> DataFrame:
    """Return, per ``document``, the start positions of windows in ambiguous runs that occur once in the corpus."""
    windows_df = ambiguous_df.mapInArrow(
        partial(_hash_ambiguous_windows, window=window),
        f"document binary, start int, copies bigint, {_DIGEST}",
    )
    return (
        windows_df.groupBy("high", "low")
        .agg(
            F.sum("copies").alias("n"),
            F.max("document").alias("document"),
            F.max("start").alias("start"),
        )
        .filter("n = 1")
        .groupBy("document")
        .agg(F.collect_list("start").alias("alone"))
    )


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], window: int, n_shards: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard with the partition's non-zero counters and the first run of each anchor."""

    def extract_runs(docs: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = split_words(docs["text"])
        anchors, run_starts, lengths = _find_anchor_runs(words, offsets, window)
        return pa.record_batch(
            {"anchor": anchors}
            | _locate_words(docs, offsets, run_starts)
            | {"length": lengths}
        )

    run_batches = (
        extract_runs(batch[row_slice])
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    for runs in map(pa.concat_batches, batched(run_batches, _SLICES_PER_SKETCH)):
        anchors, first_indices, counts = np.unique(
            runs["anchor"].to_numpy(), return_index=True, return_counts=True
        )
        shard_ids = anchors % n_shards
        shard_size = len(_MULTIPLIERS) * width
        counters, inverse = np.unique(
            (
                shard_ids[:, None] * shard_size + _counter_indices(anchors, width)
            ).ravel(),
            return_inverse=True,
        )
        shards, n_queries = np.unique(shard_ids, return_counts=True)
        counter_offsets = np.searchsorted(
            counters, np.append(shards, n_shards) * shard_size
        )
        sketch = {
            "shard": shards,
            "cells": to_list_array(counter_offsets, np.int32(counters % shard_size)),
            "counts": to_list_array(
                counter_offsets,
                np.int32(np.bincount(inverse, counts.repeat(len(_MULTIPLIERS)))),
            ),
        }
        queries = runs.take(first_indices[np.argsort(shard_ids, kind="stable")])
        yield pa.record_batch(
            sketch
            | {
                name: to_list_array(lengths_to_offsets(n_queries), queries[name])
                for name in queries.column_names
            }
        )


def _merge_and_query_sketch(partial_sketches: pa.Table, width: int) -> pa.Table:
    """Sum the partial counts for one shard and estimate each run's count as the minimum of its counters."""
    columns = {
        name: partial_sketches[name].combine_chunks().flatten()
        for name in partial_sketches.column_names
        if name != "shard"
    }
    merged_counts = np.bincount(
        columns.pop("cells").to_numpy(),
        columns.pop("counts").to_numpy(),
        len(_MULTIPLIERS) * width,
    )
    estimates = merged_counts[
        _counter_indices(columns.pop("anchor").to_numpy(), width)
    ].min(axis=1)
    return pa.table(columns | {"estimate": estimates.astype(np.int64)})


def _counter_indices(anchors: np.ndarray, width: int) -> np.ndarray:
    """Return each anchor's counter index for every row of its shard."""
    columns = (anchors.view(np.uint64)[:, None] * _MULTIPLIERS >> 32).astype(
        np.int64
    ) % width
    return columns + width * np.arange(len(_MULTIPLIERS))


def _find_anchor_runs(
    words: pa.BinaryArray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor hash, first word index and window count of each run of windows that share an anchor."""
    ngram_hashes = _rolling_reduce(
        _hash_words(words)[0], _anchor_length(window), _combine_hashes
    )
    # Pack the position into the low bits so that ties for the minimum resolve to the leftmost n-gram.
    packed = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    starts = np.flatnonzero(_is_window_start(offsets, window))
    anchor_positions = (
        _rolling_reduce(packed, window - _anchor_length(window) + 1, np.minimum)[starts]
        & _POSITION_MASK
    ).astype(np.int64)
    first_indices = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    return (
        ngram_hashes[anchor_positions[first_indices]].view(np.int64),
        starts[first_indices],
        np.int32(np.diff(first_indices, append=len(starts))),
    )


def _locate_words(
    docs: pa.RecordBatch, offsets: np.ndarray, word_indices: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Map each flat word index to its ``document`` and its ``start`` position within that document."""
    row_indices = np.searchsorted(offsets, word_indices, side="right") - 1
    return {
        "document": docs["document"].take(row_indices),
        "start": np.int32(word_indices - offsets[row_indices]),
    }


def _hash_candidate_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a digest row per run not proven unique by the sketch. Runs that were not queried get an estimate of 0."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["row"].field("text"))
    ):
        words, offsets = split_words(docs["row"].field("text"))
        _, run_starts, lengths = _find_anchor_runs(words, offsets, window)
        start, _, sketch_estimates = (
            field.to_numpy() for field in docs["estimated"].flatten().flatten()
        )
        estimates = np.zeros(len(run_starts), np.int64)
        estimates[
            np.searchsorted(
                run_starts, _document_word_offsets(docs["estimated"], offsets) + start
            )
        ] = sketch_estimates
        is_candidate = estimates != 1
        run_starts = run_starts[is_candidate]
        lengths = lengths[is_candidate]
        high, low = _hash_passages(words, run_starts, run_starts + lengths + window - 1)
        columns = {
            "length": lengths,
            "estimate": estimates[is_candidate],
            "high": high,
            "low": low,
        }
        yield pa.record_batch(_locate_words(docs, offsets, run_starts) | columns)


def _hash_ambiguous_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a digest row for each window of an ambiguous run."""
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["row"].field("text"))
    ):
        words, offsets = split_words(docs["row"].field("text"))
        start, length, counts = (
            field.to_numpy() for field in docs["doubtful"].flatten().flatten()
        )
        run_starts = _document_word_offsets(docs["doubtful"], offsets) + start
        window_starts = np.repeat(
            run_starts - lengths_to_offsets(length)[:-1], length
        ) + np.arange(length.sum())
        word_mask = spans_to_mask(window_starts, window_starts + window, len(words))
        filtered_starts = lengths_to_offsets(word_mask)[window_starts]
        high, low = (
            _rolling_reduce(half, window, _combine_hashes)[filtered_starts]
            for half in _hash_words(words.filter(word_mask))
        )
        columns = {
            "copies": np.repeat(counts, length),
            "high": high.view(np.int64),
            "low": low.view(np.int64),
        }
        yield pa.record_batch(_locate_words(docs, offsets, window_starts) | columns)


def _cut(docs: pa.StructArray, window: int) -> pa.StructArray:
    rows, run_estimates, unique_starts = docs.flatten()
    texts = rows.field("text")
    words, offsets = split_words(texts)
    is_duplicate = _is_candidate(run_estimates, offsets, window)
    is_duplicate[
        _document_word_offsets(unique_starts, offsets)
        + unique_starts.flatten().to_numpy()
    ] = False
    starts = np.flatnonzero(is_duplicate)
    is_removed = spans_to_mask(starts, starts + window, len(words))
    n_removed = np.diff(lengths_to_offsets(is_removed)[offsets])
    output_texts = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        retained_positions = np.flatnonzero(
            ~is_removed[offsets[row] : offsets[row + 1]]
        ).tolist()
        tokens = (
            _WORD_WITH_TRAILING_SPACE.findall(output_texts[row])
            if retained_positions
            else []
        )
        leading_whitespace = output_texts[row].removesuffix(output_texts[row].lstrip())
        output_texts[row] = leading_whitespace + b"".join(
            [tokens[position] for position in retained_positions]
        )
    return to_struct_array(
        text=pa.array(output_texts, pa.string()),
        n_words=np.diff(offsets),
        n_removed=n_removed,
        removed_spans=mask_to_spans(is_removed, offsets),
    )


def _anchor_length(window: int) -> int:
    """Return the anchor length in words. Longer anchors match less often by chance; shorter ones give longer runs."""
    return math.ceil(window * 2 / 7)


def _is_window_start(offsets: np.ndarray, window: int) -> np.ndarray:
    return np.arange(offsets[-1]) + window <= np.repeat(offsets[1:], np.diff(offsets))


def _document_word_offsets(lists: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Return the offset of the document's first word for each element of the per-document lists."""
    return np.repeat(offsets[:-1], lists.value_lengths().fill_null(0))


def _is_candidate(
    run_estimates: pa.ListArray, offsets: np.ndarray, window: int
) -> np.ndarray:
    start, length, estimate = (
        field.to_numpy() for field in run_estimates.flatten().flatten()
    )
    run_starts = _document_word_offsets(run_estimates, offsets) + start
    return _is_window_start(offsets, window) & ~spans_to_mask(
        run_starts, run_starts + length * (estimate == 1), offsets[-1]
    )


def _hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Return each word's 128-bit hash as two rows of 64-bit halves."""
    encoded = words.dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return (
        np.frombuffer(digests, np.uint64)
        .reshape(-1, 2)
        .T.take(encoded.indices.to_numpy(), axis=1)
    )


def _hash_passages(
    words: pa.BinaryArray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the 128-bit hash of each ``[start, stop)`` word span as two rows of 64-bit halves."""
    joined_text = pc.binary_join(
        to_list_array(lengths_to_offsets([len(words)]), words), b" "
    )[0].as_py()
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    byte_ranges = zip(offsets[starts].tolist(), (offsets[stops] - 1).tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(joined_text[start:stop]) for start, stop in byte_ranges]
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _MULTIPLIERS[0] + second
    mixed ^= mixed >> 31
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def _rolling_reduce(
    values: np.ndarray,
    length: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeatedly doubling the span that an entry covers."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = reduce_fn(values[:-step], values[step:])
        span = span + step
    return values
