"""Remove every long byte substring that occurs more than once (Lee et al., 2022), using run-length indexes.

An index of the whole corpus would not fit on one machine, so it is built in blocks:

1. Texts are split into segments such that identical windows share an anchor (:mod:`wearline.llm.anchors`).
2. Only the anchors are shuffled and counted. A segment with a unique anchor cannot match and is filtered out.
3. The remaining segments are shuffled by anchor. Each task batches complete anchor groups into blocks, builds each
   block's run-length Burrows-Wheeler transform, streams the matching statistics of every segment through it
   (:mod:`wearline.llm.run_length_index`), and emits the long matches.
4. The matches are joined back to their documents.

Hashes are only used for partitioning; every removed byte was matched in an index. Within a slice of texts, only the
first copy of a segment is routed to its anchor's task. The others are already flagged as duplicates, which is all an
index needs, so their keys are salted to keep a large group of duplicates from skewing one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.hashing import hash_keys
from wearline.llm.anchors import AnchorScheme, build_balanced_anchor_scheme
from wearline.llm.batches import (
    apply_kernel,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    spans_to_mask,
    flatten_bytes,
    mask_to_spans,
    offsets_to_row_indices,
    slice_by_bytes,
    rebatch_by_key,
)
from wearline.llm.frames import wrap_row, unwrap_row
from wearline.llm.run_length_index import RunLengthIndex
from wearline.llm.text import digest, null_to_empty
from wearline.partitioning import spread

# Approximate total size in bytes of a block's initial segments.
_BLOCK_BYTES = 2**19

# Maximum copies of a segment per block; additional copies overflow into later blocks.
_COPIES_PER_BLOCK = 16

_SEGMENT = "route bigint, has_twin boolean, owner bigint, start int"
_CUT = "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>, kept array<binary>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, crowd_segments: int = 4_096
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that also occurs at another position.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. Duplicates are
    detected on the input, and all occurrences are removed. Adds ``n_bytes`` (original size), ``n_removed``, the maximal
    ``removed_spans`` and ``kept_bytes``. If a span splits a character, ``text`` also omits the rest of that character.

    Nulls become empty strings, texts shorter than ``min_bytes`` are unchanged, and repeated rows count as duplicates.
    ``crowd_segments`` is the approximate maximum number of distinct segments that one anchor adds to a block, and only
    affects performance. Each text is shuffled once.
    """
    if min(min_bytes, crowd_segments) < 1:
        raise ValueError(
            "A repeat needs at least one byte, and a crowd at least one segment."
        )
    keys = {"owner": F.xxhash64("doc_id", "text"), "text_digest": digest("text")}
    keyed_df = wrap_row(docs.withColumn("text", null_to_empty("text")), **keys)
    anchoring = build_balanced_anchor_scheme(
        keyed_df.selectExpr("row.text", "owner AS lot"), min_bytes, crowd_segments
    )
    prefiltered_df = keyed_df.join(
        find_shared_segments(keyed_df, anchoring), "owner", "left"
    )
    matches_df = (
        find_long_matches(prefiltered_df, anchoring)
        .groupBy("owner")
        .agg(F.collect_set("match").alias("matches"))
    )
    # Both kernels take all columns of ``keyed_df``, so their joins reuse one shuffle regardless of column pruning.
    dedup_result = apply_kernel(_cut, F.struct("row", "text_digest", "matches"), _CUT)
    valid_text_sql = "array_join(transform(kept, piece -> btrim(make_valid_utf8(string(piece)), '\ufffd')), '')"
    output_columns = {
        "text": F.expr(f"if(n_removed = 0, row.text, {valid_text_sql})"),
        "kept_bytes": F.expr("binary(array_join(CAST(kept AS array<string>), ''))"),
    }
    deduplicated_df = (
        keyed_df.join(matches_df, "owner", "left")
        .withColumn("cut", dedup_result)
        .select("row", "cut.*")
    )
    return unwrap_row(
        deduplicated_df.withColumns(output_columns),
        "text",
        "n_bytes",
        "n_removed",
        "removed_spans",
        "kept_bytes",
    )


def find_shared_segments(keyed_df: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Collect the start offsets of segments with non-unique anchors into ``shared``, per ``owner`` of wrapped rows."""
    anchors_df = keyed_df.select("owner", "row.text").mapInArrow(
        partial(_route_anchors, anchoring=anchoring), f"{_SEGMENT}, recurs boolean"
    )
    return (
        anchors_df.withColumn("n_met", F.count("*").over(Window.partitionBy("route")))
        .filter("n_met > 1 OR has_twin OR recurs")
        .groupBy("owner")
        .agg(F.collect_set("start").alias("shared"))
    )


def find_long_matches(prefiltered_df: DataFrame, anchoring: AnchorScheme) -> DataFrame:
    """Index the ``shared`` segments in blocks and return an ``owner`` and ``match`` for each duplicate span."""
    segments_df = prefiltered_df.mapInArrow(
        partial(_route_segments, anchoring=anchoring),
        f"{_SEGMENT}, text_digest binary, content binary",
    )
    copy_index = (
        F.row_number().over(Window.partitionBy("route", "content").orderBy("owner")) - 1
    )
    return (
        spread(segments_df, "route")
        .withColumn("overflow", F.floor(copy_index / _COPIES_PER_BLOCK))
        .sortWithinPartitions("overflow", "route")
        .mapInArrow(
            partial(_find_block_matches, min_bytes=anchoring.window),
            "owner bigint, match struct<text_digest: binary, start: int, stop: int>",
        )
    )


def _compute_partition_keys(
    anchors: np.ndarray, values: np.ndarray, salt: int
) -> dict[str, np.ndarray]:
    """Key the first occurrence of each value by its anchor and the rest by the salted anchor, and flag duplicates."""
    _, first_indices, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    partition_keys = hash_keys(salt, anchors).view(np.int64)
    partition_keys[first_indices] = anchors[first_indices]
    return {"route": partition_keys, "has_twin": counts[inverse] > 1}


def _route_anchors(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        segments = anchoring.segments(docs["text"])
        location = {
            "owner": docs["owner"].take(segments.row),
            "start": np.int32(segments.start),
            "recurs": segments.recurs,
        }
        yield pa.record_batch(
            _compute_partition_keys(
                segments.anchor, segments.anchor, docs["owner"][0].as_py()
            )
            | location
        )


def _route_segments(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorScheme
) -> Iterator[pa.RecordBatch]:
    candidate_batches = (batch.filter(batch["shared"].is_valid()) for batch in batches)
    for docs in (
        batch[row_slice]
        for batch in candidate_batches
        for row_slice in slice_by_bytes(batch["row"])
    ):
        texts = docs["row"].field("text")
        shared_starts = docs["shared"]
        segments = anchoring.segments(texts)
        shared_keys = (
            offsets_to_row_indices(lengths_to_offsets(shared_starts.value_lengths()))
            << 32
            | shared_starts.flatten().to_numpy()
        )
        segments = segments.only(
            np.isin(segments.row << 32 | segments.start, shared_keys)
        )
        contents = segments.contents(texts)
        partition_keys = _compute_partition_keys(
            segments.anchor,
            contents.dictionary_encode().indices.to_numpy(),
            docs["owner"][0].as_py(),
        )
        location = {
            "owner": docs["owner"].take(segments.row),
            "start": np.int32(segments.start),
        }
        payload = {
            "text_digest": docs["text_digest"].take(segments.row),
            "content": contents,
        }
        yield pa.record_batch(partition_keys | location | payload)


def _find_block_matches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(
        batches, ["overflow", "route"], max(_BLOCK_BYTES // min_bytes, 1)
    ):
        encoded = block["content"].dictionary_encode()
        content_ids, (content, offsets) = encoded.indices.to_numpy(), flatten_bytes(
            encoded.dictionary
        )
        has_duplicate = block["has_twin"].to_numpy(zero_copy_only=False) | (
            block["overflow"].to_numpy() > 0
        )
        # Cap the counts at two, since further copies do not affect the matches.
        counts = np.minimum(np.bincount(content_ids, 1 + has_duplicate), 2).astype(
            np.int64
        )

        statistics = RunLengthIndex(content, offsets, counts).matching_statistics()
        starts = np.concatenate(
            [positions[lengths >= min_bytes] for positions, lengths in statistics]
        )
        spans = mask_to_spans(
            spans_to_mask(starts, starts + min_bytes, len(content)), offsets
        ).take(content_ids)

        segment_indices = offsets_to_row_indices(
            lengths_to_offsets(spans.value_lengths())
        )
        start, stop = (
            block["start"].to_numpy()[segment_indices] + endpoint.to_numpy()
            for endpoint in spans.flatten().flatten()
        )
        match = to_struct_array(
            text_digest=block["text_digest"].take(segment_indices),
            start=start,
            stop=stop,
        )
        yield pa.record_batch(
            {"owner": block["owner"].take(segment_indices), "match": match}
        )


def _cut(docs: pa.StructArray) -> pa.StructArray:
    rows, digests, matches = docs.flatten()
    content, offsets = flatten_bytes(rows.field("text"))
    doc_indices, (match_digests, *endpoints) = (
        offsets_to_row_indices(
            lengths_to_offsets(matches.value_lengths().fill_null(0))
        ),
        matches.flatten().flatten(),
    )
    # Different texts can collide on the ``owner`` hash, so check the digest as well.
    is_same_text = pc.equal(match_digests, digests.take(doc_indices)).to_numpy(
        zero_copy_only=False
    )
    starts, stops = (
        (offsets[doc_indices] + endpoint.to_numpy())[is_same_text]
        for endpoint in endpoints
    )
    is_removed = spans_to_mask(starts, stops, len(content))
    retained_spans = mask_to_spans(~is_removed, offsets)
    retained_offsets = lengths_to_offsets(
        retained_spans.values.field("stop").to_numpy()
        - retained_spans.values.field("start").to_numpy()
    )
    return to_struct_array(
        n_bytes=np.diff(offsets),
        n_removed=np.diff(
            offsets - retained_offsets[retained_spans.offsets.to_numpy()]
        ),
        removed_spans=mask_to_spans(is_removed, offsets),
        kept=to_list_array(
            retained_spans.offsets,
            to_binary_array(retained_offsets, content[~is_removed]),
        ),
    )
