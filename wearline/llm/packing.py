"""Pack documents into training sequences using best-fit decreasing vector bin packing (Panigrahy et al., 2011).

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are processed longest first. Among the sequences where a piece fits all three limits, it is assigned to the one
left with the smallest weighted norm of residual capacities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.llm.batches import (
    apply_kernel,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from wearline.llm.bpe import ENCODING_SLICE_BYTES, Vocabulary
from wearline.llm.frames import wrap_row, unwrap_row, with_group_index
from wearline.llm.text import to_valid_utf8
from wearline.partitioning import spread
from wearline.storage import checkpoint_dataframe, staged

_TOKEN_DTYPE = np.dtype("<u4")

# Each group repacks at most group_pieces // _REPACK_DIVISOR pieces, so each pass shrinks by about this factor.
_REPACK_DIVISOR = 8

_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(("serial", "length", "tie", "sequence_id", "offset"), pa.int64())
    | {"is_loose": pa.bool_()}
)


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and ``weights`` for its three residuals, each normalized by its limit.

    ``attention_share`` is the attention cost budget, relative to the cost of a single full-length piece. With the
    defaults, it and ``documents`` only affect which sequence is chosen; only the token limit forces a new sequence.
    """

    tokens: int = 2_048
    documents: int = 2_048
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if (
            min(self.tokens, self.documents, self.attention_share) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError(
                f"Capacities must be positive, and weights must not be negative: {self}"
            )


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    max_tokens: int = SequenceCapacity.tokens,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Return one row per piece with all document columns except ``text``, plus ``piece`` (0-based index), ``start`` (token
    offset in the document), ``length`` and ``tokens`` (little-endian unsigned 32-bit ids). A null or empty text
    produces one piece containing only ``end_id``.
    """
    kernel = partial(
        _encode_pieces, vocabulary=vocabulary, end_id=end_id, max_tokens=max_tokens
    )
    encoded = wrap_row(
        docs,
        pieces=apply_kernel(
            kernel, to_valid_utf8("text"), "array<binary>", ENCODING_SLICE_BYTES
        ),
    )
    pieces = encoded.select(
        F.col("row").dropFields("text").alias("row"), "pieces"
    ).selectExpr("row", "posexplode_outer(pieces) AS (piece, tokens)")
    span_cols = {
        "start": F.col("piece").cast("bigint") * max_tokens,
        "length": F.expr(f"octet_length(tokens) DIV {_TOKEN_DTYPE.itemsize}"),
    }
    return unwrap_row(
        pieces.withColumns(span_cols), "piece", "start", "length", "tokens"
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    order_by: Sequence[str] = ("doc_id", "piece"),
    group_pieces: int = 16_384,
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset`` (contiguous from 0 within each sequence).

    Pieces are ranked by length, with ties broken by ``order_by``, and assigned round-robin to groups of at most
    ``group_pieces``. Each group therefore mirrors the length distribution of the corpus and packs about as efficiently,
    while a task needs only its group's lengths. The least-filled sequences from all groups are then repacked together,
    recursively, as long as that reduces the number of sequences.

    A piece that exceeds a limit on its own gets its own sequence, a null length is treated as 0, and duplicate rows
    are all packed. The result does not depend on input partitioning.
    """
    length = F.greatest(F.col("length").cast("bigint"), F.lit(0))
    staged_pieces = staged(
        wrap_row(pieces, length=length, serial=F.monotonically_increasing_id())
    )
    lengths = staged_pieces.select(
        "serial",
        "length",
        F.struct(*(F.col("row")[name] for name in order_by)).alias("tie"),
    )
    placements = _assign_sequences(lengths, capacity, group_pieces).select(
        "serial", "sequence_id", "offset"
    )
    return unwrap_row(staged_pieces.join(placements, "serial"), "sequence_id", "offset")


def assemble(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, doc_id, tokens))) AS pieces")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, binary(''), (joined, piece) -> concat(joined, piece.tokens)) AS tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order using best fit, and return each piece's 0-based sequence id and offset."""
    limits = np.array(
        [
            capacity.tokens,
            capacity.documents,
            capacity.attention_share * capacity.tokens**2,
        ],
        float,
    )
    weights = capacity.weights / limits**2
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    n_open = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, demand in enumerate(
        np.column_stack(
            [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
        )
    ):
        sequence_id = n_open
        candidates = np.flatnonzero(residuals[0, :n_open] >= demand[0])
        if len(candidates):
            remaining = residuals[:, candidates] - demand[:, None]
            norms = np.where(
                remaining.min(axis=0) >= 0, weights @ (remaining * remaining), np.inf
            )
            best = norms.argmin()
            if norms[best] < np.inf:
                sequence_id = candidates[best]
        sequence_ids[i], offsets[i] = (
            sequence_id,
            capacity.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
        n_open = max(n_open, sequence_id + 1)
    return sequence_ids, offsets


def _assign_sequences(
    lengths: DataFrame, capacity: SequenceCapacity, group_pieces: int
) -> DataFrame:
    n_groups = max(math.ceil(lengths.count() / group_pieces), 1)
    grouped = with_group_index(lengths, "rank", [F.desc("length"), "tie"]).selectExpr(
        "serial", "length", "rank AS tie", f"rank % {n_groups} AS group"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("tie")
        sequence_ids, offsets = pack_best_fit(ordered["length"].to_numpy(), capacity)
        repack_mask = _select_pieces_to_repack(
            sequence_ids,
            ordered["length"].to_numpy(),
            capacity,
            group_pieces // _REPACK_DIVISOR,
        )
        result_cols = [
            sequence_ids * n_groups + ordered["group"].to_numpy(),
            offsets,
            repack_mask,
        ]
        return pa.table(
            [*ordered.drop_columns("group").columns, *result_cols],
            schema=_PLACEMENT_SCHEMA,
        )

    placements = (
        spread(grouped, "group")
        .groupBy("group")
        .applyInArrow(pack_group, from_arrow_schema(_PLACEMENT_SCHEMA))
    )
    if n_groups == 1:
        return placements
    placements = checkpoint_dataframe(placements)
    underfilled = placements.where("is_loose")
    repacked = checkpoint_dataframe(
        _assign_sequences(underfilled.select(lengths.columns), capacity, group_pieces)
    )
    if (
        repacked.select("sequence_id").distinct().count()
        >= underfilled.select("sequence_id").distinct().count()
    ):
        return placements
    even_id, odd_id = (F.col("sequence_id") * 2 + parity for parity in (0, 1))
    return (
        placements.where("NOT is_loose")
        .withColumn("sequence_id", even_id)
        .union(repacked.withColumn("sequence_id", odd_id))
    )


def _select_pieces_to_repack(
    sequence_ids: np.ndarray,
    lengths: np.ndarray,
    capacity: SequenceCapacity,
    max_pieces: int,
) -> np.ndarray:
    """Return a boolean mask of the pieces in the least-filled sequences, selecting at most ``max_pieces`` in total."""
    token_counts = np.bincount(sequence_ids, lengths)
    fill_order = np.argsort(token_counts, kind="stable")
    within_limit = np.bincount(sequence_ids)[fill_order].cumsum() <= max_pieces
    return np.isin(
        sequence_ids,
        fill_order[within_limit & (token_counts[fill_order] < capacity.tokens)],
    )


def _encode_pieces(
    texts: pa.StringArray, vocabulary: Vocabulary, end_id: int, max_tokens: int
) -> pa.ListArray:
    ids = vocabulary.encode(texts)
    doc_ends = ids.offsets.to_numpy()[1:]
    tokens = np.insert(ids.values.to_numpy().astype(_TOKEN_DTYPE), doc_ends, end_id)
    token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy() + 1)
    piece_offsets = lengths_to_offsets(-(-np.diff(token_offsets) // max_tokens))
    doc_indices = offsets_to_row_indices(piece_offsets)
    starts = (
        token_offsets[doc_indices]
        + (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * max_tokens
    )
    byte_offsets = np.int32(np.append(starts, len(tokens)) * _TOKEN_DTYPE.itemsize)
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(tokens)],
    )
    return to_list_array(piece_offsets, pieces)
