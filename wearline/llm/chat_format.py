"""Convert conversations to token ids and loss masks by applying a chat template at the token level.

Each turn is formatted as ``<turn>role<text>content</turn>``. Role and content are encoded separately, and the three
markers are inserted as reserved ids, so no token spans a boundary and no content can produce a marker. Content is also
escaped, so that the rendered text is as unambiguous as the ids.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.batches import (
    apply_kernel,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    spans_to_mask,
)
from wearline.llm.bpe import Vocabulary
from wearline.llm.frames import (
    wrap_row,
    skew_safe_left_join,
    unwrap_row,
    with_group_index,
)
from wearline.llm.text import to_valid_utf8
from wearline.storage import checkpoint_dataframe

# Markers placed before the role, before the content and after it. Their ids follow the vocabulary's, in this order.
MARKERS = ("<turn>", "<text>", "</turn>")

_FORMATTED_SCHEMA = "ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = (
    "turns array<struct<role: string, text: string>>, loss_text string, rendered string"
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1_024
) -> DataFrame:
    """Tokenize conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The result has only ``conv_id``, ``part``, ``n_parts``, ``ids`` and ``loss_mask``. Each conversation produces one
    row unless it has more than ``turns_per_part`` turns, or turn numbers that far from 0. It is then split into parts,
    numbered from 0, that separate tasks can assemble. Texts are shuffled once, except in blocks that are oversized
    because of duplicate or null turn numbers, which are first ranked with a range shuffle.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty, duplicate rows are retained, and rows with a null ``conv_id`` form one conversation.
    """
    messages = turns.select(
        F.struct("conv_id", F.expr(f"turn DIV {turns_per_part} AS block")).alias(
            "stretch"
        ),
        "turn",
        F.struct(
            to_valid_utf8("role").alias("role"), to_valid_utf8("text").alias("text")
        ).alias("message"),
    )
    conv_window = Window.partitionBy("stretch.conv_id")
    cumulative_parts = F.sum("own_parts").over(
        conv_window.orderBy(F.asc_nulls_last("stretch.block"))
    )
    blocks = checkpoint_dataframe(
        messages.groupBy("stretch")
        .agg(F.ceil(F.count("*") / turns_per_part).alias("own_parts"))
        .withColumn("first_part", cumulative_parts - F.col("own_parts"))
        .withColumn("n_parts", F.sum("own_parts").over(conv_window))
    )
    turn_index = (
        F.row_number().over(Window.partitionBy("stretch").orderBy("turn", "message"))
        - 1
    )
    part = F.expr(f"first_part + place DIV {turns_per_part} AS part")
    sorted_messages = F.expr(
        "sort_array(collect_list(struct(place, message))).message AS messages"
    )
    skewed_blocks, ranked_dfs = blocks.filter("own_parts > 1"), []
    if not skewed_blocks.isEmpty():
        joined = skew_safe_left_join(
            messages.withColumn("origin", F.spark_partition_id()),
            skewed_blocks,
            "stretch",
            salt_by="origin",
        )
        messages, ranked_dfs = joined.filter("own_parts IS NULL").select(
            messages.columns
        ), [_rank_turns(joined.filter("own_parts > 1"))]
    ranked_dfs.append(messages.join(blocks, "stretch").withColumn("place", turn_index))
    parts = reduce(
        DataFrame.union,
        (
            df.groupBy("stretch", "n_parts", part).agg(sorted_messages)
            for df in ranked_dfs
        ),
    )
    formatted = parts.withColumn(
        "formatted",
        apply_kernel(template.assemble, F.col("messages"), _FORMATTED_SCHEMA),
    )
    return formatted.select("stretch.conv_id", "part", "n_parts", "formatted.*")


def _rank_turns(skewed_turns: DataFrame) -> DataFrame:
    """Add ``place``, each turn's index within its block (``stretch``), for blocks that may not fit in one task."""
    indexed = with_group_index(skewed_turns, "overall", ["stretch", "turn", "message"])
    block_starts = indexed.groupBy("stretch").agg(F.min("overall").alias("first"))
    return skew_safe_left_join(
        indexed, block_starts, "stretch", salt_by="overall"
    ).withColumn("place", F.expr("overall - first"))


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode ``ids`` and ``loss_mask``, adding ``turns``, ``loss_text`` (text selected by the mask) and ``rendered``.

    Only the rendered text remains escaped.
    """
    parsed = apply_kernel(template.parse, F.struct("ids", "loss_mask"), _DECODED_SCHEMA)
    return unwrap_row(wrap_row(formatted, parsed=parsed), "parsed.*")


class ChatTemplate:
    """Chat template whose loss mask covers the content of ``learned_roles``, plus the end marker if ``learn_end``."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        learned_roles: Sequence[str] = ("assistant",),
        learn_end: bool = False,
    ):
        if not vocabulary.is_lossless:
            raise ValueError(
                "Chat formatting needs a vocabulary that keeps case and white space."
            )
        self.vocabulary = vocabulary
        self.learn_end = learn_end
        self.marker_ids = vocabulary.size + np.arange(len(MARKERS), dtype=np.int32)
        self._learned_roles = pa.array(learned_roles, pa.string())
        controls = [
            (re.escape(control[0]), re.escape(control[1:]))
            for control in (*MARKERS, *vocabulary.specials)
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in controls)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in controls)
        )

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, even if it is already escaped."""
        return self._to_escape.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Encode each list of turns as token ids and a loss mask."""
        roles, texts = conversations.flatten().flatten()
        escaped = [
            self.escape(segment)
            for turn in zip(roles.to_pylist(), texts.to_pylist())
            for segment in turn
        ]
        segments = self.vocabulary.encode(pa.array(escaped, pa.string()))
        offsets = segments.offsets.to_numpy()
        # For each turn, find where to insert its three markers, then their positions after insertion.
        insert_at = np.column_stack([offsets[:-1:2], offsets[1::2], offsets[2::2]])
        ids = np.insert(
            segments.values.to_numpy(),
            insert_at.ravel(),
            np.tile(self.marker_ids, len(roles)),
        )
        turn_starts, separators, turn_ends = (
            insert_at + np.arange(insert_at.size).reshape(insert_at.shape)
        ).T

        in_loss = pc.is_in(roles, self._learned_roles).to_numpy(zero_copy_only=False)
        mask = spans_to_mask(
            separators[in_loss] + 1, turn_ends[in_loss] + self.learn_end, len(ids)
        )
        row_offsets = np.append(turn_starts, len(ids))[
            lengths_to_offsets(conversations.value_lengths())
        ]
        return to_struct_array(
            ids=to_list_array(row_offsets, ids),
            loss_mask=to_list_array(row_offsets, mask),
        )

    def parse(self, formatted: pa.StructArray) -> pa.StructArray:
        """Decode token ids and loss masks. This is the inverse of :meth:`assemble`."""
        id_lists, masks = formatted.flatten()
        ids = id_lists.flatten().to_numpy()
        mask = masks.flatten().to_numpy(zero_copy_only=False)
        is_text = ids < self.vocabulary.size
        marker_indices = np.flatnonzero(~is_text)
        marker_offsets = np.searchsorted(
            marker_indices, lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        )

        def decode_segments(token_mask: np.ndarray) -> list[str]:
            tokens = to_list_array(
                lengths_to_offsets(token_mask)[np.append(marker_indices, len(ids))],
                ids[token_mask],
            )
            return self.vocabulary.decode(tokens).to_pylist()

        def concat_by_row(strings: list[str]) -> pa.StringArray:
            return pc.binary_join(
                to_list_array(marker_offsets, pa.array(strings, pa.string())), ""
            )

        segments = decode_segments(is_text)
        roles, texts = (
            pa.array(map(self.unescape, segments[start :: len(MARKERS)]), pa.string())
            for start in (0, 1)
        )
        marker_kinds = (ids[marker_indices] - self.vocabulary.size).tolist()
        return to_struct_array(
            turns=to_list_array(
                marker_offsets // len(MARKERS), to_struct_array(role=roles, text=texts)
            ),
            loss_text=concat_by_row(
                [self.unescape(segment) for segment in decode_segments(is_text & mask)]
            ),
            rendered=concat_by_row(
                [
                    MARKERS[kind] + segment
                    for kind, segment in zip(marker_kinds, segments)
                ]
            ),
        )
