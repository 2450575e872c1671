"""Validate that chat formatting preserves conversation content, using digests that can be compared with the source."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wearline.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    decode_conversations,
)


def compute_conversation_digests(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format and decode each conversation, then return its sizes and the SHA-256 digests of its turns and loss text.

    Single-part conversations are hashed without an extra shuffle. SHA-256 is sequential, so the parts of a longer
    conversation are streamed through a single task in order, one batch at a time.
    """
    parts = decode_conversations(
        format_conversations(turns, template), template
    ).selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS turns_text",
        "bigint(length(loss_text)) AS loss_chars",
        "loss_text",
        "bigint(length(rendered)) AS formatted_chars",
    )
    single_part_digests = parts.where("n_parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(turns_text, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    schema = to_arrow_schema(single_part_digests.schema)

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for index in range(len(batch))
            for row in batch.slice(index, 1).to_pylist()
        )
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
            hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
            for part in conversation:
                totals = {name: total + part[name] for name, total in totals.items()}
                for name, hasher in hashers.items():
                    hasher.update(part[f"{name}_text"].encode())
            digests = {
                f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id} | totals | digests], schema
            )

    sorted_parts = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(hash_conversations, single_part_digests.schema)
    )
