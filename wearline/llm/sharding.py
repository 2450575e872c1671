"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table to maintain. Going
from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import wrap_row, unwrap_row, with_group_index

# The multiplier of the linear congruential generator in the paper.
_MULTIPLIER = np.uint64(2862933555777941757)


def shard_for_key(key: str | Column, n_shards: int) -> Column:
    """Return the zero-based shard ID for a key of any type. Nulls are hashed like any other key."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return F.arrow_udf(compute_shards, "int")(F.xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within each shard.

    Slots are ordered by key hash, giving a reproducible pseudorandom order. Rows with equal keys, including nulls, get
    the same shard and consecutive slots. Row numbering is distributed across tasks, so shards can be of any size.
    """
    keyed_df = wrap_row(
        df, shard=shard_for_key(key, n_shards), key_hash=F.xxhash64(key)
    )
    return unwrap_row(
        with_group_index(keyed_df, "slot", ["key_hash"], by=["shard"]), "shard", "slot"
    )


def find_rows_to_reshard(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with their ``shard`` and ``new_shard``."""
    assignments_df = wrap_row(
        df,
        shard=shard_for_key(key, n_shards),
        new_shard=shard_for_key(key, new_n_shards),
    )
    return unwrap_row(assignments_df.filter("shard <> new_shard"), "shard", "new_shard")


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write one ``shard=<n>`` Parquet partition per shard, with files sorted by slot. ``path`` must not exist yet."""
    assign_shards(df, n_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the jump consistent hash of each uint64 key: the last of its increasing candidates below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        candidates = (shards[active_indices] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = candidates < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = candidates[in_range]
    return shards
