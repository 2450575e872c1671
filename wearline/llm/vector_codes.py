"""Compress vectors to one byte per subvector using product quantisation (Jegou et al., 2011).

Codebooks are fitted on all vectors with Lloyd's algorithm (k-means). Each subvector is stored as a cluster member row,
partitioned by its subspace (``position``), its assigned centroid (``entry``) and a salt that mitigates skew from large
clusters. Partial sums are computed within each partition. After an update, only subvectors whose assignment changed are
shuffled, and their number shrinks with every iteration.

Components are scaled to integers, so results do not depend on summation order, partitioning or task retries.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.batches import (
    apply_kernel,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_row_indices,
    slice_by_bytes,
)
from wearline.llm.frames import wrap_row, unwrap_row
from wearline.partitioning import get_parallelism, spread
from wearline.storage import resolve_output_folder

PARTITION_KEY = ("position", "entry", "salt")

_COMPONENT_LIMITS = np.iinfo(np.int32)

# Distance computations are exact in double precision while all products and sums stay below this limit.
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class Codebooks:
    """Centroids indexed as ``entries[position, entry]``, with each component x stored as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a fingerprint of the codebooks: the SHA-256 of all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into integer subvectors indexed by (vector, position, dim), truncating or zero-padding to fit."""
        n_parts, _, subvector_dim = self.entries.shape
        offsets = lengths_to_offsets(vectors.value_lengths())
        row_idx = offsets_to_row_indices(offsets)
        col_idx = np.arange(len(row_idx)) - offsets[row_idx]
        scaled = np.floor(
            vectors.flatten().to_numpy().astype(float).clip(-(2.0**31), 2.0**31)
            * self.scale
        )
        in_bounds = col_idx < n_parts * subvector_dim
        subvectors = np.zeros((len(vectors), n_parts * subvector_dim), np.int32)
        subvectors[row_idx[in_bounds], col_idx[in_bounds]] = scaled[in_bounds].clip(
            _COMPONENT_LIMITS.min, _COMPONENT_LIMITS.max
        )
        return subvectors.reshape(len(vectors), n_parts, subvector_dim)

    def nearest(
        self, position: int, subvectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indices and exact squared distances in one subspace. Ties go to the lowest index."""
        centroids = self.entries[position]
        max_abs_diff = sum(
            np.abs(values, dtype=float).max(initial=0)
            for values in (subvectors, centroids)
        )
        dtype = (
            float
            if self.entries[:, 0].size * max_abs_diff**2 < _MAX_EXACT_DOUBLE_INT
            else object
        )
        subvectors, centroids = subvectors.astype(dtype), centroids.astype(dtype)
        nearest_ids = (
            (centroids * centroids).sum(axis=1) - 2 * subvectors @ centroids.T
        ).argmin(axis=1)
        return nearest_ids, np.square(subvectors - centroids[nearest_ids]).sum(axis=1)

    def assign(self, subvectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index per subspace and its total squared distance."""
        matches = [
            self.nearest(position, subvectors[:, position])
            for position in range(len(self.entries))
        ]
        return np.column_stack([centroid_ids for centroid_ids, _ in matches]), sum(
            distances for _, distances in matches
        )


def fit_codebooks(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    key: str = "vec_id",
    column: str = "embedding",
) -> Codebooks:
    """Fit codebooks with ``rounds`` k-means iterations, initialised from the vectors with the ``n_entries`` smallest keys.

    Each iteration sets a centroid to the floored mean of its cluster; empty clusters keep their centroid. Vectors that
    are null or contain a null or non-finite component are skipped, and duplicates count once per occurrence. Null keys
    sort last, and ties are broken by the vector. Short and empty vectors are zero-padded so that all split into
    equal-length subvectors. Scaled components saturate at 32 bits. With fewer than ``n_entries`` vectors, each codebook
    has one centroid per vector, so empty input gives empty codebooks.
    """
    if min(n_parts, n_entries, scale) < 1 or n_entries > 256 or rounds < 0:
        raise ValueError(
            "Parts, entries and scale start at 1, rounds at 0, and a byte numbers at most 256 entries."
        )
    valid_df = _filter_finite_vectors(vectors, column).select(
        F.col(key).alias("key"), F.col(column).alias("vector")
    )
    max_dim = valid_df.agg(F.max(F.size("vector"))).first()[0] or 1
    unfitted = Codebooks(
        np.zeros((n_parts, 0, math.ceil(max_dim / n_parts)), np.int32), scale
    )
    seeds = (
        valid_df.orderBy(F.asc_nulls_last("key"), "vector")
        .limit(n_entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = replace(unfitted, entries=unfitted.parts(seeds).swapaxes(0, 1))

    members = None
    for _ in range(rounds if len(seeds) else 0):
        members = persist_bucketed(
            partition_by_centroid(valid_df, codebooks)
            if members is None
            else reassign_members(members, codebooks)
        )
        codebooks = update_codebooks(codebooks, members)
    return codebooks


def encode(
    vectors: DataFrame, codebooks: Codebooks, column: str = "embedding"
) -> DataFrame:
    """Add ``code`` (a one-byte nearest centroid index per subvector) and ``error`` (the squared quantisation error).

    The error is in scaled units, and is null if it overflows a bigint. Rows whose vector is null or contains a null or
    non-finite component are dropped. Requires no shuffle.
    """
    encoded = apply_kernel(
        partial(_encode, codebooks=codebooks),
        F.col(column),
        "code binary, error bigint",
    )
    return unwrap_row(
        wrap_row(_filter_finite_vectors(vectors, column), coded=encoded), "coded.*"
    )


def decode(encoded_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector reconstructed from ``code`` in the original units. Null codes decode to null."""
    non_null_code = F.coalesce("code", F.lit(b""))
    decoded = apply_kernel(
        partial(_decode, codebooks=codebooks), non_null_code, "array<double>"
    )
    return unwrap_row(
        wrap_row(encoded_df, decoded=F.when(F.isnotnull("code"), decoded)), "decoded"
    )


def partition_by_centroid(valid_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Split each ``vector`` into one row per subvector (``part``) and repartition by subspace, nearest centroid and salt."""
    salt = F.pmod(
        F.hash("key", "vector"), F.lit(get_parallelism(valid_df.sparkSession))
    )
    members = valid_df.select("vector", salt.alias("salt")).mapInArrow(
        partial(_split_and_assign, codebooks=codebooks),
        "position int, entry int, salt int, part array<int>",
    )
    return spread(members, *PARTITION_KEY)


def reassign_members(members: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reassign subvectors to their nearest centroid, shuffling only the rows whose assignment changed."""
    nearest = apply_kernel(
        partial(_reassign, codebooks=codebooks), F.struct("position", "part"), "int"
    )
    # The explode stops Spark from evaluating the kernel twice, once for the filter and once for the projection.
    assigned_df = members.withColumn("nearest", F.explode(F.array(nearest)))
    unchanged_df = assigned_df.filter("nearest = entry").select(*members.columns)
    changed_df = (
        assigned_df.filter("nearest <> entry")
        .withColumn("entry", F.col("nearest"))
        .select(*members.columns)
    )
    return unchanged_df.union(spread(changed_df, *PARTITION_KEY))


def persist_bucketed(members: DataFrame) -> DataFrame:
    """Write members to shared storage bucketed by ``PARTITION_KEY``, and read them back with one partition per bucket.

    Each task writes its own rows, so no shuffle is needed. The catalog entry is dropped once the table has been opened.
    """
    spark = members.sparkSession
    table_name = f"wearline_members_{uuid.uuid4().hex}"
    writer = members.write.bucketBy(get_parallelism(spark), *PARTITION_KEY)
    writer.saveAsTable(
        table_name, "parquet", path=resolve_output_folder(spark, None, "staged")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def update_codebooks(codebooks: Codebooks, members: DataFrame) -> Codebooks:
    """Recompute each non-empty cluster's centroid as its floored mean, shuffling one row of sums per partition key."""
    dims = range(codebooks.entries.shape[-1])
    partial_sums = F.array(*(F.sum(F.col("part")[dim]) for dim in dims))
    total_sums = F.array(
        *(F.sum(F.col("sums")[dim].cast("decimal(20)")) for dim in dims)
    )
    totals_df = (
        members.groupBy(*PARTITION_KEY)
        .agg(F.count("*").alias("n_members"), partial_sums.alias("sums"))
        .groupBy("position", "entry")
        .agg(F.sum("n_members"), total_sums)
    )
    centroids = codebooks.entries.copy()
    for position, centroid_id, n_members, sums in totals_df.collect():
        centroids[position, centroid_id] = [int(total) // n_members for total in sums]
    return replace(codebooks, entries=centroids)


def _filter_finite_vectors(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.filter(
        F.forall(column, lambda component: F.abs(component) < math.inf)
    )


def _matrix_to_list_array(values: np.ndarray) -> pa.ListArray:
    return to_list_array(
        np.arange(0, values.size + 1, values.shape[-1]), values.ravel()
    )


def _split_and_assign(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for vectors in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["vector"])
    ):
        subvectors = codebooks.parts(vectors["vector"])
        centroid_ids, _ = codebooks.assign(subvectors)
        key_columns = np.broadcast_arrays(
            np.arange(subvectors.shape[1]),
            centroid_ids,
            vectors["salt"].to_numpy()[:, None],
        )
        yield pa.record_batch(
            [
                *np.int32(key_columns).reshape(len(PARTITION_KEY), -1),
                _matrix_to_list_array(subvectors),
            ],
            [*PARTITION_KEY, "part"],
        )


def _reassign(members: pa.StructArray, codebooks: Codebooks) -> pa.Array:
    positions, subvectors = members.flatten()
    positions = positions.to_numpy()
    subvectors = subvectors.flatten().to_numpy().reshape(len(members), -1)
    centroid_ids = np.empty(len(members), np.int32)
    for position in np.unique(positions):
        mask = positions == position
        centroid_ids[mask], _ = codebooks.nearest(position, subvectors[mask])
    return pa.array(centroid_ids)


def _encode(vectors: pa.ListArray, codebooks: Codebooks) -> pa.StructArray:
    if not codebooks.entries.size:
        raise ValueError(
            "These codebooks were fitted to no vectors, so they can encode none."
        )
    centroid_ids, errors = codebooks.assign(codebooks.parts(vectors))
    is_overflow = np.asarray(errors >= 2**63, bool)
    return to_struct_array(
        code=to_binary_array(
            np.arange(0, centroid_ids.size + 1, centroid_ids.shape[1]),
            np.uint8(centroid_ids).ravel(),
        ),
        error=pa.array(
            np.where(is_overflow, 0, errors).astype(np.int64), mask=is_overflow
        ),
    )


def _decode(codes: pa.BinaryArray, codebooks: Codebooks) -> pa.ListArray:
    """Reconstruct vectors from codes, mapping each integer component to the midpoint of its quantisation interval."""
    centroid_ids, offsets = flatten_bytes(codes)
    subvectors = codebooks.entries[
        np.arange(len(centroid_ids)) - offsets[offsets_to_row_indices(offsets)],
        centroid_ids,
    ]
    return to_list_array(
        offsets * subvectors.shape[-1], (subvectors.ravel() + 0.5) / codebooks.scale
    )
