"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid join on per-segment bit counts.

Each fingerprint is split into segments, whose bit counts are the coordinates of a *point*. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. Points within distance d differ on at most d axes. The axes are therefore grouped round-robin, with one
grid per combination of d excluded groups, so two such points share a cell in at least one grid. Candidate pairs within
a cell are filtered by Manhattan distance first, and then by exact Hamming distance.

A point is packed into one bigint, with each count unary-encoded at its segment's offset. The Manhattan distance is then
the popcount of an XOR, and a cell is the point with its grid's bitmask applied.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.batches import apply_kernel, to_list_array, offsets_to_row_indices
from wearline.llm.components import connected_components
from wearline.llm.frames import (
    wrap_row,
    document_join_key,
    skew_safe_left_join,
    unwrap_row,
)
from wearline.llm.text import null_to_empty, split_words
from wearline.partitioning import spread, get_top_n_per_group
from wearline.storage import checkpoint_dataframe

_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LshConfig:
    """Search settings for pairs within Hamming distance ``max_distance``. The other fields affect cost, not results.

    With the defaults there are 28 grids, and two unrelated fingerprints collide in a given grid with probability
    6e-11. Cells with more than ``tile_points`` distinct fingerprints are split into tiles and compared across tasks.
    """

    max_distance: int = 2
    segment_bits: int = 2
    axis_groups: int = 8
    tile_points: int = 1_000

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError(f"Segments must cut 64 bits into equal parts: {self}")
        if not 0 <= self.max_distance < self.axis_groups <= 64 // self.segment_bits:
            raise ValueError(
                f"There must be more groups than differing bits, and no more than segments: {self}"
            )

    def point(self) -> str:
        """Return the SQL expression that maps the ``fingerprint`` column to its packed point."""
        counts = {
            offset: f"bit_count(shiftright(fingerprint, {offset}) & {2**self.segment_bits - 1})"
            for offset in range(0, 64, self.segment_bits)
        }
        return " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {offset})"
            for offset, count in counts.items()
        )

    def masks(self) -> list[str]:
        """Return each grid's point bitmask as a SQL literal."""
        group_of_bit = np.arange(64) // self.segment_bits % self.axis_groups
        exclusions = combinations(range(self.axis_groups), self.max_distance)
        included_bits = [
            ~np.isin(group_of_bit, excluded_groups) for excluded_groups in exclusions
        ]
        return [
            f"{mask}L"
            for mask in np.packbits(included_bits, axis=1, bitorder="little")
            .view(np.int64)
            .ravel()
        ]


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased shingles, counting repeats.
    Text shorter than ``shingle_words`` is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    return apply_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        null_to_empty(text),
        "bigint",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grids: LshConfig = LshConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum ``doc_id``).

    Rows with blank text or a null ``doc_id`` are matched like any others. A component whose ``doc_id`` values are all
    null has a null ``component_id``. The text column is never shuffled.
    """
    members_df = _assign_components(docs, shingle_words, grids).select(
        "document.doc_id", "fingerprint", "component", "origin"
    )
    components_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    joined_df = skew_safe_left_join(
        members_df,
        components_df.filter("n_rows > 1").drop("n_rows"),
        "component",
        salt_by="origin",
    )
    return joined_df.select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grids: LshConfig = LshConfig()
) -> DataFrame:
    """Keep one row per component, choosing the smallest ``doc_id`` (nulls last), and return only the input columns."""
    canonical_key = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    canonical_df = (
        _assign_components(docs, shingle_words, grids)
        .groupBy("component")
        .agg(canonical_key.alias("document"))
    )
    deduped_df = get_top_n_per_group(
        wrap_row(docs, document=document_join_key()), ["document"], ["row.text"]
    )
    return unwrap_row(deduped_df.join(canonical_df, "document", "left_semi"))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, grids: LshConfig = LshConfig()
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct ``fingerprint`` values within ``grids.max_distance``, exactly once."""
    masks = grids.masks()
    points_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .withColumn("point", F.expr(grids.point()))
    )
    candidates_df = (
        spread(points_df, "point")
        .selectExpr("*", f"explode(array({', '.join(masks)})) AS grid")
        .withColumn("cell", F.expr("point & grid"))
        .withColumn("n_points", F.count("*").over(Window.partitionBy("cell", "grid")))
        .filter("n_points > 1")
        .withColumn("n_strips", F.ceil(F.col("n_points") / grids.tile_points))
        .withColumn("strip", F.expr("pmod(xxhash64(fingerprint), n_strips)"))
    )
    # Each tile joins two hash buckets (strips) of a cell. Nearly every cell has only one bucket.
    join_keys = ["cell", "grid", "low", "high"]
    left_df = candidates_df.selectExpr(
        "cell",
        "grid",
        "strip",
        "explode(sequence(strip, n_strips - 1))",
        "fingerprint",
        "point",
    )
    right_df = candidates_df.selectExpr(
        "cell", "grid", "explode(sequence(0, strip))", "strip", "fingerprint", "point"
    )
    first_shared_grid = " ".join(
        f"WHEN (point_a ^ point_b) & {mask} = 0 THEN {mask}" for mask in masks
    )
    return (
        left_df.toDF(*join_keys, "a", "point_a")
        .join(right_df.toDF(*join_keys, "b", "point_b"), join_keys)
        .filter("low < high OR a < b")
        .filter(f"bit_count(point_a ^ point_b) <= {grids.max_distance}")
        .filter(f"bit_count(a ^ b) <= {grids.max_distance}")
        .filter(f"grid = CASE {first_shared_grid} END")
        .select("a", "b")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, grids: LshConfig
) -> DataFrame:
    """Return each ``document`` key with its ``fingerprint``, ``component`` and source partition ID (``origin``).

    Fingerprints are deduplicated before the search, and each has a bounded number of neighbors (2,080 within two
    bits), so a group of duplicate documents is never expanded into all of its pairs.
    """
    fingerprinted_df = wrap_row(
        docs, document=document_join_key(), fingerprint=simhash("text", shingle_words)
    )
    checkpointed_df = checkpoint_dataframe(
        fingerprinted_df.drop("row").withColumn("origin", F.spark_partition_id())
    )
    components_df = connected_components(
        find_near_duplicate_pairs(checkpointed_df, grids)
    )
    joined_df = skew_safe_left_join(
        checkpointed_df,
        components_df.toDF("fingerprint", "component"),
        "fingerprint",
        salt_by="origin",
    )
    return joined_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Int64Array:
    shingles, doc_indices = _extract_shingles(pc.ascii_lower(texts), shingle_words)
    hashes = map(
        xxhash.xxh64_intdigest,
        shingles.to_numpy(zero_copy_only=False),
        repeat(_HASH_SEED),
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    # Counting byte values per text is much cheaper than unpacking every hash into bits.
    bin_offsets = 256 * doc_indices
    histograms = (
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        for values in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    is_set = 2 * bit_counts > np.bincount(doc_indices, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _extract_shingles(
    texts: pa.StringArray, length: int
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the shingles of all texts and the document index of each shingle."""
    words, offsets = split_words(texts)
    n_starts = max(len(words) - length + 1, 0)
    doc_indices = offsets_to_row_indices(offsets)
    shingles = pc.binary_join_element_wise(
        *(words[shift : shift + n_starts] for shift in range(length)), b" "
    )
    within_doc = doc_indices[:n_starts] == doc_indices[length - 1 :]
    short_docs = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < length))
    short_shingles = pc.binary_join(
        to_list_array(offsets, words).take(short_docs), b" "
    )
    return pa.concat_arrays([shingles.filter(within_doc), short_shingles]), np.append(
        doc_indices[:n_starts][within_doc], short_docs
    )
