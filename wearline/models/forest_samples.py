"""Seeded sampling for shallow random forests: candidate split thresholds and per-tree bootstrap samples.

As in MLlib, both are sampled by a row's position within its partition, so a given seed reproduces MLlib's forest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.draws import poisson_draws
from wearline.functions.memory import reuse_freed_memory

# Quantile bins per feature, and the approximate sample size used to estimate them. Training still uses all rows.
_N_QUANTILES = 32
_QUANTILE_SAMPLE_ROWS = 10_000

# Large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
_BLOCK_ROWS = 32_768


def find_split_thresholds(df: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Return the thresholds that divide each of the ``features`` into approximately equal-frequency bins."""
    spark, sample_df, fraction = (
        df.sparkSession,
        df.select("features"),
        min(_QUANTILE_SAMPLE_ROWS / n_rows, 1.0),
    )
    if fraction < 1:
        # Sample on the JVM to match MLlib; Python's samplers would select different rows.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = sample_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    columns = np.array([row.features for row in sample_df.collect()]).T
    return [
        _compute_quantile_thresholds(
            values, fraction * n_rows, min(_N_QUANTILES, n_rows)
        )
        for values in columns
    ]


def _compute_quantile_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Select thresholds from midpoints of adjacent distinct values. Any shortfall from ``expected_size`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (
        n_zeros := expected_size - counts.sum()
    ) > sys.float_info.epsilon * counts.sum() * 100:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    target_count = expected_size / n_bins
    cum_counts = counts.cumsum().tolist()
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target_count) < abs(next_cum_count - target_count):
            thresholds.append(midpoint)
            target_count += expected_size / n_bins
    return np.array(thresholds)


def bin_features(
    features: pa.ListArray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each value's bin (the number of thresholds below it), indexed by (feature, row)."""
    columns = features.flatten().to_numpy().reshape(-1, len(thresholds)).T
    return np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(thresholds, columns)
        ],
        np.uint8,
    )


def build_bagged_blocks(
    df: DataFrame, thresholds: Sequence[np.ndarray], n_trees: int, seed: int
) -> DataFrame:
    """Pack each partition into blocks of per-feature ``bins``, per-tree bootstrap ``weights``, and ``labels``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        binned_batches = [
            (
                batch["part"][0].as_py(),
                bin_features(batch["features"], thresholds),
                np.array(batch["rul"]),
            )
            for batch in batches
        ]
        if not binned_batches:
            return
        partition_ids, bins, labels = zip(*binned_batches)
        bins, labels = np.hstack(bins), np.hstack(labels, dtype=float)
        weights = (
            poisson_draws(seed + partition_ids[0] + 1, len(labels) * n_trees)
            .reshape(len(labels), n_trees)
            .T
        )
        columns = {"bins": bins, "weights": weights, "labels": labels}
        for block in (
            slice(start, start + _BLOCK_ROWS)
            for start in range(0, len(labels), _BLOCK_ROWS)
        ):
            yield pa.record_batch(
                {
                    name: [values[..., block].copy().tobytes()]
                    for name, values in columns.items()
                }
            )

    input_df = df.select("features", "rul", F.spark_partition_id().alias("part"))
    return input_df.mapInArrow(
        pack_partition, "bins binary, weights binary, labels binary"
    )


def unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bins, weights and labels of each block produced by :func:`build_bagged_blocks`."""
    for batch in batches:
        for *matrix_blobs, labels_blob in zip(
            batch["bins"], batch["weights"], batch["labels"]
        ):
            labels = np.frombuffer(labels_blob.as_buffer())
            yield *(
                np.frombuffer(blob.as_buffer(), np.uint8).reshape(-1, len(labels))
                for blob in matrix_blobs
            ), labels
