"""Build sliding windows of consecutive readings as input for sequence models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import SEQ_LEN
from wearline.operators.cycles import with_rul
from wearline.partitioning import filter_non_null_keys, spread, get_top_n_per_group

_SEGMENT_KEY = ("engine_id", "segment_no")
_SORTED_STEPS_EXPR = "sort_array(collect_list(struct(cycle_no, step))) AS steps"

# Parquet bit-packs dictionary indices in groups of this size. Only the start of a group is always byte-aligned.
_PACKED_VALUES = 8


def split_into_segments(
    indexed_readings: DataFrame,
    step: Column,
    seq_len: int = SEQ_LEN,
    segment_size: int = 256,
    raw_readings: DataFrame | None = None,
) -> DataFrame:
    """Split engine histories into overlapping segments so that each window falls in exactly one segment.

    Each segment owns ``segment_size`` consecutive readings, preceded by an overlap of ``seq_len - 1`` readings.
    ``readings`` holds ``step`` for all of these and ``cycles`` holds their cycle numbers; ``end_cycles`` covers only
    the owned readings. Windows are not materialised, so the data grows by ``seq_len / segment_size`` instead of
    ``seq_len``-fold, and a history of any length is distributed across the cluster.

    ``raw_readings`` is the non-skewed raw telemetry for exactly the indexed engines. If provided, early cycles are
    assigned directly to their segment, and only later ones go through the indexing shuffle.
    """
    last_window_end = f"least(position + {seq_len - 1}, n_readings - 1)"
    steps = indexed_readings.withColumn("step", step).selectExpr(
        "engine_id",
        "lifetime",
        "cycle_no",
        "step",
        f"explode(sequence(position DIV {segment_size}, {last_window_end} DIV {segment_size})) AS segment_no",
    )
    n_overlap = f"int(least(segment_no * {segment_size}, {seq_len - 1}))"
    partitioned_steps = (
        spread(steps, *_SEGMENT_KEY)
        if raw_readings is None
        else _collect_steps_with_raw(
            steps, raw_readings, step, n_early=segment_size - seq_len
        )
    )
    return (
        partitioned_steps.groupBy(*_SEGMENT_KEY, "lifetime")
        .agg(F.expr(_SORTED_STEPS_EXPR))
        .selectExpr(
            "engine_id",
            "segment_no",
            "lifetime",
            "steps.cycle_no AS cycles",
            f"slice(steps.cycle_no, {n_overlap} + 1, {segment_size}) AS end_cycles",
            "steps.step AS readings",
        )
    )


def _collect_steps_with_raw(
    steps: DataFrame, raw_readings: DataFrame, step: Column, n_early: int
) -> DataFrame:
    """Repartition ``steps`` by segment, reading the ``n_early`` lowest cycle numbers from ``raw_readings``.

    Even with missing cycles, these readings are among their engine's first ``n_early``, so they belong to segment 0.
    That segment also contains either the engine's last cycle or an indexed reading, which provides the lifetime.
    """
    is_early = (
        F.col("cycle_no")
        < (raw_readings.selectExpr("min(cycle_no)").first()[0] or 0) + n_early
    )
    early_steps = (
        filter_non_null_keys(raw_readings, "engine_id")
        .filter(is_early)
        .select(
            "engine_id",
            "cycle_no",
            "reading_id",
            step.alias("step"),
            F.expr("0L AS segment_no"),
        )
    )
    partitioned_steps = spread(
        steps.filter(~is_early).unionByName(early_steps, allowMissingColumns=True),
        *_SEGMENT_KEY,
    )
    lifetime = F.max(F.coalesce("lifetime", "cycle_no")).over(
        Window.partitionBy(*_SEGMENT_KEY)
    )
    return get_top_n_per_group(
        partitioned_steps, [*_SEGMENT_KEY, "cycle_no"], ["reading_id"]
    ).withColumn("lifetime", lifetime)


def build_sliding_windows(segments: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Explode segments into sliding windows, each labelled with the remaining useful life (RUL) at its last reading.

    ``segments`` must have been built with the same ``seq_len``. Windows are emitted in strided order, such as all even
    offsets and then all odd ones, so readings shared by consecutive rows are a whole number of bit-packed groups
    apart. Parquet then encodes them as identical bytes, which compression deduplicates.
    """
    stride = seq_len % _PACKED_VALUES or _PACKED_VALUES
    last_start = f"size(cycles) - {seq_len}"
    windows = (
        segments.filter(f"size(cycles) >= {seq_len}")
        .selectExpr(
            "*", f"explode(sequence(0, least({stride - 1}, {last_start}))) AS sweep"
        )
        .selectExpr("*", f"explode(sequence(sweep, {last_start}, {stride})) AS first")
        .selectExpr(
            "engine_id",
            f"cycles[first + {seq_len - 1}] AS end_cycle",
            "cycles[first] AS start_cycle",
            f"slice(readings, first + 1, {seq_len}) AS readings",
            "lifetime",
        )
    )
    return with_rul(windows, "end_cycle").drop("lifetime")


def get_window_ends(indexed_readings: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Return the last reading of each window with its RUL label, without materialising the windows."""
    return with_rul(indexed_readings.filter(f"position >= {seq_len - 1}"))


def get_latest_windows(
    readings: DataFrame,
    step: Column,
    seq_len: int = SEQ_LEN,
    by: Sequence[str] = ("engine_id",),
) -> DataFrame:
    """Return each engine's latest ``seq_len`` readings, oldest first, padded by :func:`pad_windows`."""
    latest_steps = get_top_n_per_group(
        readings.select(*by, "cycle_no", step.alias("step")), by, ["cycle_no"], seq_len
    )
    windows = (
        latest_steps.groupBy(*by)
        .agg(F.expr("max(cycle_no) AS end_cycle"), F.expr(_SORTED_STEPS_EXPR))
        .selectExpr(*by, "end_cycle", "steps.step AS readings")
    )
    return pad_windows(windows, seq_len).select(
        *by, "end_cycle", "n_padded", "readings"
    )


def pad_windows(windows: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """Left-pad each short window to ``seq_len`` with ``n_padded`` copies of its first reading."""
    return windows.withColumn(
        "n_padded", F.expr(f"{seq_len} - size(readings)")
    ).withColumn(
        "readings", F.expr("concat(array_repeat(readings[0], n_padded), readings)")
    )


class SegmentBatch:
    """An executor-side batch of segments, with readings concatenated so that windows can be gathered on demand."""

    def __init__(self, segments: pa.RecordBatch, n_features: int):
        sizes, n_owned = (
            segments[name].value_lengths().to_numpy()
            for name in ("readings", "end_cycles")
        )
        values = segments["readings"].flatten().flatten().to_numpy(zero_copy_only=False)
        self.values = values.reshape(sizes.sum(), n_features)
        # One entry per owned (non-overlap) reading: its segment's row index in the batch, and its index in ``values``.
        self.rows = np.repeat(np.arange(len(sizes)), n_owned)
        self.ends = np.arange(n_owned.sum()) + (sizes - n_owned).cumsum()[self.rows]
        self._lengths = self.ends + 1 - (sizes.cumsum() - sizes)[self.rows]

    def with_window(self, seq_len: int) -> np.ndarray:
        """Return a boolean mask of the owned readings that end a full window."""
        return self._lengths >= seq_len


def gather_windows(
    values: np.ndarray, end_indices: np.ndarray, seq_len: int
) -> np.ndarray:
    """Return the windows ending at ``end_indices`` as an array of shape ``(step, feature, window)``."""
    return values[np.arange(1 - seq_len, 1)[:, None] + end_indices].transpose(0, 2, 1)
