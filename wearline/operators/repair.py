"""Clean telemetry for modelling: replace spikes, impute missing values and fill short gaps in the cycle sequence.

Apart from a series' mean deviation, every calculation depends only on neighbouring cycles. Engine histories are
therefore split into overlapping segments, so a history of any length can be repaired in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.partitioning import spread
from wearline.sources.schemas import FEATURES
from wearline.storage import checkpoint_dataframe

# Maximum distance between neighbouring cycles, and the longest run of missing cycles that is filled.
MAX_NEIGHBOR_DISTANCE = 5

# A value is a spike if its deviation exceeds factor * mean deviation + floor. The floor avoids flagging flat series.
SPIKE_FACTOR, SPIKE_FLOOR = 7.0, 0.01

_SEGMENT_CYCLES = 1_024
_SEGMENTS_PER_BATCH = 16


def repair_readings(
    readings: DataFrame,
    features: Sequence[str] = FEATURES,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Return the repaired readings, plus a row flagged ``is_added`` for each missing cycle in a short gap.

    ``readings`` must be unique per engine and cycle. A value's *deviation* is its absolute difference from the centred
    rolling median, ignoring missing values. Spikes, missing values and added rows are linearly interpolated between
    the nearest valid neighbours. If only one side has a valid neighbour its value is copied; if neither does, the
    result is null. ``n_spikes`` counts the spikes in a row and ``n_filled`` counts all of its imputed values.
    """
    # Overlap by twice the neighbour distance, since spike detection for a neighbour needs its own neighbours too.
    first_segment, last_segment = (
        f"floor((bigint(cycle_no) + {offset}) / {_SEGMENT_CYCLES})"
        for offset in (-2 * MAX_NEIGHBOR_DISTANCE, 2 * MAX_NEIGHBOR_DISTANCE)
    )
    steps = readings.selectExpr(
        "engine_id",
        f"explode(sequence(greatest({first_segment}, 0), {last_segment})) AS segment_no",
        f"struct(cycle_no, array({', '.join(features)}) AS readings) AS step",
    )
    segments = checkpoint_dataframe(
        spread(steps, "engine_id", "segment_no")
        .groupBy("engine_id", "segment_no")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
    )
    segment_sums = segments.mapInArrow(
        _sum_deviations, "engine_id bigint, segment_no bigint, sums array<double>"
    )
    engine_totals = [
        F.sum(F.col("sums")[i]).over(Window.partitionBy("engine_id"))
        for i in range(2 * len(features))
    ]
    thresholds = F.array(
        *(
            spike_factor * F.try_divide(*pair)
            for pair in zip(engine_totals, engine_totals[len(features) :])
        )
    )
    schema = (
        "engine_id bigint, cycle_no int, is_added boolean, n_spikes int, n_filled int"
    )
    return segments.join(
        segment_sums.select("engine_id", "segment_no", thresholds.alias("limits")),
        ["engine_id", "segment_no"],
    ).mapInArrow(
        partial(_repair_batches, features=features),
        schema + "".join(f", {name} double" for name in features),
    )


class _Timeline:
    """Segments concatenated into a dense ``values`` matrix with one row per cycle and NaN for missing values.

    Long gaps are truncated and segments are separated, with enough padding that unrelated cycles are never neighbours.
    """

    def __init__(self, segments: pa.RecordBatch):
        steps = segments["steps"].flatten()
        cycles = steps.field("cycle_no").to_numpy().astype(np.int64)
        segment_idx = np.arange(len(segments)).repeat(
            segments["steps"].value_lengths().to_numpy()
        )
        gaps = np.where(
            np.diff(segment_idx, append=-1) == 0,
            np.diff(cycles, append=0),
            MAX_NEIGHBOR_DISTANCE + 2,
        ).clip(max=MAX_NEIGHBOR_DISTANCE + 2)
        self._recorded = MAX_NEIGHBOR_DISTANCE + gaps.cumsum() - gaps
        raw_values = (
            steps.field("readings")
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(steps), -1)
        )
        self.values = np.full(
            (MAX_NEIGHBOR_DISTANCE + gaps.sum(), raw_values.shape[1]), np.nan
        )
        self.values[self._recorded] = np.where(
            np.isfinite(raw_values), raw_values, np.nan
        )
        self.segment_of_line = np.append(
            np.zeros(MAX_NEIGHBOR_DISTANCE, int), segment_idx.repeat(gaps)
        )

        # Output rows: each reading and any short gap after it, excluding the overlap with adjacent segments.
        n_rows = np.where(gaps <= MAX_NEIGHBOR_DISTANCE + 1, gaps, 1)
        reading_idx = np.arange(len(steps)).repeat(n_rows)
        offsets = np.arange(len(reading_idx)) - (n_rows.cumsum() - n_rows)[reading_idx]
        in_segment = (cycles[reading_idx] + offsets) // _SEGMENT_CYCLES == segments[
            "segment_no"
        ].to_numpy()[segment_idx[reading_idx]]
        reading_idx = reading_idx[in_segment]
        offsets = offsets[in_segment]
        self.segment = segment_idx[reading_idx]
        self.is_added = offsets > 0
        self.cycles, self.lines = (
            cycles[reading_idx] + offsets,
            self._recorded[reading_idx] + offsets,
        )

    def deviations(self) -> np.ndarray:
        windows = np.sort(
            sliding_window_view(self.values, 2 * MAX_NEIGHBOR_DISTANCE + 1, axis=0)[
                self._recorded - MAX_NEIGHBOR_DISTANCE
            ].copy()
        )
        n_present = np.count_nonzero(windows == windows, axis=-1, keepdims=True)
        lower, upper = (
            np.take_along_axis(windows, idx, -1)[..., 0]
            for idx in ((n_present - 1) // 2, n_present // 2)
        )
        deviations = np.full_like(self.values, np.nan)
        deviations[self._recorded] = np.abs(
            self.values[self._recorded] - (lower / 2 + upper / 2)
        )
        return deviations


def _iter_timelines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _Timeline]]:
    for batch in batches:
        for segments in (
            batch.slice(start, _SEGMENTS_PER_BATCH)
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH)
        ):
            yield segments, _Timeline(segments)


def _sum_deviations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one ``sums`` array per segment: the per-feature deviation sums, followed by the per-feature counts."""
    for segments, timeline in _iter_timelines(batches):
        deviations = timeline.deviations()[timeline.lines]
        segment_mask = np.arange(len(segments))[:, None] == timeline.segment
        sums = segment_mask @ np.hstack(
            [np.nan_to_num(deviations), ~np.isnan(deviations)]
        )
        yield segments.select(["engine_id", "segment_no"]).append_column(
            "sums", pa.array(list(sums))
        )


def _repair_batches(
    batches: Iterator[pa.RecordBatch], features: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for segments, timeline in _iter_timelines(batches):
        thresholds = (
            segments["limits"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(segments), -1)
        )
        is_spike = (
            np.round(timeline.deviations() - thresholds[timeline.segment_of_line], 9)
            > SPIKE_FLOOR
        )
        despiked = np.where(is_spike, np.nan, timeline.values)
        (prev_values, prev_dist), (next_values, next_dist) = _forward_fill(despiked), (
            result[::-1] for result in _forward_fill(despiked[::-1])
        )
        interpolated = prev_values + (
            next_values - prev_values
        ) * prev_dist / np.maximum(prev_dist + next_dist, 1)
        values = np.where(
            np.isnan(prev_values),
            next_values,
            np.where(np.isnan(next_values), prev_values, interpolated),
        )[timeline.lines]
        metadata_columns = {
            "engine_id": segments["engine_id"].take(timeline.segment),
            "cycle_no": np.int32(timeline.cycles),
            "is_added": timeline.is_added,
            "n_spikes": is_spike[timeline.lines].sum(axis=1, dtype=np.int32),
            "n_filled": (np.isnan(despiked[timeline.lines]) & ~np.isnan(values)).sum(
                axis=1, dtype=np.int32
            ),
        }
        feature_columns = {
            name: pa.array(column, from_pandas=True)
            for name, column in zip(features, values.T)
        }
        yield pa.record_batch(metadata_columns | feature_columns)


def _forward_fill(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-fill NaNs by up to ``MAX_NEIGHBOR_DISTANCE`` rows; also return the distance to the last valid value."""
    row_idx = np.arange(len(values))[:, None]
    last_valid_idx = np.maximum.accumulate(
        np.where(np.isnan(values), 0, row_idx), axis=0
    )
    return (
        np.where(
            row_idx - last_valid_idx <= MAX_NEIGHBOR_DISTANCE,
            np.take_along_axis(values, last_valid_idx, axis=0),
            np.nan,
        ),
        row_idx - last_valid_idx,
    )
