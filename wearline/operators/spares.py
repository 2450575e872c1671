"""Forecast near-term engine failures per fleet and the number of spares needed to cover them.

The failure count of independent engines follows a Poisson binomial distribution: the convolution of the per-engine
probability mass functions (PMFs). Convolution is associative, so PMFs are merged within partitions and then by tree
aggregation. For any fleet size, a task holds only the non-negligible counts, a few times sqrt(number of engines).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wearline.functions.columns import double
from wearline.functions.special import log_normal_survival

# Maximum number of tasks that partially aggregate a group's PMFs before the final merge.
_FAN_IN = 256

# PMFs longer than this are convolved by FFT, and their tails are truncated at the probability threshold below.
_SHORT_PMF_LENGTH = 256
_NEGLIGIBLE_PROBABILITY = 1e-15


class FailureCountPmf(NamedTuple):
    """A failure count PMF, where ``chances[i]`` is the probability of ``lowest + i`` failures."""

    lowest: int
    chances: np.ndarray


def compute_utilization_rates(readings: DataFrame) -> DataFrame:
    """Return each engine's latest ``cycle_no`` and ``fleet_id``, and its ``pace`` in cycles per day (null if unknown)."""
    dated_cycle = "if(flown_at IS NULL, NULL, cycle_no)"
    elapsed_days = "(unix_micros(max(flown_at)) - unix_micros(min(flown_at))) / 86400e6"
    return readings.groupBy("engine_id").agg(
        F.expr("max(cycle_no) AS cycle_no"),
        F.expr("max_by(fleet_id, cycle_no) AS fleet_id"),
        F.expr(
            f"try_divide(max({dated_cycle}) - min({dated_cycle}), {elapsed_days}) AS pace"
        ),
    )


def compute_failure_probability(mean_col: str, std_col: str, cycles: Column) -> Column:
    """Compute the probability of failure within ``cycles``.

    Remaining life is modelled as a normal distribution truncated to positive values. ``std_col`` must be positive.
    """

    def failure_probability(
        mean: pa.Array, std: pa.Array, cycles: pa.Array
    ) -> pa.Array:
        mean = mean.to_numpy()
        std = std.to_numpy()
        cycles = cycles.to_numpy()
        return pa.array(
            np.abs(
                np.expm1(
                    log_normal_survival((cycles - mean) / std)
                    - log_normal_survival(-mean / std)
                )
            )
        )

    return F.arrow_udf(failure_probability, "double")(mean_col, std_col, cycles)


def spares_needed(engines: DataFrame, by: Sequence[str], risk: float) -> DataFrame:
    """Find the minimum number of spares per group that keeps the stockout probability at or below ``risk``.

    ``engines`` must have a ``failure_prob`` column. ``shortage_prob`` is the stockout probability at ``spares_needed``.
    """
    pmfs = engines.selectExpr(
        *by, "0L AS lowest", "array(1 - failure_prob, failure_prob) AS chances"
    )
    schema = pmfs.schema.toNullable()

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*by).mapInArrow(
            partial(_merge, schema=to_arrow_schema(schema)), schema
        )

    partial_pmfs = merge_within_partitions(pmfs).repartition(
        *by, F.pmod(F.hash("chances"), F.lit(_FAN_IN))
    )
    next_state = "struct(so_far.spares - 1 AS spares, so_far.shortage + chance AS shortage, false AS is_found)"
    final_state = (
        "struct(so_far.spares AS spares, so_far.shortage AS shortage, true AS is_found)"
    )
    stock_level_expr = f"""aggregate(
        reverse(slice(chances, 2, size(chances))),
        struct(lowest + size(chances) - 1 AS spares, 0D AS shortage, false AS is_found),
        (so_far, chance) -> if(so_far.is_found OR so_far.shortage + chance > {double(risk)}, {final_state}, {next_state})
    )"""
    stock_levels = merge_within_partitions(
        merge_within_partitions(partial_pmfs).repartition(*by)
    ).withColumn("cover", F.expr(stock_level_expr))
    return stock_levels.selectExpr(
        *by, "cover.spares AS spares_needed", "cover.shortage AS shortage_prob"
    )


def convolve_pmfs(pmfs: Iterable[FailureCountPmf]) -> FailureCountPmf:
    """Convolve all PMFs, pairing those of similar length first (as in merge sort) to keep the cost near linear."""
    stack: list[FailureCountPmf] = []
    for pmf in pmfs:
        while stack and len(stack[-1].chances) <= len(pmf.chances):
            pmf = _convolve_pair(stack.pop(), pmf)
        stack.append(pmf)
    return reduce(_convolve_pair, reversed(stack))


def _convolve_pair(one: FailureCountPmf, other: FailureCountPmf) -> FailureCountPmf:
    min_count = one.lowest + other.lowest
    size = len(one.chances) + len(other.chances) - 1
    if size <= _SHORT_PMF_LENGTH:
        return FailureCountPmf(min_count, np.convolve(one.chances, other.chances))
    fft_size = 1 << size.bit_length()
    probs = np.fft.irfft(
        np.fft.rfft(one.chances, fft_size) * np.fft.rfft(other.chances, fft_size)
    )[:size].clip(0)
    first, last = np.flatnonzero(probs > _NEGLIGIBLE_PROBABILITY)[[0, -1]]
    return FailureCountPmf(min_count + int(first), probs[first : last + 1])


def _merge(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convolve consecutive rows with the same group key into a single PMF."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged_rows = (
        dict(
            zip(
                schema.names,
                (
                    *key,
                    *convolve_pmfs(FailureCountPmf(*row[-2:]) for row in group_rows),
                ),
            )
        )
        for key, group_rows in groupby(rows, lambda row: row[:-2])
    )
    return (
        pa.RecordBatch.from_pylist(chunk, schema) for chunk in batched(merged_rows, 256)
    )
