"""Compute prognostic horizons and engine replacement policies from remaining useful life (RUL) predictions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import FAILURE_COST, PREVENTIVE_COST, RUL_CAP
from wearline.functions.columns import clip_to_range, double
from wearline.functions.special import log_normal_survival
from wearline.operators.cycles import with_rul

_MODEL_ENGINE_KEY = ("model_id", "engine_id")

# Relative tolerance within which the costs of two replacement times are treated as equal.
_COST_TOLERANCE = 1e-9


def compute_prognostic_horizons(scores: DataFrame, tolerance: float) -> DataFrame:
    """Find the ``settled_cycle`` per model and engine, from which all scores stay within ``tolerance`` of their label.

    ``scores`` must include the engine's ``lifetime``. Each history is pre-aggregated in blocks of 4,096 cycles,
    keeping each block's last out-of-tolerance cycle and the first scored cycle after it.
    """
    last_miss_cycle = F.expr(
        f"max(if(abs(predicted_rul - rul) > {double(tolerance)}, cycle_no, 0))"
    )
    return (
        with_rul(scores)
        .withColumn("block", F.shiftright("cycle_no", 12))
        .withColumn(
            "last_miss",
            last_miss_cycle.over(Window.partitionBy(*_MODEL_ENGINE_KEY, "block")),
        )
        .groupBy(*_MODEL_ENGINE_KEY, "block", "lifetime", "last_miss")
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr("min(if(cycle_no > last_miss, cycle_no, NULL)) AS first_hit"),
        )
        .groupBy(*_MODEL_ENGINE_KEY, "lifetime")
        .agg(
            F.expr("sum(n_scores) AS n_scores"),
            F.expr("max(last_miss) AS last_miss"),
            F.expr("collect_list(first_hit) AS hits"),
        )
        .withColumn(
            "settled_cycle",
            F.expr("array_min(filter(hits, cycle -> cycle > last_miss))"),
        )
        .selectExpr(
            *_MODEL_ENGINE_KEY,
            "lifetime",
            "n_scores",
            "settled_cycle",
            "lifetime - settled_cycle AS horizon",
        )
    )


def backtest_thresholds(
    scores: DataFrame,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
) -> DataFrame:
    """Backtest replacing each engine at its first score at or below a threshold.

    Covers every model and integer threshold up to the RUL cap. ``scores`` must include the engine's ``lifetime``.
    To avoid duplicating scores for every threshold, each engine contributes deltas at the few thresholds where its
    replacement moves earlier, and all totals are cumulative sums of those deltas.
    """
    no_trigger = RUL_CAP + 1
    threshold_expr = f"if(cycle_no < lifetime, int(ceil({clip_to_range('predicted_rul', 0, no_trigger)})), {no_trigger})"
    preceding_window = (
        Window.partitionBy(*_MODEL_ENGINE_KEY)
        .orderBy("threshold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        scores.groupBy(
            *_MODEL_ENGINE_KEY, "lifetime", F.expr(f"{threshold_expr} AS threshold")
        )
        .agg(F.expr("min(cycle_no) AS cycle_no"))
        .withColumn("earlier", F.min("cycle_no").over(preceding_window))
        .groupBy("model_id", "threshold")
        .agg(
            F.expr("count_if(earlier IS NULL) AS n_engines"),
            F.expr("sum(if(earlier IS NULL, lifetime, 0)) AS lives"),
            F.expr(
                "sum(greatest(coalesce(earlier, lifetime) - cycle_no, 0)) AS given_up"
            ),
        )
    )

    def build_sum_expr(field: str, max_threshold: str | int) -> str:
        return f"aggregate(changes, 0L, (sum, change) -> sum + if(change.threshold <= {max_threshold}, change.{field}, 0))"

    total_cost = f"{double(preventive_cost)} * (n_engines - n_failed) + {double(failure_cost)} * n_failed"
    return (
        deltas.groupBy("model_id")
        .agg(
            F.expr(
                "collect_list(struct(threshold, n_engines, lives, given_up)) AS changes"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {RUL_CAP})) AS threshold")
        .selectExpr(
            "model_id",
            "threshold",
            f"{build_sum_expr('n_engines', no_trigger)} AS n_engines",
            f"{build_sum_expr('n_engines', no_trigger)} - {build_sum_expr('n_engines', 'threshold')} AS n_failed",
            f"{build_sum_expr('lives', no_trigger)} - {build_sum_expr('given_up', 'threshold')} AS cycles_flown",
            f"{build_sum_expr('given_up', 'threshold')} AS cycles_unused",
        )
        .withColumn("cost_rate", F.expr(f"({total_cost}) / cycles_flown"))
        .withColumn(
            "is_best",
            F.expr(
                "row_number() OVER (PARTITION BY model_id ORDER BY cost_rate, threshold) = 1"
            ),
        )
    )


def with_replacement_times(predictions: DataFrame) -> DataFrame:
    """Add ``replace_in``, the cost-optimal number of cycles until replacement, with its ``cost_rate`` and ``failure_prob``.

    Each row supplies the engine's age (``cycle_no``), ``preventive_cost`` and ``failure_cost``. RUL is modeled as a
    normal distribution with ``mean_rul`` and ``total_std``, truncated to positive values. Results are null unless
    ``total_std`` is positive. No shuffle is required.
    """
    optimize_udf = F.arrow_udf(
        _find_optimal_replacement_times,
        "replace_in int, cost_rate double, failure_prob double",
    )
    safe_std = F.expr("if(total_std > 0, total_std, 1D)")
    inputs = F.struct(
        "cycle_no", "mean_rul", safe_std, "preventive_cost", "failure_cost"
    )
    replacement_plans = predictions.withColumn(
        "_plan", F.when(F.col("total_std") > 0, optimize_udf(inputs))
    )
    return replacement_plans.select(*predictions.columns, "_plan.*")


def _find_optimal_replacement_times(engines: pa.Array) -> pa.Array:
    age, mean, std, preventive_cost, failure_cost = (
        field.to_numpy()[:, None] for field in engines.flatten()
    )
    log_survival = log_normal_survival((np.arange(RUL_CAP + 1) - mean) / std)
    failure_prob = np.abs(np.expm1(log_survival - log_survival[:, :1]))
    expected_cycles = (1 - failure_prob).cumsum(axis=1) - 1 + failure_prob / 2
    cost_rates = (
        preventive_cost * (1 - failure_prob) + failure_cost * failure_prob
    ) / (age + expected_cycles)
    replace_in = np.argmax(
        cost_rates <= cost_rates.min(axis=1, keepdims=True) * (1 + _COST_TOLERANCE),
        axis=1,
    )
    best_idx = np.arange(len(replace_in)), replace_in
    return pa.StructArray.from_arrays(
        [replace_in.astype(np.int32), cost_rates[best_idx], failure_prob[best_idx]],
        ["replace_in", "cost_rate", "failure_prob"],
    )
