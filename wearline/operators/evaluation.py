"""Join model predictions to ground truth and compute error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import TARGET_RMSE
from wearline.functions.columns import clip_upper, double, is_finite
from wearline.operators.cycles import join_engines, lifetimes, with_rul
from wearline.operators.histograms import histogram
from wearline.partitioning import (
    collect_in_groups,
    build_id_tiers,
    with_row_number,
    get_top_n_per_group,
    union_group_results,
)

SCORE_KEY = ("model_id", "engine_id", "cycle_no")

_STAGE_METRICS = ("n_scores", "rmse", "bias", "late_share")

# Batch size for sending model ids to the executors.
_MODELS_PER_GROUP = 10_000


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the latest score per model, engine and cycle if it is finite, with no fallback to earlier scores."""
    return (
        get_top_n_per_group(scores, SCORE_KEY, ["score_id"])
        .filter(is_finite("predicted_rul"))
        .selectExpr(*SCORE_KEY, "double(predicted_rul) AS predicted_rul")
    )


def with_actual_rul(predictions: DataFrame, engine_lifetimes: DataFrame) -> DataFrame:
    """Filter to predictions within a failed engine's lifetime and add the capped ``actual_rul`` at each cycle."""
    return (
        with_rul(join_engines(predictions, engine_lifetimes))
        .withColumnRenamed("rul", "actual_rul")
        .drop("lifetime")
    )


def with_truth(engines: DataFrame, truth: DataFrame, how: str = "left") -> DataFrame:
    """Add ``true_rul`` and ``capped_rul`` to in-service engines; an ``inner`` join drops those without ground truth."""
    labels = truth.filter("true_rul IS NOT NULL").selectExpr(
        "engine_id", "true_rul", f"{clip_upper('true_rul')} AS capped_rul"
    )
    return engines.join(labels, "engine_id", how)


def join_last_cycle_truth(
    scores: DataFrame, telemetry: DataFrame, truth: DataFrame
) -> DataFrame:
    """Inner-join each model's valid score at exactly an engine's latest cycle to that engine's ground truth."""
    last_cycle_truth = with_truth(
        lifetimes(telemetry).withColumnRenamed("lifetime", "cycle_no"), truth, "inner"
    )
    return get_valid_scores(scores).join(last_cycle_truth, ["engine_id", "cycle_no"])


def compute_error_metrics(
    predictions: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, ``r2`` and the combined range of two SQL expressions where both are non-null.

    ``r2`` is one minus the MSE divided by the variance of the actual values, or null if they are constant.
    """
    return (
        predictions.selectExpr(
            *by, f"double({actual}) AS actual", f"double({predicted}) AS predicted"
        )
        .filter("actual IS NOT NULL AND predicted IS NOT NULL")
        .selectExpr("*", "actual - predicted AS error")
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n"),
            # When all errors are equal, floating-point rounding could otherwise put the RMSE just below the MAE.
            F.expr("greatest(sqrt(avg(error * error)), avg(abs(error))) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr(
                "if(min(actual) < max(actual), 1 - avg(error * error) / var_pop(actual), NULL) AS r2"
            ),
            F.expr("least(min(actual), min(predicted)) AS range_low"),
            F.expr("greatest(max(actual), max(predicted)) AS range_high"),
        )
    )


def compare_models(models: DataFrame, metrics: DataFrame, join_key: str) -> DataFrame:
    """Join model settings to their :func:`compute_error_metrics` results, keeping models that scored no engines."""
    return models.join(metrics, join_key, "left").selectExpr(
        *models.columns,
        "coalesce(n, 0) AS n_engines",
        "rmse AS test_rmse",
        "mae AS test_mae",
    )


def with_acceptance_status(
    metrics: DataFrame, target_rmse: float = TARGET_RMSE
) -> DataFrame:
    """Add ``status`` by comparing the RMSE to ``target_rmse``. A model with a null RMSE does not pass."""
    return metrics.withColumn(
        "status",
        F.expr(f"if(rmse <= {double(target_rmse)}, 'PASSED', 'NEEDS IMPROVEMENT')"),
    )


def bin_errors(
    predictions: DataFrame, error_expr: str, bins: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Build a histogram of per-engine errors given by a SQL expression, ignoring nulls."""
    return histogram(
        predictions.filter(f"({error_expr}) IS NOT NULL"), error_expr, bins, by
    ).selectExpr(*by, "bin_no", "bin_low", "bin_high", "n AS n_engines")


def rank_by_truth(engines: DataFrame) -> DataFrame:
    """Add a 1-based ``truth_rank`` by ascending ``capped_rul``, breaking ties by engine id."""
    return with_row_number(
        engines,
        "truth_rank",
        order=["engine_id"],
        tiers=["capped_rul", *build_id_tiers("engine_id")],
    )


def cross_join_models(engines: DataFrame, models: DataFrame) -> DataFrame:
    """Cross-join engines with every ``model_id`` in a model registry, without shuffling the engine rows."""
    groups = collect_in_groups(models.select("model_id"), "model_id", _MODELS_PER_GROUP)
    id_arrays = (
        F.lit([row.model_id for row in group]).cast("array<bigint>") for group in groups
    )
    return union_group_results(
        engines.withColumn("model_id", F.explode(ids)) for ids in id_arrays
    )


def compute_errors_by_stage(
    residuals: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the RMSE and bias of ``residual`` per ``actual_rul`` bin of ``width`` cycles.

    ``late_share`` is the fraction of predictions that overestimate remaining life, which is the costlier error.
    """
    return (
        residuals.groupBy(*by, F.expr(f"actual_rul - actual_rul % {width} AS rul_from"))
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr("sqrt(avg(residual * residual)) AS rmse"),
            F.expr("avg(residual) AS bias"),
            F.expr("count_if(residual < 0) / count(*) AS late_share"),
        )
        .selectExpr(
            *by,
            "rul_from",
            f"{clip_upper(f'rul_from + {width - 1}')} AS rul_to",
            *_STAGE_METRICS,
        )
    )
