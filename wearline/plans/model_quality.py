"""Model evaluation jobs based on logged scores and training losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.defaults import FAILURE_COST, PREVENTIVE_COST, TARGET_RMSE
from wearline.functions.columns import clip_to_range
from wearline.operators import evaluation, loss_logs, prognostics
from wearline.operators.cycles import join_engines, lifetimes
from wearline.operators.evaluation import (
    SCORE_KEY,
    compute_error_metrics,
    get_valid_scores,
)
from wearline.sources.reports import ReportWriter
from wearline.sources.tables import load
from wearline.storage import checkpoint_dataframe


def _load_last_cycle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.join_last_cycle_truth(
        *(
            load(spark, data_dir, table)
            for table in ("model_scores", "test_cycles", "engine_truth")
        )
    )


def _load_scores_within_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = get_valid_scores(load(spark, data_dir, "model_scores"))
    return join_engines(scores, lifetimes(load(spark, data_dir, "train_cycles")))


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid scores for failed engines with labels and residuals. A negative residual means RUL was overestimated."""
    scores = get_valid_scores(load(spark, data_dir, "model_scores"))
    return evaluation.with_actual_rul(
        scores, lifetimes(load(spark, data_dir, "train_cycles"))
    ).selectExpr(
        *SCORE_KEY,
        "actual_rul",
        "predicted_rul",
        "actual_rul - predicted_rul AS residual",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and R2 for each model over the run-to-failure histories."""
    metrics = compute_error_metrics(
        prediction_residuals(spark, data_dir),
        "actual_rul",
        "predicted_rul",
        ["model_id"],
    )
    return metrics.withColumnRenamed("n", "n_scores")


def error_by_remaining_life(
    spark: SparkSession, data_dir: str, *, band_cycles: int = 25
) -> DataFrame:
    """Compute each model's error and bias by actual RUL band, since errors close to failure cost the most."""
    return evaluation.compute_errors_by_stage(
        prediction_residuals(spark, data_dir), band_cycles, ["model_id"]
    )


def prognostic_horizon(
    spark: SparkSession, data_dir: str, *, tolerance: float = 20.0
) -> DataFrame:
    """Compute how many cycles before failure the error falls and stays within ``tolerance``, per model and engine."""
    return prognostics.compute_prognostic_horizons(
        _load_scores_within_lifetime(spark, data_dir), tolerance
    )


def condition_based_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
) -> DataFrame:
    """Backtest predicted-RUL replacement thresholds on failed engines and flag each model's lowest-cost threshold."""
    return prognostics.backtest_thresholds(
        _load_scores_within_lifetime(spark, data_dir), preventive_cost, failure_cost
    )


def acceptance_gate(
    spark: SparkSession, data_dir: str, *, target_rmse: float = TARGET_RMSE
) -> DataFrame:
    """Check each model's last-cycle RMSE against ``target_rmse``, using unclipped predictions and uncapped true RUL."""
    metrics = compute_error_metrics(
        _load_last_cycle_pairs(spark, data_dir),
        "true_rul",
        "predicted_rul",
        ["model_id"],
    )
    models = load(spark, data_dir, "model_scores").select("model_id").distinct()
    return evaluation.with_acceptance_status(
        models.join(metrics, "model_id", "left").selectExpr(
            "model_id", "coalesce(n, 0) AS n_engines", "rmse", "mae"
        ),
        target_rmse,
    )


def error_histogram(spark: SparkSession, data_dir: str, *, bins: int = 20) -> DataFrame:
    """Count each model's last-cycle errors (uncapped true RUL minus clipped prediction) in equal-width bins."""
    error_expr = f"true_rul - {clip_to_range('predicted_rul')}"
    return evaluation.bin_errors(
        checkpoint_dataframe(_load_last_cycle_pairs(spark, data_dir)),
        error_expr,
        bins,
        ["model_id"],
    )


def predictions_by_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank in-service engines by true RUL and join each registered model's clipped prediction."""
    last_cycles = lifetimes(load(spark, data_dir, "test_cycles")).withColumnRenamed(
        "lifetime", "cycle_no"
    )
    engines = checkpoint_dataframe(
        evaluation.with_truth(
            last_cycles, load(spark, data_dir, "engine_truth"), "inner"
        )
    )
    return (
        evaluation.cross_join_models(
            evaluation.rank_by_truth(engines), load(spark, data_dir, "scoring_models")
        )
        .join(
            get_valid_scores(load(spark, data_dir, "model_scores")),
            list(SCORE_KEY),
            "left",
        )
        .selectExpr(
            "engine_id",
            "model_id",
            "truth_rank",
            "capped_rul",
            f"{clip_to_range('predicted_rul')} AS predicted_rul",
        )
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each registered model's settings and error against capped true RUL to ``model_comparison.csv``."""
    metrics = compute_error_metrics(
        _load_last_cycle_pairs(spark, data_dir),
        "capped_rul",
        clip_to_range("predicted_rul"),
        ["model_id"],
    )
    comparison = evaluation.compare_models(
        load(spark, data_dir, "scoring_models"), metrics, "model_id"
    )
    return ReportWriter(spark, output_dir, "model_comparison").csv(
        "model_comparison", comparison
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build learning curves from per-batch loss logs and flag each run's best epoch by validation RMSE."""
    return loss_logs.mark_best_epochs(
        loss_logs.epoch_errors(load(spark, data_dir, "batch_losses"))
    )


def search_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each logged search's hyperparameter configurations by best validation RMSE and write ``leaderboard.csv``."""
    leaderboard = loss_logs.leaderboard(
        loss_logs.epoch_errors(load(spark, data_dir, "batch_losses")), ["search_id"]
    )
    return ReportWriter(spark, output_dir, "search_leaderboard").csv(
        "leaderboard", leaderboard
    )
