"""Uncertainty quantification jobs for logged Monte Carlo dropout and ensemble predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import FAILURE_COST, PREVENTIVE_COST
from wearline.operators import uncertainty
from wearline.operators.cycles import lifetimes
from wearline.operators.evaluation import with_actual_rul, with_truth
from wearline.operators.prognostics import with_replacement_times
from wearline.operators.readings import (
    CYCLE_KEY,
    get_latest_readings,
    replace_non_finite_with_null,
    deduplicate_readings,
)
from wearline.operators.spares import (
    compute_failure_probability,
    compute_utilization_rates,
    spares_needed,
)
from wearline.operators.uncertainty import moments, valid_draws
from wearline.partitioning import salted_join
from wearline.sources.tables import load
from wearline.storage import checkpoint_dataframe

_BAND = ("total_std", "lower_rul", "upper_rul")


def _load_draws(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return valid_draws(load(spark, data_dir, "prediction_draws")).filter(
        f"split_name = '{split}'"
    )


def _load_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetimes(load(spark, data_dir, "train_cycles"))


def _build_prediction_intervals(
    spark: SparkSession, data_dir: str, split: str, z: float = 1.0
) -> DataFrame:
    train_df = with_actual_rul(
        moments(_load_draws(spark, data_dir, "train")), _load_lifetimes(spark, data_dir)
    )
    return uncertainty.with_bands(
        moments(_load_draws(spark, data_dir, split)),
        uncertainty.data_noise(train_df),
        z,
    )


def _build_intervals_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_truth(
        _build_prediction_intervals(spark, data_dir, "test"),
        load(spark, data_dir, "engine_truth"),
        "inner",
    )


def predictive_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and epistemic variance of the draws for each method, engine and cycle."""
    return moments(valid_draws(load(spark, data_dir, "prediction_draws")))


def prediction_intervals(
    spark: SparkSession, data_dir: str, *, z: float = 1.0
) -> DataFrame:
    """Compute RUL prediction intervals per method and in-service engine from epistemic plus aleatoric variance."""
    return _build_prediction_intervals(spark, data_dir, "test", z).select(
        "uq_method",
        "engine_id",
        "cycle_no",
        "mean_rul",
        "epistemic_var",
        "aleatoric_var",
        *_BAND,
    )


def engine_replacement_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when to replace each in-service engine from its latest prediction interval and its fleet's costs."""
    latest_df = checkpoint_dataframe(
        get_latest_readings(load(spark, data_dir, "test_cycles")).select(
            *CYCLE_KEY, "fleet_id"
        )
    )
    default_costs = {"preventive_cost": PREVENTIVE_COST, "failure_cost": FAILURE_COST}
    fleet_costs_df = replace_non_finite_with_null(
        load(spark, data_dir, "fleets").select("fleet_id", *default_costs),
        list(default_costs),
    )
    engine_costs_df = salted_join(
        latest_df, fleet_costs_df, ["fleet_id"], salt_by="engine_id", how="left"
    ).fillna(default_costs)
    return with_replacement_times(
        _build_prediction_intervals(spark, data_dir, "test").join(
            engine_costs_df, list(CYCLE_KEY)
        )
    ).select(
        *("uq_method", "engine_id", "fleet_id", "cycle_no", "mean_rul", "total_std"),
        *("replace_in", "cost_rate", "failure_prob"),
    )


def spare_engine_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: tuple[int, ...] = (7, 14, 21, 28),
    risk: float = 0.05,
) -> DataFrame:
    """Forecast expected failures and required spares per method, fleet and horizon in days.

    Spares are sized for a stockout probability of at most ``risk``, assuming each engine keeps its historical
    utilization rate. Engines without a utilization rate, or without a prediction interval at their latest cycle,
    are counted in ``n_unknown`` and contribute no failures.
    """
    methods = (
        load(spark, data_dir, "prediction_draws")
        .agg(F.collect_set("uq_method"))
        .scalar()
    )
    utilization_df = compute_utilization_rates(
        deduplicate_readings(load(spark, data_dir, "test_cycles"))
    )
    engines_df = checkpoint_dataframe(
        utilization_df.withColumn("uq_method", methods)
        .withColumn("uq_method", F.explode("uq_method"))
        .join(
            _build_prediction_intervals(spark, data_dir, "test"),
            ["uq_method", *CYCLE_KEY],
            "left",
        )
        .select("uq_method", "fleet_id", "pace", "mean_rul", "total_std")
    )
    engine_horizons_df = engines_df.withColumn(
        "horizon_days", F.explode(F.lit(list(horizons)))
    )
    group_keys = ["uq_method", "fleet_id", "horizon_days"]
    is_known = F.expr("(pace > 0 AND total_std > 0) IS TRUE")
    failure_prob = compute_failure_probability(
        "mean_rul", "total_std", F.col("pace") * F.col("horizon_days")
    )
    failure_probs_df = engine_horizons_df.filter(is_known).withColumn(
        "failure_prob", failure_prob
    )
    return (
        engine_horizons_df.groupBy(*group_keys)
        .agg(
            F.count_if(is_known).alias("n_engines"),
            F.count_if(~is_known).alias("n_unknown"),
        )
        .join(
            failure_probs_df.groupBy(*group_keys).agg(
                F.sum("failure_prob").alias("expected_failures")
            ),
            group_keys,
            "left",
        )
        .join(spares_needed(failure_probs_df, group_keys, risk), group_keys, "left")
        .fillna(0)
    )


def uncertainty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's RMSE, Gaussian negative log-likelihood and mean interval width on in-service engines."""
    return uncertainty.summarize_methods(_build_intervals_with_truth(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and nominal coverage of each method's prediction intervals at 19 confidence levels."""
    return uncertainty.calibration(_build_intervals_with_truth(spark, data_dir))


def uncertainty_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual RUL, predicted mean and 95% prediction interval per cycle for each validation engine."""
    intervals_df = _build_prediction_intervals(spark, data_dir, "val", uncertainty.Z_95)
    return with_actual_rul(intervals_df, _load_lifetimes(spark, data_dir)).select(
        "uq_method", "engine_id", "cycle_no", "actual_rul", "mean_rul", *_BAND
    )


def mc_pass_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE by number of averaged dropout passes, to help choose the pass count."""
    return uncertainty.pass_convergence(
        _load_draws(spark, data_dir, "val"), _load_lifetimes(spark, data_dir)
    )


def ensemble_size_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE by number of ensemble members, to help choose the ensemble size."""
    return uncertainty.member_convergence(
        _load_draws(spark, data_dir, "val"), _load_lifetimes(spark, data_dir)
    )
