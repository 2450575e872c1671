"""Exploratory analysis jobs: telemetry profiling, data quality checks and identifying sensors that indicate wear."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.columns import map_lookup
from wearline.operators import correlation, profiling
from wearline.operators.cycles import (
    audit_histories,
    build_cycle_index,
    get_indexed_engines,
    label_cycles,
    label_readings,
)
from wearline.operators.histograms import histogram
from wearline.operators.lifetimes import (
    bin_lifetimes,
    get_longest_lived_engines,
    summarize_lifetimes,
)
from wearline.operators.readings import deduplicate_readings
from wearline.sources.reports import ReportWriter
from wearline.sources.tables import load, load_datasets
from wearline.storage import checkpoint_dataframe


def _load_train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_readings(load(spark, data_dir, "train_cycles"))


def cycle_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each engine's missing, duplicate, superseded and late readings, which windows and labels must handle."""
    return profiling.union_dataset_reports(
        load_datasets(spark, data_dir), audit_histories
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, readings, engines, missing cells and usable features of both datasets."""
    return profiling.profile_datasets(load_datasets(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per dataset and feature, including sensors missing for an engine's entire history."""
    return profiling.union_dataset_reports(
        load_datasets(spark, data_dir), profiling.count_missing
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every feature of the run-to-failure readings."""
    return profiling.describe(_load_train_readings(spark, data_dir))


def feature_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by standard deviation and flag those that pass the std and the stricter variance threshold."""
    return profiling.screen_features(_load_train_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed Pearson correlation of every pair of features."""
    return correlation.pair_correlations(_load_train_readings(spark, data_dir))


def redundant_feature_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Return the redundant feature pairs, whose absolute correlation exceeds ``threshold``."""
    return correlation.redundant_pairs(
        correlation_matrix(spark, data_dir), threshold=threshold
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per fleet and feature in a single scan of the raw rows."""
    return profiling.approximate_quartiles(
        load(spark, data_dir, "train_cycles"), ["fleet_id"]
    )


def approx_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of engines and cycles per fleet in a single scan of the raw rows."""
    return profiling.union_dataset_reports(
        load_datasets(spark, data_dir),
        partial(profiling.approximate_sizes, by=["fleet_id"]),
    )


def fleet_wear_sensors(
    spark: SparkSession, data_dir: str, *, top_n: int = 4
) -> DataFrame:
    """Return the ``top_n`` features most correlated with remaining useful life (RUL) in each fleet."""
    return correlation.strongest_sensors(
        label_readings(load(spark, data_dir, "train_cycles")), ["fleet_id"], top_n
    )


def rul_distribution(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Return a histogram of the capped RUL labels, with their range and mean."""
    return _bin_labels(build_cycle_index(load(spark, data_dir, "train_cycles")), bins)


def _bin_labels(index: DataFrame, bins: int = 30) -> DataFrame:
    return histogram(label_cycles(index), "rul", bins).selectExpr(
        "bin_no",
        "bin_low",
        "bin_high",
        "n AS n_labels",
        "low AS min_rul",
        "mean AS mean_rul",
        "high AS max_rul",
    )


def degradation_trajectories(
    spark: SparkSession, data_dir: str, *, n_engines: int = 5
) -> DataFrame:
    """Return raw time series of the four features most correlated with RUL, for the longest-lived engines."""
    telemetry_df = load(spark, data_dir, "train_cycles")
    index = checkpoint_dataframe(build_cycle_index(telemetry_df))
    wear_report_df = correlation.wear_report(label_readings(telemetry_df, index))
    return _build_trajectories(
        telemetry_df, get_indexed_engines(index), wear_report_df, n_engines
    )


def _build_trajectories(
    telemetry_df: DataFrame,
    lifetimes_df: DataFrame,
    wear_report_df: DataFrame,
    n_engines: int = 5,
) -> DataFrame:
    top_features = dict(
        wear_report_df.filter("top_absolute")
        .selectExpr("feature", "abs(rul_corr)")
        .collect()
    )
    top_engines = dict(
        get_longest_lived_engines(lifetimes_df, n_engines)
        .select("engine_id", "lifetime")
        .collect()
    )
    return profiling.get_feature_series(
        telemetry_df, top_engines, list(top_features)
    ).withColumns(
        {
            "lifetime": map_lookup("engine_id", top_engines, "int"),
            "abs_corr": map_lookup("feature", top_features, "double"),
        }
    )


def sensor_exploration_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the sensors that indicate wear by excluding low-variance features and correlating the rest with RUL.

    Writes the feature report, the sizes of both datasets, summaries and histograms of lifetimes and labels, and the
    top features' time series for the longest-lived engines. The full feature set is read only once.
    """
    writer = ReportWriter(spark, output_dir, "sensor_exploration_study")
    datasets = load_datasets(spark, data_dir)
    indexes = {
        name: checkpoint_dataframe(build_cycle_index(df))
        for name, df in datasets.items()
    }
    telemetry_df = datasets["train"]
    lifetimes_df = get_indexed_engines(indexes["train"])
    reports = writer.write_all(
        csv={
            "feature_report": correlation.wear_report(
                label_readings(telemetry_df, indexes["train"])
            ),
            "dataset_sizes": profiling.union_dataset_reports(indexes, _count_engines),
            "lifetime_summary": summarize_lifetimes(lifetimes_df),
            "lifetime_histogram": bin_lifetimes(lifetimes_df),
            "label_histogram": _bin_labels(indexes["train"]),
        }
    )
    writer.write_all(
        csv={
            "label_summary": reports["label_histogram"]
            .filter("bin_no = 0")
            .select("min_rul", "mean_rul", "max_rul")
        },
        tables={
            "degradation_trajectories": _build_trajectories(
                telemetry_df, lifetimes_df, reports["feature_report"]
            )
        },
    )
    return reports["feature_report"]


def _count_engines(index: DataFrame) -> DataFrame:
    return get_indexed_engines(index).selectExpr(
        "count(*) AS n_engines", "coalesce(sum(n_readings), 0) AS n_readings"
    )
