"""Condition monitoring jobs: engine wear, feature drift from the training data, and telemetry repair."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP
from wearline.operators.drift import compute_feature_drift
from wearline.operators.readings import CYCLE_KEY, deduplicate_readings
from wearline.operators.repair import SPIKE_FACTOR, repair_readings
from wearline.operators.wear import fit_wear_index, wear_onsets
from wearline.sources.reports import ReportWriter
from wearline.sources.tables import load_datasets
from wearline.storage import staged


def _load_deduplicated_datasets(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        name: deduplicate_readings(telemetry_df)
        for name, telemetry_df in load_datasets(spark, data_dir).items()
    }


def _apply_per_dataset(
    datasets: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    results = (
        transform(df).select(F.lit(name).alias("dataset"), "*")
        for name, df in datasets.items()
    )
    return reduce(DataFrame.union, results)


def wear_onset_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = RUL_CAP,
) -> DataFrame:
    """Combine the sensors into a single wear index and estimate each engine's wear onset cycle.

    Capping labels assumes that wear shows only in the last ``cap`` cycles; ``label_cap.csv`` reports the fraction of
    failed engines with a longer wear period. Writes the index to ``wear_index.csv`` and per-reading wear to
    ``wear.parquet``.
    """
    writer = ReportWriter(spark, output_dir, "wear_onset_study")
    datasets = _load_deduplicated_datasets(spark, data_dir)
    datasets["train"] = staged(datasets["train"])
    wear_index = fit_wear_index(datasets["train"])
    scored_df = _apply_per_dataset(
        datasets, lambda df: df.select(*CYCLE_KEY, wear_index.column().alias("wear"))
    )
    wear_df = writer.table("wear", scored_df, partition_by="dataset")
    wear_by_dataset = {
        name: wear_df.filter(F.col("dataset") == name).drop("dataset")
        for name in datasets
    }
    onsets_df = writer.table("onsets", _apply_per_dataset(wear_by_dataset, wear_onsets))
    cap_summary_df = onsets_df.filter("dataset = 'train'").selectExpr(
        f"{cap} AS cap",
        "count(worn_cycles) AS n_fitted",
        f"avg(double(worn_cycles > {cap})) AS share_beyond_cap",
    )
    writer.write_all(
        csv={"wear_index": wear_index.as_table(spark), "label_cap": cap_summary_df}
    )
    return onsets_df


def repair_telemetry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Return the telemetry with spikes replaced, missing values imputed and gaps of up to five cycles filled.

    Writes the result to ``repaired.parquet``, partitioned by ``dataset``.
    """
    repaired_df = _apply_per_dataset(
        _load_deduplicated_datasets(spark, data_dir),
        lambda df: repair_readings(df, spike_factor=spike_factor),
    )
    return ReportWriter(spark, output_dir, "repair_telemetry").table(
        "repaired", repaired_df, partition_by="dataset"
    )


def in_service_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift per fleet and feature, comparing in-service engines with failed engines at the same cycle."""
    datasets = _load_deduplicated_datasets(spark, data_dir)
    return compute_feature_drift(datasets["train"], datasets["test"])
