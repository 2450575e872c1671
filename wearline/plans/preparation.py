"""Prepare model inputs from telemetry: labels, scaled features, engine splits, windows and bootstrap samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.defaults import ENSEMBLE_MEMBERS, RUL_CAP, SEED, SEQ_LEN
from wearline.operators import cycles, sequences, splits
from wearline.operators.bootstrap import bootstrap_samples
from wearline.operators.readings import (
    CYCLE_KEY,
    OBSERVATION_COLUMNS,
    get_latest_readings,
    replace_non_finite_with_null,
    deduplicate_readings,
)
from wearline.operators.scaling import fit_scaler
from wearline.sources.reports import ReportWriter
from wearline.sources.schemas import FEATURES
from wearline.sources.tables import load
from wearline.storage import checkpoint_dataframe


def label_rul(spark: SparkSession, data_dir: str, *, cap: int = RUL_CAP) -> DataFrame:
    """Label each recorded cycle of a failed engine with its remaining useful life (RUL), capped at ``cap``."""
    return cycles.label_cycles(
        cycles.build_cycle_index(load(spark, data_dir, "train_cycles")), cap
    )


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated reading for each in-service engine's latest cycle."""
    return replace_non_finite_with_null(
        get_latest_readings(load(spark, data_dir, "test_cycles")).select(
            *OBSERVATION_COLUMNS
        )
    )


def training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row per reading with its capped RUL and the standardised features above the variance threshold.

    Writes the rows to ``training_table.parquet`` and the feature names, means and scales to ``scaler.csv``.
    """
    writer = ReportWriter(spark, output_dir, "training_table")
    readings = cycles.materialize_indexed_readings(
        load(spark, data_dir, "train_cycles")
    )
    scaler = fit_scaler(readings, screen="variance")
    training_rows = cycles.with_rul(readings).select(
        *CYCLE_KEY, scaler.vector().alias("features"), "rul"
    )
    outputs = writer.write_all(
        tables={"training_table": training_rows}, csv={"scaler": scaler.as_table(spark)}
    )
    return outputs["training_table"]


def standardize_test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise in-service readings with a scaler fitted only on the run-to-failure readings."""
    scaler = fit_scaler(deduplicate_readings(load(spark, data_dir, "train_cycles")))
    return scaler.standardize(
        deduplicate_readings(load(spark, data_dir, "test_cycles"))
    ).select(*CYCLE_KEY, *FEATURES)


def _load_engine_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_dataframe(
        cycles.compute_engine_sizes(load(spark, data_dir, "train_cycles"))
    )


def split_engines_three_way(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Split failed engines 60/20/20 into training, validation and held-out test sets."""
    assignments = splits.split_engines(
        _load_engine_sizes(spark, data_dir), splits.THREE_WAY, seed
    )
    return assignments.select("engine_id", "split_name", "n_readings")


def split_engines_two_way(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Split failed engines 80/20 into the training and validation sets used by the sequence models."""
    assignments = splits.split_engines(
        _load_engine_sizes(spark, data_dir), splits.TWO_WAY, seed
    )
    return assignments.select("engine_id", "split_name", "n_readings")


def split_summary(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Count the engines, readings and windows in each split of the two-way and three-way schemes."""
    schemes = {"three_way": splits.THREE_WAY, "two_way": splits.TWO_WAY}
    return splits.summarize_splits(
        _load_engine_sizes(spark, data_dir), schemes, seed, seq_len
    )


def sliding_sequences(
    spark: SparkSession, data_dir: str, *, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Build sliding windows of ``seq_len`` standardised readings per failed engine, labelled with end-of-window RUL."""
    readings = cycles.materialize_indexed_readings(
        load(spark, data_dir, "train_cycles")
    )
    scaler = fit_scaler(readings, screen="std")
    segments = sequences.split_into_segments(readings, scaler.vector("float"), seq_len)
    return sequences.build_sliding_windows(segments, seq_len)


def last_step_features(
    spark: SparkSession, data_dir: str, *, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Return each sliding window's last reading and label, so non-sequential models can use the same examples."""
    readings = cycles.materialize_indexed_readings(
        load(spark, data_dir, "train_cycles")
    )
    scaler = fit_scaler(readings, screen="std")
    window_ends = sequences.get_window_ends(readings, seq_len).withColumnRenamed(
        "cycle_no", "end_cycle"
    )
    return window_ends.select(
        "engine_id", "end_cycle", scaler.vector("float").alias("features"), "rul"
    )


def latest_sequence(
    spark: SparkSession, data_dir: str, *, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Return the latest ``seq_len`` standardised readings for each in-service engine, padding short histories."""
    scaler = fit_scaler(
        deduplicate_readings(load(spark, data_dir, "train_cycles")), screen="std"
    )
    readings = deduplicate_readings(load(spark, data_dir, "test_cycles"))
    return sequences.get_latest_windows(readings, scaler.vector("float"), seq_len)


def bootstrap_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    members: int = ENSEMBLE_MEMBERS,
    seq_len: int = SEQ_LEN,
) -> DataFrame:
    """Return bootstrap counts per ensemble member and window. Each member's sample size equals the number of windows."""
    cycle_index = checkpoint_dataframe(
        cycles.build_cycle_index(load(spark, data_dir, "train_cycles"))
    )
    window_ends = cycles.explode_cycle_index(cycle_index).filter(
        f"position >= {seq_len - 1}"
    )
    return bootstrap_samples(
        window_ends.selectExpr("engine_id", "cycle_no AS end_cycle"), members
    )
