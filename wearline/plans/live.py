"""Streaming jobs that process all available files in their input folder and return the updated live table.

Rerunning a job resumes from its checkpoint and reads only new files. Without an ``output_dir``, the checkpoint is
stored under the shared folder, at the same path for every run on the same tables. Changing a static input invalidates
earlier results, so the job then restarts from scratch in the shared folder, or fails if ``output_dir`` was given.
To update a table continuously instead, call ``start`` on the results of the functions in :mod:`wearline.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.cycles import lifetimes
from wearline.sources.tables import (
    list_table_files,
    load,
    load_stream,
    resolve_job_state_folder,
)
from wearline.storage import checkpoint_dataframe
from wearline.streaming.ingestion import build_line_ingestion
from wearline.streaming.predictions import model_error, build_sequence_scoring
from wearline.streaming.telemetry import engine_state, rul_labels, sensor_statistics


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route incoming lines to a typed table or a quarantine table exactly once, and return counts per file."""
    lines_stream = load_stream(spark, data_dir, "telemetry_lines", files_per_batch)
    state_dir = output_dir or resolve_job_state_folder(
        spark,
        "stream_ingest_lines",
        list_table_files(spark, data_dir, "telemetry_lines"),
    )
    return build_line_ingestion(lines_stream, state_dir).catch_up()


def stream_engine_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the latest reading for each in-service engine."""
    telemetry_stream = load_stream(spark, data_dir, "test_cycles", files_per_batch)
    state_dir = output_dir or resolve_job_state_folder(
        spark, "stream_engine_state", list_table_files(spark, data_dir, "test_cycles")
    )
    return engine_state(telemetry_stream, state_dir).catch_up()


def stream_rul_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute remaining useful life (RUL) labels for failed engines whose histories arrive incrementally."""
    telemetry_stream = load_stream(spark, data_dir, "train_cycles", files_per_batch)
    state_dir = output_dir or resolve_job_state_folder(
        spark, "stream_rul_labels", list_table_files(spark, data_dir, "train_cycles")
    )
    return rul_labels(telemetry_stream, state_dir).catch_up()


def stream_sensor_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each feature's daily mean, standard deviation and missing count to monitor the feed's data quality."""
    telemetry_stream = load_stream(spark, data_dir, "test_cycles", files_per_batch)
    state_dir = output_dir or resolve_job_state_folder(
        spark,
        "stream_sensor_statistics",
        list_table_files(spark, data_dir, "test_cycles"),
    )
    return sensor_statistics(telemetry_stream, state_dir).catch_up()


def stream_sequence_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the current RUL prediction for each in-service engine."""
    telemetry_stream = load_stream(spark, data_dir, "test_cycles", files_per_batch)
    model_dir = model_dir or data_dir
    networks_df = load(spark, model_dir, "networks").filter("network_kind = 'single'")
    source_files = list_table_files(spark, data_dir, "test_cycles")
    state_dir = output_dir or resolve_job_state_folder(
        spark, "stream_sequence_scoring", source_files, networks_df
    )
    return build_sequence_scoring(telemetry_stream, networks_df, state_dir).catch_up()


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each model's RMSE, MAE and bias on failed engines, with rescored cycles replacing earlier scores."""
    scores_stream = load_stream(spark, data_dir, "model_scores", files_per_batch)
    lifetimes_df = checkpoint_dataframe(
        lifetimes(load(spark, data_dir, "train_cycles"))
    )
    source_files = list_table_files(spark, data_dir, "model_scores")
    state_dir = output_dir or resolve_job_state_folder(
        spark, "stream_model_error", source_files, lifetimes_df
    )
    return model_error(scores_stream, lifetimes_df, state_dir).catch_up()
