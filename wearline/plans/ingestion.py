"""Ingest delivered telemetry and ground truth files, quarantine invalid records and upsert into the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators.readings import (
    CYCLE_KEY,
    replace_non_finite_with_null,
    deduplicate_readings,
)
from wearline.partitioning import get_top_n_per_group
from wearline.sources.keyed_table import KeyedTable
from wearline.sources.lines import (
    parse_valid_keys,
    find_line_issues,
    rejected_lines,
    parse_valid_lines,
    with_features,
)
from wearline.sources.reports import ReportWriter
from wearline.sources.schemas import FEATURE_FIELDS
from wearline.sources.tables import list_table_files, load, resolve_job_state_folder
from wearline.sources.truth import keyed_truth, refused_deliveries


def ingest_telemetry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every delivered line that has valid keys into a typed row.

    Writes the rows to ``telemetry.parquet``, partitioned by ``file_kind``, and the rejected lines with their raw text
    to ``quarantine.parquet``.
    """
    writer = ReportWriter(spark, output_dir, "ingest_telemetry_files")
    lines_df = load(spark, data_dir, "telemetry_lines")
    writer.table("quarantine", rejected_lines(lines_df))
    return writer.table(
        "telemetry", parse_valid_lines(lines_df), partition_by="file_kind"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every line that is blank, is rejected or has missing or invalid values, so that the sender can fix it.

    Writes the lines to ``bad_lines.parquet`` and their counts per file and issue to ``issue_counts.csv``.
    """
    writer = ReportWriter(spark, output_dir, "quarantine_bad_lines")
    issues_df = writer.table(
        "bad_lines", find_line_issues(load(spark, data_dir, "telemetry_lines"))
    )
    writer.csv(
        "issue_counts",
        issues_df.groupBy("delivery_id", "file_kind", "issue").agg(
            F.expr("count(*) AS n_lines")
        ),
    )
    return issues_df


def load_rul_truth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the unkeyed entries of each delivery's ground truth file to engines by position, or reject the file.

    Writes the ground truth of valid deliveries to ``keyed_truth.parquet`` and lists the rejected deliveries in
    ``refused_deliveries.csv``.
    """
    writer = ReportWriter(spark, output_dir, "load_rul_truth")
    keyed_df = keyed_truth(
        load(spark, data_dir, "delivered_rul"), load(spark, data_dir, "telemetry_lines")
    )
    truth_df = writer.table("delivered_engines", keyed_df)
    writer.write_all(
        tables={"keyed_truth": truth_df.filter("status = 'ok'").drop("status")},
        csv={"refused_deliveries": refused_deliveries(truth_df)},
    )
    return truth_df


def upsert_telemetry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly delivered engines and corrected cycles into the run-to-failure history.

    The first run for an output folder initializes the keyed table ``history`` from ``train_cycles``; later runs merge
    into the existing table. ``change_kind`` is relative to that initial load, so the upsert is idempotent.
    Without an ``output_dir``, runs share a folder only if they have exactly the same input files.
    """
    lines_df = load(spark, data_dir, "telemetry_lines").filter(
        "file_kind IN ('train', 'patch')"
    )
    input_files = (
        list_table_files(spark, data_dir, name)
        for name in ("train_cycles", "telemetry_lines")
    )
    state_dir = output_dir or resolve_job_state_folder(
        spark, "upsert_telemetry", None, *input_files
    )
    schema = f"engine_id bigint, cycle_no int, change_kind string, {FEATURE_FIELDS}"
    history_table = KeyedTable(spark, f"{state_dir}/history", schema, CYCLE_KEY)
    if history_table.next_version() == 0:
        initial_df = replace_non_finite_with_null(
            deduplicate_readings(load(spark, data_dir, "train_cycles"))
        )
        history_table.upsert(
            initial_df.withColumn("change_kind", F.lit("kept")), version=0
        )
    incoming_df = with_features(
        get_top_n_per_group(parse_valid_keys(lines_df), CYCLE_KEY, ["line_id"])
    )
    # Force a sort-merge join: these columns compress so well that Spark would underestimate the table and broadcast it.
    existing_df = history_table.read().select(*CYCLE_KEY, "change_kind").hint("merge")
    changes_df = incoming_df.join(existing_df, list(CYCLE_KEY), "left").withColumn(
        "change_kind", F.expr("if(change_kind <> 'inserted', 'updated', 'inserted')")
    )
    history_table.upsert(changes_df, history_table.next_version())
    return history_table.read()
