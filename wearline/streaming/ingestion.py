"""Parse telemetry lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.sources.lines import (
    IS_BLANK,
    MISSING_FEATURE_COUNT,
    rejected_lines,
    parse_valid_lines,
)
from wearline.storage import Folder, load_or_compute, create_local_dataframe
from wearline.streaming.live_table import LiveTable

_FILE_KEY = ("delivery_id", "file_kind")
_LINE_COUNTS_SCHEMA = "delivery_id bigint, file_kind string, outcome string, engine_id bigint, n bigint, missing bigint"


def build_line_ingestion(lines: DataFrame, folder: str) -> LiveTable:
    """Build a live table that appends accepted lines to ``telemetry`` and rejected lines to ``quarantine``.

    Each micro-batch adds one ``batch_no`` partition to both tables, and one with its line counts to ``tallies``.
    Reading the live table returns those counts aggregated per file.
    """
    spark = lines.sparkSession
    store = Folder(spark, folder)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        def append(table_name: str, df: DataFrame) -> DataFrame:
            return load_or_compute(
                batch.sparkSession,
                store / table_name,
                f"batch_no={batch_id}",
                lambda: df,
            )

        accepted = append("telemetry", parse_valid_lines(batch))
        rejected = append("quarantine", rejected_lines(batch))
        append(
            "tallies",
            _count_line_outcomes(accepted, rejected, blank=batch.filter(IS_BLANK)),
        )

    def read_file_counts() -> DataFrame:
        if store.has("tallies"):
            line_counts = spark.read.schema(_LINE_COUNTS_SCHEMA).parquet(
                store / "tallies"
            )
        else:
            line_counts = create_local_dataframe(spark, [], _LINE_COUNTS_SCHEMA)
        return line_counts.groupBy(*_FILE_KEY).agg(
            *(
                F.expr(f"sum(if(outcome = '{name}', n, 0)) AS n_{name}")
                for name in ("accepted", "blank", "rejected")
            ),
            F.expr("count(DISTINCT engine_id) AS n_engines"),
            F.expr("sum(missing) AS missing_cells"),
        )

    return LiveTable(folder, lines, commit_batch, read_file_counts)


def _count_line_outcomes(
    accepted: DataFrame, rejected: DataFrame, blank: DataFrame
) -> DataFrame:
    """Count lines per file, outcome and engine. The engine ID is kept because its lines can span micro-batches."""
    return (
        accepted.selectExpr(
            *_FILE_KEY,
            "'accepted' AS outcome",
            "engine_id",
            f"{MISSING_FEATURE_COUNT} AS missing",
        )
        .union(rejected.selectExpr(*_FILE_KEY, "'rejected'", "NULL", "0"))
        .union(blank.selectExpr(*_FILE_KEY, "'blank'", "NULL", "0"))
        .groupBy(*_FILE_KEY, "outcome", "engine_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(missing) AS missing"))
    )
