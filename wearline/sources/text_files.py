"""Read delivered text files into the ``telemetry_lines`` and ``delivered_rul`` schemas.

The file name encodes the file kind and delivery ID: ``train_17.txt``, ``test_17.txt``, ``patch_17.txt`` and
``RUL_17.txt`` make up delivery 17. Any text may appear between the kind and the number, and a name without
a number defaults to delivery 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.partitioning import running, with_range_tier
from wearline.storage import staged

TELEMETRY_KINDS = ("train", "test", "patch")
TRUTH_KINDS = ("RUL", "rul")

_DELIVERY_ID_EXPR = r"coalesce(try_cast(regexp_extract(_metadata.file_name, r'([0-9]+)\.txt', 1) AS bigint), 0)"


def read_lines(
    spark: SparkSession, path: str, kinds: tuple[str, ...] = TELEMETRY_KINDS
) -> DataFrame:
    """Read all telemetry lines in a folder or glob, with a sequential ``line_id`` by delivery, file and position.

    Input splits can change between actions, so the files are read once and staged in the shared folder. A line's ID
    is its position within its split plus the line count of all preceding splits.
    """
    text_df = spark.read.text(path, pathGlobFilter=_build_file_glob(kinds))
    _require_files(text_df, path, kinds)
    lines = staged(
        text_df.selectExpr(
            f"{_DELIVERY_ID_EXPR} AS delivery_id",
            f"regexp_extract(_metadata.file_name, '^({'|'.join(kinds)})', 1) AS file_kind",
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    # Patch files sort last within a delivery, because they override the other files.
    split_key = ["file_path", "split_start"]
    order = ["delivery_id", "is_patch", "file_path", "split_start"]
    split_sizes = (
        lines.withColumn("is_patch", F.col("file_kind") == "patch")
        .groupBy(*order)
        .agg(F.expr("count(*) AS n_lines"), F.expr("min(serial) AS first_serial"))
    )
    running_counts = running(
        with_range_tier(split_sizes, *order),
        "n_before",
        "sum",
        "n_lines",
        order=order,
        tiers=["range_no"],
    )
    offsets = staged(
        running_counts.selectExpr(
            *split_key, "coalesce(n_before, 0) + 1 - first_serial AS shift"
        )
    )
    return lines.join(offsets, split_key).selectExpr(
        "serial + shift AS line_id", "delivery_id", "file_kind", "raw_line"
    )


def read_truth_files(
    spark: SparkSession, path: str, required: bool = False
) -> DataFrame:
    """Read each ground truth file in a folder or glob as one row. If ``required``, raise when none are found."""
    text_df = spark.read.text(
        path, wholetext=True, pathGlobFilter=_build_file_glob(TRUTH_KINDS)
    )
    if required:
        _require_files(text_df, path, TRUTH_KINDS)
    return text_df.selectExpr(
        f"{_DELIVERY_ID_EXPR} AS delivery_id", "value AS file_text"
    )


def _build_file_glob(kinds: tuple[str, ...]) -> str:
    return f"{{{','.join(kinds)}}}*.{{txt,txt.gz,txt.bz2}}"


def _require_files(text_df: DataFrame, path: str, kinds: tuple[str, ...]) -> None:
    # Use _jdf to avoid copying the file list to Python; the JVM already holds it.
    if not len(text_df._jdf.inputFiles()):
        raise FileNotFoundError(
            f"{path} holds no file named {' or '.join(f'{kind}*.txt' for kind in kinds)}."
        )
