"""Match ground truth files to engines by position.

The files have no keys: entry i is the remaining useful life of the delivery's i-th in-service engine, ordered by ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import clip_upper
from wearline.partitioning import build_id_tiers, with_row_number, salted_join
from wearline.sources.lines import parse_valid_keys
from wearline.storage import checkpoint_dataframe

# Matches a line's content, excluding leading and trailing spaces, tabs and carriage returns.
_ENTRY_PATTERN = r"[^ \t\r\n](?:[^\n]*[^ \t\r\n])?"


def keyed_truth(truth_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each delivery's in-service engines to the entries of its ground truth file.

    A positional join is only safe if the whole file is valid, so any validation failure rejects the entire delivery:
    ``status`` gives the reason and ``true_rul`` is null.
    """
    test_lines = parse_valid_keys(lines.filter("file_kind = 'test'"))
    engines = checkpoint_dataframe(
        test_lines.select("delivery_id", "engine_id").distinct()
    )
    parsed_files = truth_files.filter("file_text IS NOT NULL").selectExpr(
        "delivery_id",
        f"regexp_extract_all(file_text, r'{_ENTRY_PATTERN}', 0) AS entries",
    )
    entries = parsed_files.selectExpr(
        "delivery_id", "posexplode(entries) AS (position, entry)"
    ).selectExpr(
        "delivery_id", "position + 1L AS entry_no", "try_cast(entry AS int) AS entry"
    )
    ranked_engines = with_row_number(
        engines,
        "entry_no",
        by=["delivery_id"],
        order=["engine_id"],
        tiers=build_id_tiers("engine_id"),
    )
    return (
        salted_join(
            ranked_engines,
            _validate_deliveries(engines, parsed_files),
            ["delivery_id"],
            salt_by="engine_id",
        )
        .join(entries, ["delivery_id", "entry_no"], "left")
        .selectExpr(
            "delivery_id",
            "engine_id",
            "int(entry_no) AS entry_no",
            "status",
            "if(status = 'ok', entry, NULL) AS true_rul",
        )
        .withColumn("capped_rul", F.expr(clip_upper("true_rul")))
    )


def refused_deliveries(truth_df: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation in :func:`keyed_truth`, with the reason and engine count."""
    return (
        truth_df.filter("status <> 'ok'")
        .groupBy("delivery_id", "status")
        .agg(F.expr("count(*) AS n_engines"))
    )


def _validate_deliveries(engines: DataFrame, parsed_files: DataFrame) -> DataFrame:
    file_checks = parsed_files.selectExpr(
        "delivery_id",
        "size(entries) AS n_entries",
        r"forall(entries, entry -> entry RLIKE r'^[0-9]{1,9}\z') AS readable",
    )
    return (
        engines.groupBy("delivery_id")
        .agg(F.expr("count(*) AS n_engines"))
        .join(file_checks, "delivery_id", "left")
        .selectExpr(
            "delivery_id",
            """CASE WHEN n_entries IS NULL THEN 'missing_file'
                    WHEN NOT readable THEN 'bad_value'
                    WHEN n_entries <> n_engines THEN 'count_mismatch'
                    ELSE 'ok' END AS status""",
        )
    )
