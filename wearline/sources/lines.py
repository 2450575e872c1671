"""Parse telemetry lines: engine, cycle and 24 features, delimited by single spaces, with no header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import finite_or_null
from wearline.sources.schemas import FEATURES

N_FIELDS = 2 + len(FEATURES)
IS_BLANK = "coalesce(trim(raw_line), '') = ''"
MISSING_FEATURE_COUNT = " + ".join(f"int({feature} IS NULL)" for feature in FEATURES)

_LINEAGE_COLUMNS = ("line_id", "delivery_id", "file_kind")
_IS_REJECTED = "key_issue IN ('bad_engine', 'bad_cycle')"

# A line is accepted if both keys consist of ASCII digits, are at least 1 and fit their types.
_KEY_PREFIX_EXPR = "substring_index(raw_line, ' ', 2)"
_ENGINE_ID_EXPR = "try_cast(substring_index(raw_line, ' ', 1) AS bigint)"
_CYCLE_NO_EXPR = f"try_cast(substring_index({_KEY_PREFIX_EXPR}, ' ', -1) AS int)"
_IS_ACCEPTED = rf"{_KEY_PREFIX_EXPR} RLIKE r'^[0-9]++ [0-9]++\z' AND {_ENGINE_ID_EXPR} > 0 AND {_CYCLE_NO_EXPR} > 0"

# Fast path: lines matching this pattern have no issues, so validation can skip parsing them.
_WELL_FORMED_LINE_PATTERN = rf"^[1-9][0-9]{{0,17}}+ [1-9][0-9]{{0,8}}+(?: -?[0-9]{{1,99}}+\.?+[0-9]*+){{{len(FEATURES)}}}(?: |\z)"


def _with_key_issue(lines: DataFrame) -> DataFrame:
    """Add ``key_issue``, which is null for an accepted line."""
    return lines.selectExpr(
        "*",
        rf"""CASE WHEN {_IS_ACCEPTED} THEN NULL
                  WHEN raw_line RLIKE r'^[0-9]++(?: |\z)' AND {_ENGINE_ID_EXPR} > 0 THEN 'bad_cycle'
                  WHEN {IS_BLANK} THEN 'blank'
                  ELSE 'bad_engine' END AS key_issue""",
    )


def with_features(lines: DataFrame) -> DataFrame:
    """Add ``is_short`` and the feature columns, which are null where a field is missing or not a finite decimal."""
    # A cast also accepts tabs, hexadecimal, 'NaN' and a trailing 'd'. Masking characters that cannot appear in a
    # decimal number rejects those with one regex pass per line instead of one per field.
    fields_expr = (
        f"split(regexp_replace(raw_line, '[^-+0-9.eE ]++', '?'), ' ', {N_FIELDS + 1})"
    )
    values_expr = f"try_cast(slice({fields_expr}, 3, {len(FEATURES)}) AS array<double>)"
    # The generator stops the optimizer from inlining the split into downstream filters once per feature.
    return lines.selectExpr(
        "*", f"explode_outer(array({values_expr})) AS _numbers"
    ).selectExpr(
        "* EXCEPT (_numbers)",
        f"size(_numbers) < {len(FEATURES)} AS is_short",
        *(
            f"{finite_or_null(f'get(_numbers, {i})')} AS {feature}"
            for i, feature in enumerate(FEATURES)
        ),
    )


def parse_valid_keys(lines: DataFrame) -> DataFrame:
    """Filter to lines with valid keys and add ``engine_id`` and ``cycle_no``, without parsing the features."""
    return lines.filter(_IS_ACCEPTED).selectExpr(
        "*", f"{_ENGINE_ID_EXPR} AS engine_id", f"{_CYCLE_NO_EXPR} AS cycle_no"
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse each line with valid keys into a typed row."""
    return with_features(parse_valid_keys(lines)).select(
        *_LINEAGE_COLUMNS, "engine_id", "cycle_no", *FEATURES
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with invalid keys, including their raw text. Blank lines are skipped, not rejected."""
    return (
        _with_key_issue(lines)
        .filter(_IS_REJECTED)
        .selectExpr(*_LINEAGE_COLUMNS, "key_issue AS issue", "raw_line")
    )


def find_line_issues(lines: DataFrame) -> DataFrame:
    """Return every line that is blank, rejected or missing feature values, with the first issue that applies."""
    candidate_lines = lines.filter(
        f"raw_line IS NULL OR raw_line NOT RLIKE r'{_WELL_FORMED_LINE_PATTERN}'"
    )
    return (
        with_features(_with_key_issue(candidate_lines))
        .withColumn(
            "missing_features",
            F.expr(f"if(key_issue IS NULL, {MISSING_FEATURE_COUNT}, NULL)"),
        )
        .selectExpr(
            *_LINEAGE_COLUMNS,
            """CASE WHEN key_issue IS NOT NULL THEN key_issue
                    WHEN is_short THEN 'short_line'
                    WHEN missing_features > 0 THEN 'bad_value' END AS issue""",
            f"coalesce({_IS_REJECTED}, false) AS rejected",
            "missing_features",
            "raw_line",
        )
        .filter("issue IS NOT NULL")
    )


def convert_lines_to_telemetry(lines: DataFrame) -> DataFrame:
    """Convert lines to the telemetry schema. Later lines supersede earlier ones, and each delivery maps to a fleet."""
    return parse_valid_lines(lines).selectExpr(
        "line_id AS reading_id",
        "delivery_id AS fleet_id",
        "engine_id",
        "cycle_no",
        "CAST(NULL AS timestamp) AS flown_at",
        *FEATURES,
    )
