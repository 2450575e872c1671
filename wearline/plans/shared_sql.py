"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from wearline.sources.schemas import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
FINITE_FEATURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in FEATURES
)
FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS feature_no)"

LIFETIMES = (
    "(SELECT engine_id, max(cycle_no) AS lifetime FROM train_cycles GROUP BY ALL)"
)

BOTH_DATASETS = "(SELECT 'train' AS dataset, * FROM train_cycles UNION ALL SELECT 'test', * FROM test_cycles)"


def readings(table: str) -> str:
    """Build a subquery that keeps the latest reading per engine and cycle and replaces non-finite features with null."""
    return f"""(
        SELECT reading_id, fleet_id, engine_id, cycle_no, {FINITE_FEATURES} FROM {table}
        QUALIFY row_number() OVER (PARTITION BY engine_id, cycle_no ORDER BY reading_id DESC) = 1)"""


def build_unpivot_sql(relation: str) -> str:
    """Build a subquery that unpivots the features of ``relation`` into ``feature`` and ``value``, keeping nulls."""
    return f"(FROM {relation} UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_LIST})))"


def spread(agg_func: str) -> str:
    """Build a variance or standard deviation expression over ``value`` that is exactly 0 for constant input."""
    return f"CASE WHEN min(value) < max(value) THEN {agg_func}(value) ELSE 0 * {agg_func}(value) END"


def build_correlation_sql(x: str, y: str) -> str:
    """Build a Pearson correlation expression that is null when either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def build_histogram_sql(relation: str, n_bins: int) -> str:
    """Build a subquery that counts the ``x`` values of ``relation`` in equal-width bins for each ``grp``."""
    return f"""(
        WITH ranged AS (
            SELECT *, min(x) OVER g AS lo, max(x) OVER g AS hi, avg(x) OVER g AS mean, count(*) OVER g AS total
            FROM {relation} WINDOW g AS (PARTITION BY grp))
        SELECT grp, bin_no::INT AS bin_no, lo, hi, mean, total,
               lo + bin_no * (hi - lo) / {n_bins} AS bin_low, lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_high,
               count(*) FILTER (hi = lo OR least(floor({n_bins} * (x::DOUBLE - lo) / (hi - lo)), {n_bins - 1}) = bin_no)
                   AS n
        FROM ranged, range({n_bins}) AS bins(bin_no)
        WHERE hi > lo OR bin_no = 0
        GROUP BY grp, bins.bin_no, lo, hi, mean, total)"""


LABELLED_READINGS = f"""(
    SELECT *, least(lifetime - cycle_no, 125) AS rul
    FROM {readings("train_cycles")} JOIN {LIFETIMES} USING (engine_id))"""


def _build_key_cast_sql(field: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, '[0-9]+') THEN nullif(try_cast({field} AS {sql_type}), 0) END"


def _build_double_cast_sql(field: str) -> str:
    return f"""CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"""


PARSED_LINES = f"""(
    SELECT *, engine_id IS NOT NULL AND cycle_no IS NOT NULL AS accepted,
           {len(FEATURES)} - list_count([{FEATURE_LIST}]) AS n_missing
    FROM (SELECT line_id, delivery_id, file_kind, raw_line, len(fields) AS n_fields,
                 coalesce(replace(raw_line, ' ', ''), '') = '' AS blank,
                 {_build_key_cast_sql("fields[1]", "BIGINT")} AS engine_id, {_build_key_cast_sql("fields[2]", "INT")} AS cycle_no,
                 {", ".join(f"{_build_double_cast_sql(f'fields[{i + 3}]')} AS {name}" for i, name in enumerate(FEATURES))}
          FROM (SELECT *, string_split(raw_line, ' ') AS fields FROM telemetry_lines)))"""

VALID_SCORES = """(
    SELECT model_id, engine_id, cycle_no, predicted_rul::DOUBLE AS predicted_rul
    FROM (FROM model_scores
          QUALIFY row_number() OVER (PARTITION BY model_id, engine_id, cycle_no ORDER BY score_id DESC) = 1)
    WHERE isfinite(predicted_rul))"""
