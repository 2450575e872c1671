"""DuckDB reference queries for the preparation jobs that do not use random sampling."""

from wearline.plans.shared_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    LABELLED_READINGS,
    LIFETIMES,
    build_unpivot_sql,
    readings,
)
from wearline.sources.schemas import FEATURES

_SCALER = f"""(
    SELECT feature, feature_no, avg(value) AS mean, var_samp(value) AS variance, stddev_samp(value) AS std,
           CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale
    FROM {FEATURE_NAMES} LEFT JOIN {build_unpivot_sql(readings("train_cycles"))} USING (feature) GROUP BY ALL)"""


def _build_scaled_values_sql(table: str) -> str:
    return f"(SELECT *, (value - mean) / scale AS z FROM {build_unpivot_sql(readings(table))} JOIN {_SCALER} USING (feature))"


def _build_feature_vectors_sql(table: str, selection_stat: str) -> str:
    return f"""(
        SELECT engine_id, cycle_no,
               coalesce(list(coalesce(z, 0) ORDER BY feature_no) FILTER ({selection_stat} > 0.01), []) AS features
        FROM {_build_scaled_values_sql(table)} GROUP BY ALL)"""


LABEL_RUL = f"SELECT engine_id, cycle_no, lifetime, rul FROM {LABELLED_READINGS}"

LATEST_OBSERVATION = f"""
SELECT engine_id, cycle_no, reading_id, fleet_id, {FEATURE_LIST} FROM {readings("test_cycles")}
QUALIFY cycle_no = max(cycle_no) OVER (PARTITION BY engine_id)
"""

TRAINING_TABLE = f"""
SELECT engine_id, cycle_no, features, least(lifetime - cycle_no, 125) AS rul
FROM {_build_feature_vectors_sql("train_cycles", "variance")} JOIN {LIFETIMES} USING (engine_id)
"""

STANDARDIZE_TEST_READINGS = f"""
SELECT engine_id, cycle_no, {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM {_build_scaled_values_sql("test_cycles")} GROUP BY ALL
"""

SLIDING_SEQUENCES = f"""
SELECT engine_id, cycle_no AS end_cycle, min(cycle_no) OVER run AS start_cycle,
       list(features::FLOAT[]) OVER run AS readings, least(lifetime - cycle_no, 125) AS rul
FROM {_build_feature_vectors_sql("train_cycles", "std")} JOIN {LIFETIMES} USING (engine_id)
WINDOW run AS (PARTITION BY engine_id ORDER BY cycle_no ROWS 49 PRECEDING)
QUALIFY count(*) OVER run = 50
"""

LAST_STEP_FEATURES = f"SELECT engine_id, end_cycle, readings[-1] AS features, rul FROM ({SLIDING_SEQUENCES})"

LATEST_SEQUENCE = f"""
SELECT engine_id, end_cycle, greatest(50 - len(history), 0)::INT AS n_padded,
       [history[greatest(len(history) - 49 + i, 1)] FOR i IN range(50)] AS readings
FROM (SELECT engine_id, max(cycle_no) AS end_cycle, list(features::FLOAT[] ORDER BY cycle_no) AS history
      FROM {_build_feature_vectors_sql("test_cycles", "std")} GROUP BY ALL)
"""
