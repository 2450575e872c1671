"""DuckDB reference queries for :mod:`wearline.plans.live`, giving each table's state after all input is processed."""

from wearline.plans.model_quality_sql import PREDICTION_RESIDUALS
from wearline.plans.preparation_sql import LATEST_OBSERVATION
from wearline.plans.shared_sql import (
    FINITE_FEATURES,
    LABELLED_READINGS,
    PARSED_LINES,
    build_unpivot_sql,
    spread,
)

STREAM_INGEST_LINES = f"""
SELECT delivery_id, file_kind, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (blank) AS n_blank,
       count(*) FILTER (NOT accepted AND NOT blank) AS n_rejected,
       count(DISTINCT engine_id) FILTER (accepted) AS n_engines,
       coalesce(sum(n_missing) FILTER (accepted), 0)::BIGINT AS missing_cells
FROM {PARSED_LINES} GROUP BY ALL
"""

STREAM_ENGINE_STATE = LATEST_OBSERVATION

STREAM_RUL_LABELS = (
    f"SELECT engine_id, cycle_no, reading_id, rul FROM {LABELLED_READINGS}"
)

_DISTINCT_READINGS = f"""(
    SELECT DISTINCT reading_id, make_timestamp(epoch_us(flown_at))::DATE AS flight_day, {FINITE_FEATURES}
    FROM test_cycles WHERE flown_at IS NOT NULL)"""

STREAM_SENSOR_STATISTICS = f"""
SELECT flight_day, feature, count(value) AS n_values, count(*) - count(value) AS n_missing, avg(value) AS mean,
       {spread("stddev_samp")} AS std
FROM {build_unpivot_sql(_DISTINCT_READINGS)} GROUP BY ALL
"""

STREAM_MODEL_ERROR = f"""
SELECT model_id, count(*) AS n_scores, sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae, avg(residual) AS bias
FROM ({PREDICTION_RESIDUALS}) GROUP BY ALL
"""
