"""DuckDB reference queries for :mod:`wearline.plans.exploration`."""

from wearline.plans.shared_sql import (
    BOTH_DATASETS,
    FEATURE_LIST,
    FEATURE_NAMES,
    LABELLED_READINGS,
    LIFETIMES,
    build_correlation_sql,
    build_histogram_sql,
    build_unpivot_sql,
    readings,
    spread,
)

_TRAIN_VALUES = build_unpivot_sql(readings("train_cycles"))
_LABELLED_VALUES = (
    f"(FROM {build_unpivot_sql(LABELLED_READINGS)} WHERE value IS NOT NULL)"
)

CYCLE_INTEGRITY_AUDIT = f"""
WITH sent AS (
    SELECT *, max(cycle_no) OVER (PARTITION BY dataset, engine_id ORDER BY reading_id) > cycle_no AS late
    FROM {BOTH_DATASETS}),
counts AS (
    SELECT dataset, engine_id, count(*) AS n_rows, count(DISTINCT cycle_no) AS n_cycles,
           min(cycle_no) AS first_cycle, max(cycle_no) AS last_cycle,
           max(cycle_no) - count(DISTINCT cycle_no) AS lost_cycles,
           count(*) - count(DISTINCT reading_id) AS repeated_rows,
           count(DISTINCT reading_id) - count(DISTINCT cycle_no) AS superseded_readings,
           count(DISTINCT reading_id) FILTER (late) AS late_readings
    FROM sent GROUP BY ALL)
SELECT *, lost_cycles = 0 AND repeated_rows = 0 AND superseded_readings = 0 AND late_readings = 0 AS is_sound
FROM counts
"""

FEATURE_SCREENS = f"""
SELECT *, coalesce(std > 0.01, false) AS kept_by_std, coalesce(sample_var > 0.01, false) AS kept_by_variance,
       coalesce(sample_var < 0.01, false) AS low_variance,
       row_number() OVER (ORDER BY std NULLS FIRST, feature)::INT AS spread_rank
FROM (SELECT feature, {spread("var_samp")} AS sample_var, {spread("stddev_samp")} AS std
      FROM {FEATURE_NAMES} LEFT JOIN {_TRAIN_VALUES} USING (feature) GROUP BY ALL)
"""

DATASET_PROFILE = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {dataset}_cycles) AS n_rows, count(*) AS n_readings,
           count(DISTINCT engine_id) AS n_engines,
           coalesce(sum(24 - list_count([{FEATURE_LIST}])), 0)::BIGINT AS missing_cells,
           (SELECT count(*) FROM ({FEATURE_SCREENS}) WHERE kept_by_std)::INT AS kept_features,
           (SELECT count(*) FROM ({FEATURE_SCREENS}) WHERE NOT kept_by_std)::INT AS dropped_features
    FROM {readings(f"{dataset}_cycles")}""" for dataset in ("train", "test"))

MISSING_VALUES = f"""
WITH valid AS (
    FROM {BOTH_DATASETS}
    QUALIFY row_number() OVER (PARTITION BY dataset, engine_id, cycle_no ORDER BY reading_id DESC) = 1),
engines AS (
    SELECT dataset, feature, engine_id, count(*) AS n, count(*) FILTER (value IS NULL) AS nulls,
           count(*) FILTER (NOT isfinite(value)) AS others
    FROM {build_unpivot_sql("valid")} GROUP BY ALL)
SELECT dataset, feature, coalesce(sum(nulls), 0)::BIGINT AS n_null, coalesce(sum(others), 0)::BIGINT AS n_not_finite,
       sum(nulls + others) / sum(n) AS missing_share,
       count(*) FILTER (nulls + others > 0) AS engines_affected, count(*) FILTER (nulls + others = n) AS engines_dead
FROM (SELECT unnest(['train', 'test']) AS dataset, feature FROM {FEATURE_NAMES})
LEFT JOIN engines USING (dataset, feature) GROUP BY ALL
"""

DESCRIBE_FEATURES = f"""
SELECT feature, count(value) AS n_values, avg(value) AS mean, {spread("stddev_samp")} AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM {FEATURE_NAMES} LEFT JOIN {_TRAIN_VALUES} USING (feature) GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
WITH present AS (FROM {_TRAIN_VALUES} WHERE value IS NOT NULL),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n, {build_correlation_sql("a.value", "b.value")} AS r
    FROM present a JOIN present b USING (engine_id, cycle_no) GROUP BY ALL)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_pairs, r
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM {FEATURE_NAMES} a, {FEATURE_NAMES} b)
LEFT JOIN pairs USING (feature_a, feature_b)
"""

REDUNDANT_FEATURE_PAIRS = f"""
SELECT matrix.* FROM ({CORRELATION_MATRIX}) matrix
JOIN {FEATURE_NAMES} a ON a.feature = feature_a JOIN {FEATURE_NAMES} b ON b.feature = feature_b
WHERE a.feature_no < b.feature_no AND abs(r) > 0.95
"""

FLEET_WEAR_SENSORS = f"""
SELECT *, row_number() OVER (PARTITION BY fleet_id ORDER BY round(abs(rul_corr), 9) DESC, feature)::INT AS corr_rank
FROM (SELECT fleet_id, feature, count(*) AS n_values, {build_correlation_sql("value", "rul")} AS rul_corr
      FROM {_LABELLED_VALUES} GROUP BY ALL HAVING stddev_samp(value) > 0.01)
WHERE rul_corr IS NOT NULL QUALIFY corr_rank <= 4
"""

RUL_DISTRIBUTION = f"""
SELECT bin_no, bin_low, bin_high, n AS n_labels, lo AS min_rul, mean AS mean_rul, hi AS max_rul
FROM {build_histogram_sql(f"(SELECT 0 AS grp, rul AS x FROM {LABELLED_READINGS})", 30)}
"""

SENSOR_EXPLORATION_STUDY = f"""
WITH statistics AS (
    SELECT feature, {spread("stddev_samp")} AS std, coalesce(stddev_samp(value) > 0.01, false) AS kept,
           CASE WHEN stddev_samp(value) > 0.01 THEN {build_correlation_sql("value", "rul")} END AS rul_corr
    FROM {FEATURE_NAMES} LEFT JOIN {_LABELLED_VALUES} USING (feature) GROUP BY ALL)
SELECT *,
       rul_corr IS NOT NULL AND row_number() OVER (ORDER BY rul_corr DESC NULLS LAST, feature) <= 5 AS top_positive,
       rul_corr IS NOT NULL AND row_number() OVER (ORDER BY rul_corr NULLS LAST, feature) <= 5 AS top_negative,
       rul_corr IS NOT NULL AND row_number() OVER (ORDER BY abs(rul_corr) DESC NULLS LAST, feature) <= 4 AS top_absolute
FROM statistics
"""

DEGRADATION_TRAJECTORIES = f"""
SELECT engine_id, cycle_no, feature, value AS reading_value, lifetime, abs(rul_corr) AS abs_corr
FROM {_TRAIN_VALUES}
JOIN (FROM {LIFETIMES} ORDER BY lifetime DESC, engine_id LIMIT 5) USING (engine_id)
JOIN (FROM ({SENSOR_EXPLORATION_STUDY}) WHERE top_absolute) USING (feature)
"""
