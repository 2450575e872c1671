"""DuckDB reference queries for the model quality jobs."""

from wearline.plans.shared_sql import LIFETIMES, VALID_SCORES, build_histogram_sql

_CLIPPED_PREDICTION = "CASE WHEN predicted_rul < 0 THEN 0 WHEN predicted_rul > 125 THEN 125 ELSE predicted_rul END"

_ENGINES_WITH_TRUTH = """(
    SELECT engine_id, max(cycle_no) AS cycle_no, true_rul, least(true_rul, 125) AS capped_rul
    FROM test_cycles JOIN engine_truth USING (engine_id) WHERE true_rul IS NOT NULL GROUP BY ALL)"""

_LAST_CYCLE_PAIRS = (
    f"(FROM {VALID_SCORES} JOIN {_ENGINES_WITH_TRUTH} USING (engine_id, cycle_no))"
)

PREDICTION_RESIDUALS = f"""
SELECT model_id, engine_id, cycle_no, least(lifetime - cycle_no, 125) AS actual_rul, predicted_rul,
       actual_rul - predicted_rul AS residual
FROM {VALID_SCORES} JOIN {LIFETIMES} USING (engine_id) WHERE cycle_no <= lifetime
"""

REGRESSION_METRICS = f"""
SELECT model_id, count(*) AS n_scores, sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae,
       1 - avg(residual ^ 2) / nullif(var_pop(actual_rul), 0) AS r2,
       min(least(actual_rul, predicted_rul)) AS range_low, max(greatest(actual_rul, predicted_rul)) AS range_high
FROM ({PREDICTION_RESIDUALS}) GROUP BY ALL
"""

ERROR_BY_REMAINING_LIFE = f"""
SELECT model_id, actual_rul // 25 * 25 AS rul_from, least(actual_rul // 25 * 25 + 24, 125) AS rul_to,
       count(*) AS n_scores, sqrt(avg(residual ^ 2)) AS rmse, avg(residual) AS bias,
       avg((predicted_rul > actual_rul)::INT) AS late_share
FROM ({PREDICTION_RESIDUALS}) GROUP BY ALL
"""

_RESIDUALS_WITH_LIFETIME = (
    f"(FROM ({PREDICTION_RESIDUALS}) JOIN {LIFETIMES} USING (engine_id))"
)

PROGNOSTIC_HORIZON = f"""
SELECT model_id, engine_id, lifetime, count(*) AS n_scores, min(cycle_no) FILTER (stays) AS settled_cycle,
       lifetime - settled_cycle AS horizon
FROM (SELECT *, bool_and(abs(residual) <= 20) OVER (PARTITION BY model_id, engine_id ORDER BY cycle_no DESC) AS stays
      FROM {_RESIDUALS_WITH_LIFETIME})
GROUP BY model_id, engine_id, lifetime
"""

CONDITION_BASED_REPLACEMENT = f"""
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY cost_rate, threshold) = 1 AS is_best
FROM (SELECT model_id, threshold::INT AS threshold, count(*) AS n_engines, count(*) FILTER (age = lifetime) AS n_failed,
             sum(age)::BIGINT AS cycles_flown, sum(lifetime - age)::BIGINT AS cycles_unused,
             (1e4 * (n_engines - n_failed) + 1e5 * n_failed) / cycles_flown AS cost_rate
      FROM (SELECT model_id, threshold, lifetime,
                   coalesce(min(cycle_no) FILTER (predicted_rul <= threshold), lifetime) AS age
            FROM {_RESIDUALS_WITH_LIFETIME}, range(126) AS thresholds(threshold)
            GROUP BY model_id, engine_id, threshold, lifetime)
      GROUP BY model_id, threshold)
"""

ACCEPTANCE_GATE = f"""
SELECT *, CASE WHEN rmse <= 20 THEN 'PASSED' ELSE 'NEEDS IMPROVEMENT' END AS status
FROM (SELECT model_id, count(true_rul) AS n_engines, sqrt(avg((true_rul - predicted_rul) ^ 2)) AS rmse,
             avg(abs(true_rul - predicted_rul)) AS mae
      FROM (SELECT DISTINCT model_id FROM model_scores) LEFT JOIN {_LAST_CYCLE_PAIRS} USING (model_id) GROUP BY ALL)
"""

ERROR_HISTOGRAM = f"""
SELECT grp AS model_id, bin_no, bin_low, bin_high, n AS n_engines
FROM {build_histogram_sql(f"(SELECT model_id AS grp, true_rul - {_CLIPPED_PREDICTION} AS x FROM {_LAST_CYCLE_PAIRS})", 20)}
"""

PREDICTIONS_BY_TRUTH = f"""
SELECT engine_id, model_id, dense_rank() OVER (ORDER BY capped_rul, engine_id) AS truth_rank, capped_rul,
       {_CLIPPED_PREDICTION} AS predicted_rul
FROM (FROM {_ENGINES_WITH_TRUTH}, scoring_models) LEFT JOIN {VALID_SCORES} USING (model_id, engine_id, cycle_no)
"""

MODEL_COMPARISON = f"""
SELECT scoring_models.*, count(error) AS n_engines, sqrt(avg(error ^ 2)) AS test_rmse, avg(abs(error)) AS test_mae
FROM scoring_models LEFT JOIN (SELECT model_id, capped_rul - {_CLIPPED_PREDICTION} AS error FROM {_LAST_CYCLE_PAIRS}) USING (model_id)
GROUP BY ALL
"""

_RUN_KEY = "search_id, seq_len, hidden_size, num_layers, dropout"

_EPOCH_METRICS = f"""(
    SELECT {_RUN_KEY}, epoch_no, max(rmse) FILTER (phase = 'train') AS train_rmse,
           max(rmse) FILTER (phase = 'val') AS val_rmse
    FROM (SELECT {_RUN_KEY}, epoch_no, phase,
                 CASE WHEN bool_and(coalesce(isfinite(mse), false))
                      THEN sqrt(sum(mse::DOUBLE * batch_rows) / sum(batch_rows)) END AS rmse
          FROM (SELECT DISTINCT * FROM batch_losses) GROUP BY ALL)
    GROUP BY ALL)"""

TRAINING_HISTORY = f"""
SELECT *, min(val_rmse) OVER (PARTITION BY {_RUN_KEY} ORDER BY epoch_no) AS best_val_rmse,
       val_rmse IS NOT NULL
       AND row_number() OVER (PARTITION BY {_RUN_KEY} ORDER BY val_rmse NULLS LAST, epoch_no) = 1 AS is_best
FROM {_EPOCH_METRICS}
"""

SEARCH_LEADERBOARD = f"""
SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY val_rmse NULLS LAST, {_RUN_KEY})::INT AS search_rank
FROM (SELECT {_RUN_KEY}, round_even(train, 3) AS train_rmse, round_even(val, 3) AS val_rmse,
             round_even(val - train, 3) AS gap
      FROM (SELECT {_RUN_KEY}, last(train_rmse ORDER BY epoch_no) AS train, min(val_rmse) AS val
            FROM {_EPOCH_METRICS} GROUP BY ALL))
"""
