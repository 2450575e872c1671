"""DuckDB reference queries for the uncertainty jobs that read logged prediction draws."""

from statistics import NormalDist

from wearline.plans.shared_sql import LIFETIMES

_DRAWS = f"""(
    SELECT DISTINCT uq_method, split_name, engine_id, cycle_no, draw_no, predicted_rul::DOUBLE AS value,
           CASE WHEN cycle_no <= lifetime THEN least(lifetime - cycle_no, 125) END AS actual_rul
    FROM prediction_draws LEFT JOIN {LIFETIMES} USING (engine_id) WHERE isfinite(predicted_rul))"""

_POINT_MOMENTS = f"""(
    SELECT *, sqrt(epistemic_var + aleatoric_var) AS total_std
    FROM (SELECT *, avg((actual_rul - mean_rul) ^ 2) FILTER (split_name = 'train')
                    OVER (PARTITION BY uq_method) AS aleatoric_var
          FROM (SELECT uq_method, split_name, engine_id, cycle_no, actual_rul, count(*) AS n_draws,
                       avg(value) AS mean_rul, var_pop(value) AS epistemic_var
                FROM {_DRAWS} GROUP BY ALL)))"""

_TEST_ERRORS = f"""(
    SELECT *, least(true_rul, 125) - mean_rul AS error, greatest(epistemic_var + aleatoric_var, 1e-6) AS w
    FROM {_POINT_MOMENTS} JOIN engine_truth USING (engine_id)
    WHERE split_name = 'test' AND true_rul IS NOT NULL AND total_std IS NOT NULL)"""

_CONFIDENCE_LEVELS = ", ".join(
    f"({level}, {NormalDist().inv_cdf(0.5 + level / 200):.17e})"
    for level in range(5, 100, 5)
)

PREDICTIVE_MOMENTS = f"""
SELECT uq_method, split_name, engine_id, cycle_no, n_draws, mean_rul, epistemic_var FROM {_POINT_MOMENTS}
"""

PREDICTION_INTERVALS = f"""
SELECT uq_method, engine_id, cycle_no, mean_rul, epistemic_var, aleatoric_var, total_std,
       mean_rul - total_std AS lower_rul, mean_rul + total_std AS upper_rul
FROM {_POINT_MOMENTS} WHERE split_name = 'test'
"""

UNCERTAINTY_TRAJECTORIES = f"""
SELECT uq_method, engine_id, cycle_no, actual_rul, mean_rul, total_std,
       mean_rul - 1.96 * total_std AS lower_rul, mean_rul + 1.96 * total_std AS upper_rul
FROM {_POINT_MOMENTS} WHERE split_name = 'val' AND actual_rul IS NOT NULL
"""

UNCERTAINTY_SUMMARY = f"""
SELECT uq_method, count(*) AS n_points, sqrt(avg(error ^ 2)) AS rmse,
       avg(0.5 * ln(2 * pi() * w) + error ^ 2 / (2 * w)) AS nll, avg(total_std) AS mean_std
FROM {_TEST_ERRORS} GROUP BY ALL
"""

CALIBRATION_CURVE = f"""
SELECT *, n_inside / n_points AS observed_share
FROM (SELECT uq_method, level_pct, z, count(*) AS n_points, count(*) FILTER (abs(error) <= z * total_std) AS n_inside
      FROM {_TEST_ERRORS}, (VALUES {_CONFIDENCE_LEVELS}) AS levels(level_pct, z) GROUP BY ALL)
"""


def _build_convergence_sql(uq_method: str, sizes_sql: str, size_col: str) -> str:
    return f"""
        WITH estimates AS (
            SELECT size, engine_id, cycle_no, actual_rul - avg(value) AS error
            FROM {_DRAWS}, {sizes_sql} AS sizes(size)
            WHERE uq_method = '{uq_method}' AND split_name = 'val' AND draw_no <= size
            GROUP BY size, engine_id, cycle_no, actual_rul)
        SELECT size::INT AS {size_col}, count(error) AS n_points, sqrt(avg(error ^ 2)) AS val_rmse
        FROM {sizes_sql} AS sizes(size) LEFT JOIN estimates USING (size) GROUP BY size"""


MC_PASS_CONVERGENCE = _build_convergence_sql(
    "mc_dropout", "range(2, 100, 5)", "n_passes"
)

ENSEMBLE_SIZE_CONVERGENCE = _build_convergence_sql(
    "ensemble", "range(2, 13)", "n_members"
)
