"""DuckDB reference queries for the reliability jobs that do not require iterative fitting."""

from wearline.plans.shared_sql import LIFETIMES, build_histogram_sql

ENGINE_LIFETIMES = """
SELECT engine_id, fleet_id, cycle_no AS lifetime,
       row_number() OVER (ORDER BY cycle_no DESC, engine_id) <= 5 AS longest_five
FROM (FROM train_cycles QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY cycle_no DESC, reading_id DESC) = 1)
"""


def _build_midpoint_quantile_sql(q: float) -> str:
    return f"(sorted[floor({q} * (n_engines - 1))::INT + 1] + sorted[ceil({q} * (n_engines - 1))::INT + 1]) / 2"


LIFETIME_SUMMARY = f"""
SELECT n_engines, sorted[1] AS min_life, {_build_midpoint_quantile_sql(0.25)} AS q25, {_build_midpoint_quantile_sql(0.5)} AS q50,
       {_build_midpoint_quantile_sql(0.75)} AS q75, sorted[-1] AS max_life, mean_life, std_life
FROM (SELECT count(*) AS n_engines, list(lifetime ORDER BY lifetime) AS sorted, avg(lifetime) AS mean_life,
             stddev_pop(lifetime) AS std_life
      FROM {LIFETIMES})
"""

LIFETIME_HISTOGRAM = f"""
SELECT bin_no, bin_low, bin_high, n AS n_engines, 20 * n / nullif(total * (hi - lo), 0) AS density
FROM {build_histogram_sql(f"(SELECT 0 AS grp, lifetime AS x FROM {LIFETIMES})", 20)}
"""

LIFETIME_ECDF = f"""
SELECT DISTINCT lifetime, count(*) OVER (PARTITION BY lifetime) AS n_engines,
       count(*) OVER (ORDER BY lifetime) AS n_failed, cume_dist() OVER (ORDER BY lifetime) AS ecdf
FROM {LIFETIMES}
"""

FIT_CLOSED_FORM_LIFETIMES = f"""
WITH lives AS (SELECT lifetime::DOUBLE AS t FROM {LIFETIMES}),
fits AS (
    SELECT 'Exponential_1P' AS family, 1 / avg(t) AS rate FROM lives
    UNION ALL BY NAME
    SELECT 'Exponential_2P' AS family, 1 / (avg(t) - min(t) + 1e-4) AS rate, min(t) - 1e-4 AS gamma FROM lives
    UNION ALL BY NAME
    SELECT 'Normal_2P' AS family, avg(t) AS mu, stddev_pop(t) AS sigma FROM lives
    UNION ALL BY NAME
    SELECT 'Lognormal_2P' AS family, avg(ln(t)) AS mu, stddev_pop(ln(t)) AS sigma FROM lives)
SELECT family, count(*) AS n_engines, rate, gamma, mu, sigma,
       sum(CASE family
           WHEN 'Normal_2P' THEN -ln(nullif(sigma, 0) * sqrt(2 * pi())) - ((t - mu) / sigma) ^ 2 / 2
           WHEN 'Lognormal_2P' THEN -ln(t * nullif(sigma, 0) * sqrt(2 * pi())) - ((ln(t) - mu) / sigma) ^ 2 / 2
           ELSE ln(rate) - rate * (t - coalesce(gamma, 0)) END) AS loglik
FROM fits, lives GROUP BY ALL HAVING min(t) < max(t)
"""


def _build_interpolated_cdf_sql(n_points: int) -> str:
    return f"""(
        WITH knots AS (
            SELECT curve_id, age_cycles AS x, max(failed_share) AS y FROM cdf_knots
            WHERE isfinite(age_cycles) AND age_cycles >= 0 AND failed_share BETWEEN 0 AND 1 GROUP BY ALL),
        stretches AS (
            SELECT *, lead(x) OVER along AS next_x, lead(y) OVER along AS next_y FROM knots
            WINDOW along AS (PARTITION BY curve_id ORDER BY x)),
        grid AS (
            SELECT curve_id, n_knots, i::INT AS point_no, i * horizon / {n_points - 1} AS age
            FROM (SELECT curve_id, count(*) AS n_knots, max(x) + 50 AS horizon FROM knots GROUP BY ALL),
                 range({n_points}) AS points(i))
        SELECT grid.*, CASE WHEN x IS NULL THEN 0 WHEN age = x THEN y WHEN next_x IS NULL THEN 1
                            ELSE y + (next_y - y) / (next_x - x) * (age - x) END AS cdf
        FROM grid ASOF LEFT JOIN stretches ON grid.curve_id = stretches.curve_id AND age >= x)"""


TABULATED_LIFE_CURVES = f"""
SELECT *, CASE WHEN sf > 0 THEN pdf / sf ELSE 0 END AS hazard
FROM (SELECT curve_id, point_no, age, cdf, 1 - cdf AS sf,
             (last(cdf) OVER near - first(cdf) OVER near) / (last(age) OVER near - first(age) OVER near) AS pdf
      FROM {_build_interpolated_cdf_sql(1000)}
      WINDOW near AS (PARTITION BY curve_id ORDER BY point_no ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))
"""

TABULATED_REPLACEMENT_POLICY = f"""
WITH strips AS (
    SELECT *, (2 - cdf - lag(cdf) OVER along) / 2 * (age - lag(age) OVER along) AS strip
    FROM {_build_interpolated_cdf_sql(4000)} WINDOW along AS (PARTITION BY curve_id ORDER BY point_no)),
costs AS (
    SELECT *, (10000 * (1 - cdf) + 100000 * cdf)
              / nullif(sum(strip) OVER (PARTITION BY curve_id ORDER BY point_no), 0) AS rate
    FROM strips)
SELECT curve_id, n_knots, round(age, 2) AS optimal_age, round(rate, 2) AS cost_rate
FROM costs WHERE rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY curve_id ORDER BY round(ln(rate), 12), point_no) = 1
"""

_LATEST_READING_FILTER = "QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY cycle_no DESC, reading_id DESC) = 1"
_OBSERVED_ENGINES = f"""
SELECT fleet_id, cycle_no AS age, true AS failed FROM (FROM train_cycles {_LATEST_READING_FILTER})
UNION ALL SELECT fleet_id, cycle_no, false FROM (FROM test_cycles {_LATEST_READING_FILTER})
"""

KAPLAN_MEIER_SURVIVAL = f"""
WITH engines AS ({_OBSERVED_ENGINES}),
risks AS (
    SELECT t, count(*) AS n, count(*) FILTER (age = t AND failed) AS d, count(*) FILTER (age = t AND NOT failed) AS c
    FROM (SELECT DISTINCT age AS t FROM engines) JOIN engines ON age >= t GROUP BY t),
curve AS (
    SELECT *, product(1 - d / n) OVER (ORDER BY t) AS s, sqrt(sum(d / n / nullif(n - d, 0)) OVER (ORDER BY t)) AS error
    FROM risks),
bands AS (SELECT *, CASE WHEN s > 0 AND s < 1 THEN 1.959963984540054 * error / ln(s) END AS shift FROM curve)
SELECT t AS age_cycles, n AS n_at_risk, d AS n_failed, c AS n_censored, s AS survival,
       nullif(s, 0) * error AS std_error, pow(s, exp(-shift)) AS survival_low, pow(s, exp(shift)) AS survival_high
FROM bands
"""

FLEET_SURVIVAL_COMPARISON = f"""
WITH engines AS ({_OBSERVED_ENGINES}),
risks AS (
    SELECT fleet_id, d, sum(count(*)) OVER (PARTITION BY t) AS n, count(*) / n AS part
    FROM (SELECT age AS t, count(*) AS d FROM engines WHERE failed GROUP BY t) JOIN engines ON age >= t
    GROUP BY fleet_id, t, d),
moments AS (
    SELECT fleet_id, sum(d * part) AS expected, sum(d * part * (1 - part) * (n - d) / greatest(n - 1, 1)) AS variance
    FROM risks GROUP BY fleet_id)
SELECT fleet_id, n_engines, n_failed, coalesce(expected, 0) AS expected_failures, n_failed / expected AS failure_ratio,
       (n_failed - expected) / sqrt(nullif(variance, 0)) AS z_score
FROM (SELECT fleet_id, count(*) AS n_engines, count(*) FILTER (failed) AS n_failed FROM engines GROUP BY fleet_id)
LEFT JOIN moments USING (fleet_id)
"""
