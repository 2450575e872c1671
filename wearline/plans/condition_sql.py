"""DuckDB reference queries for :mod:`wearline.plans.condition`."""

from wearline.plans.shared_sql import FEATURE_LIST, build_unpivot_sql, readings
from wearline.sources.schemas import FEATURES

REPAIR_TELEMETRY = f"""
    WITH recorded AS (
        SELECT 'train' AS dataset, engine_id, cycle_no, {FEATURE_LIST} FROM {readings("train_cycles")}
        UNION ALL SELECT 'test', engine_id, cycle_no, {FEATURE_LIST} FROM {readings("test_cycles")}),
    gaps AS (
        SELECT *, lead(cycle_no) OVER (PARTITION BY dataset, engine_id ORDER BY cycle_no) AS next
        FROM recorded),
    cycles AS (
        SELECT *, false AS is_added FROM recorded
        UNION ALL BY NAME
        SELECT dataset, engine_id, unnest(range(cycle_no + 1, next))::INT AS cycle_no, true AS is_added
        FROM gaps WHERE next - cycle_no <= 6),
    measured AS (
        SELECT *, abs(value - median(value) OVER near) AS deviation FROM {build_unpivot_sql("cycles")}
        WINDOW near AS (
            PARTITION BY dataset, engine_id, feature ORDER BY cycle_no RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)),
    judged AS (
        SELECT *, round(deviation - 7 * avg(deviation) OVER (PARTITION BY dataset, engine_id, feature), 9) > 0.01
            AS is_spike
        FROM measured),
    flanked AS (
        SELECT *,
            max(cycle_no) FILTER (NOT is_spike) OVER back AS c0,
            arg_max(value, cycle_no) FILTER (NOT is_spike) OVER back AS v0,
            min(cycle_no) FILTER (NOT is_spike) OVER ahead AS c1,
            arg_min(value, cycle_no) FILTER (NOT is_spike) OVER ahead AS v1
        FROM judged
        WINDOW series AS (PARTITION BY dataset, engine_id, feature ORDER BY cycle_no),
            back AS (series RANGE 5 PRECEDING), ahead AS (series RANGE BETWEEN CURRENT ROW AND 5 FOLLOWING)),
    repaired AS (
        SELECT *, coalesce(v0 + (v1 - v0) * (cycle_no - c0) / nullif(c1 - c0, 0), v0, v1) AS kept FROM flanked)
    SELECT dataset, engine_id, cycle_no, is_added, (count(*) FILTER (is_spike))::INT AS n_spikes,
        (count(kept) FILTER (is_spike IS NOT FALSE))::INT AS n_filled,
        {", ".join(f"any_value(kept) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
    FROM repaired
    GROUP BY ALL
"""

IN_SERVICE_DRIFT = f"""
    WITH placed AS (
        SELECT own.fleet_id, own.feature, own.value, count(peer.value) AS n_peers,
            avg((peer.value < own.value)::INT + (peer.value = own.value)::INT / 2) AS place
        FROM {build_unpivot_sql(readings("test_cycles"))} AS own
        LEFT JOIN {build_unpivot_sql(readings("train_cycles"))} AS peer USING (feature, cycle_no)
        GROUP BY own.fleet_id, own.engine_id, own.cycle_no, own.feature, own.value)
    SELECT fleet_id, feature, count(place) AS n_compared, count(value) FILTER (n_peers = 0) AS n_unmatched,
        count(*) FILTER (place IN (0, 1)) AS n_outside, avg(place) - 0.5 AS shift,
        (row_number() OVER (PARTITION BY fleet_id ORDER BY round(abs(shift), 9) DESC NULLS LAST, feature))::INT
            AS shift_rank
    FROM placed
    GROUP BY fleet_id, feature
"""
