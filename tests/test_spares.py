"""Check spare engine forecasts against a per-engine convolution and against the binomial distribution."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pytest import approx

from tests.brute_force import get_engine_histories, table
from tests.comparing import collect_rows_by_key, run_sql
from wearline.operators.spares import spares_needed
from wearline.plans import logged_draws, logged_draws_sql


def cover(pmf):
    """Return the fewest spares with a stockout probability of at most 5%, and that probability, from a failure PMF."""
    return next(
        (spares, tail_prob)
        for spares, tail_prob in enumerate(1 - np.cumsum(pmf))
        if tail_prob <= 0.05
    )


def compute_failure_probability(history, interval, days):
    dated_rows = [row for row in history if row["flown_at"]]
    timestamps = [row["flown_at"].timestamp() for row in dated_rows]
    if not (interval and interval["total_std"] and len(set(timestamps)) > 1):
        return None
    cycles = (
        days
        * 86_400
        * (dated_rows[-1]["cycle_no"] - dated_rows[0]["cycle_no"])
        / (max(timestamps) - min(timestamps))
    )
    horizon_tail, current_tail = (
        math.erfc((t - interval["mean_rul"]) / interval["total_std"] / math.sqrt(2))
        for t in (cycles, 0)
    )
    return 1 - horizon_tail / current_tail


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_forecast_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    probs_by_key = defaultdict(list)
    intervals = run_sql(logged_draws_sql.PREDICTION_INTERVALS, data_dir).to_pylist()
    intervals_by_key = {
        (row["uq_method"], row["engine_id"], row["cycle_no"]): row for row in intervals
    }
    methods = {row["uq_method"] for row in table(data_dir, "prediction_draws")}
    for method, history, days in product(
        methods,
        get_engine_histories(table(data_dir, "test_cycles")).values(),
        (7, 14, 21, 28),
    ):
        interval = intervals_by_key.get(
            (method, history[-1]["engine_id"], history[-1]["cycle_no"])
        )
        probs_by_key[method, history[-1]["fleet_id"], days].append(
            compute_failure_probability(history, interval, days)
        )

    actual = collect_rows_by_key(
        logged_draws.spare_engine_forecast(spark, data_dir),
        "uq_method",
        "fleet_id",
        "horizon_days",
    )
    assert actual.keys() == probs_by_key.keys()
    for key, probs in probs_by_key.items():
        valid_probs, pmf = [prob for prob in probs if prob is not None], [1.0]
        for prob in valid_probs:
            pmf = [
                p_k * (1 - prob) + p_k_minus_1 * prob
                for p_k, p_k_minus_1 in zip([*pmf, 0], [0, *pmf])
            ]
        assert actual[key][3:] == approx(
            (len(valid_probs), probs.count(None), sum(valid_probs), *cover(pmf)),
            abs=1e-9,
        )


def test_large_fleet_matches_binomial_distribution(spark):
    n = 60_000
    prob_expr = "element_at(array(0.3D, 1D, 0D), fleet_id) AS failure_prob"
    engines_df = spark.range(0, n + 1_000, 1, 7).selectExpr(
        f"int(if(id < {n}, 1, 2 + id % 2)) AS fleet_id", prob_expr
    )
    log_coeffs = (
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        for k in range(n + 1)
    )
    pmf = [
        math.exp(log_coeff + k * math.log(0.3) + (n - k) * math.log(0.7))
        for k, log_coeff in enumerate(log_coeffs)
    ]
    actual = sorted(spares_needed(engines_df, ["fleet_id"], risk=0.05).collect())
    assert actual == [
        approx((1, *cover(pmf)), abs=1e-9),
        approx((2, 500, 0)),
        approx((3, 0, 0)),
    ]
