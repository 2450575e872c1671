"""Test prediction-based maintenance decisions against hand-computed values and a pure-Python reference."""

import math
from itertools import accumulate, pairwise

import pytest
from pytest import approx

from tests import brute_force, made_up
from tests.comparing import collect_rows_by_key
from wearline.operators.prognostics import with_replacement_times
from wearline.plans import logged_draws, model_quality
from wearline.storage import create_local_dataframe


def find_optimal_replacement_time(age, mean, std, preventive_cost, failure_cost):
    survival = [
        math.erfc((k - mean) / std / math.sqrt(2))
        / math.erfc(-mean / std / math.sqrt(2))
        for k in range(126)
    ]
    expected_cycles = accumulate(
        ((a + b) / 2 for a, b in pairwise(survival)), initial=0
    )
    cost_rates = [
        (preventive_cost * sf + failure_cost * (1 - sf)) / (age + extra_cycles)
        for sf, extra_cycles in zip(survival, expected_cycles)
    ]
    optimal_delay = next(
        k
        for k, cost_rate in enumerate(cost_rates)
        if cost_rate <= min(cost_rates) * (1 + 1e-9)
    )
    return optimal_delay, cost_rates[optimal_delay], 1 - survival[optimal_delay]


@pytest.fixture
def scored_dir(tmp_path):
    """Write scores that are accurate from cycle 70 for engine 1 (lifetime 100) and always too high for engine 2 (lifetime 50)."""
    predictions = [
        (1, 10, 90.0),
        (1, 40, 20.5),
        (1, 70, 50.0),
        (1, 95, -3.0),
        (2, 49, 200.0),
        (2, 50, 21.0),
    ]
    scores = [
        (score_id, 7, *prediction) for score_id, prediction in enumerate(predictions)
    ]
    return made_up.write_tables(
        tmp_path,
        {"train_cycles": made_up.make_failure_rows([100, 50]), "model_scores": scores},
    )


def test_horizon_starts_after_last_out_of_tolerance_prediction(spark, scored_dir):
    horizons = model_quality.prognostic_horizon(spark, scored_dir).collect()
    assert sorted(horizons) == [(7, 1, 100, 4, 70, 30), (7, 2, 50, 2, None, None)]


def test_higher_thresholds_trigger_earlier_replacement(spark, scored_dir):
    rows = collect_rows_by_key(
        model_quality.condition_based_replacement(spark, scored_dir), "threshold"
    )
    assert rows[0][2:] == (2, 1, 145, 5, approx(110_000 / 145), True)
    assert rows[20][2:] == (2, 1, 145, 5, approx(110_000 / 145), False)
    assert rows[21][2:] == rows[89][2:] == (2, 1, 90, 60, approx(110_000 / 90), False)
    assert rows[90][2:] == rows[125][2:] == (2, 1, 60, 90, approx(110_000 / 60), False)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_engine_replacement_plan_uses_fleet_costs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows_by_key(
        logged_draws.engine_replacement_plan(spark, data_dir), "uq_method", "engine_id"
    )
    histories = brute_force.get_engine_histories(
        brute_force.table(data_dir, "test_cycles")
    )
    fleets = {row["fleet_id"]: row for row in brute_force.table(data_dir, "fleets")}
    for interval in logged_draws.prediction_intervals(spark, data_dir).collect():
        latest_reading = histories[interval.engine_id][-1]
        if interval.cycle_no == latest_reading["cycle_no"]:
            fleet = fleets.get(latest_reading["fleet_id"], {})
            prediction = (interval.cycle_no, interval.mean_rul, interval.total_std)
            costs = (
                fleet.get("preventive_cost") or 1e4,
                fleet.get("failure_cost") or 1e5,
            )
            expected_plan = (
                find_optimal_replacement_time(*prediction, *costs)
                if interval.total_std
                else (None,) * 3
            )
            assert rows.pop(interval[:2])[2:] == approx(
                (latest_reading["fleet_id"], *prediction, *expected_plan), abs=1e-9
            )
    assert not rows


def test_replacement_times_with_degenerate_variance_or_negative_rul(spark):
    schema = "cycle_no int, mean_rul double, total_std double, preventive_cost double, failure_cost double"
    engines_df = create_local_dataframe(
        spark, [(1, 9, 0, 1, 9), (2, -500, 1, 1, 9), (3, 7.5, 1e-6, 1, 9)], schema
    )
    plans = [row[5:] for row in sorted(with_replacement_times(engines_df).collect())]
    assert plans == [(None,) * 3, (0, 0.5, 0), (7, 0.1, 0)]
