"""Test exploration and quality reports on synthetic data against NumPy or hand-computed values."""

import math
from itertools import product

import numpy as np
import pytest
from pytest import approx

from tests import made_up
from tests.comparing import collect_rows_by_key
from tests.made_up import readings
from wearline.plans import (
    exploration,
    logged_draws,
    model_quality,
    preparation,
    reliability,
)


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path, rows_by_table, parts=2
    )


def test_correlations_match_numpy_with_missing_values_outliers_and_constant_feature(
    spark, tables
):
    rng = np.random.default_rng(0)
    wear = rng.normal(size=300)
    series = {
        "t24": 600 + wear,
        "t30": rng.normal(-2 * wear),
        "t50": rng.normal(1e6, 1, 300),
        "p2": np.full(300, 14.6),
    }
    series["t24"][::7], series["t30"][::11], series["t30"][5], series["t50"][100:] = (
        np.nan,
        np.inf,
        40,
        np.nan,
    )
    rows = readings(
        1,
        first_reading=500,
        **{name: dict(enumerate(values, 1)) for name, values in series.items()},
    )
    superseded_rows = readings(1, t24={2: -1e9}, t30={2: 1e9})
    matrix_df = exploration.correlation_matrix(
        spark, tables(train_cycles=rows + rows[:40] + superseded_rows)
    )

    actual = collect_rows_by_key(matrix_df, "feature_a", "feature_b")
    for pair in product(series, repeat=2):
        pair_values = np.array([series[name] for name in pair])
        pair_values = pair_values[:, np.isfinite(pair_values).all(axis=0)]
        assert actual.pop(pair)[2:] == (
            pair_values.shape[1],
            None if "p2" in pair else approx(np.corrcoef(pair_values)[0, 1]),
        )
    assert len(actual) == 24 * 24 - 16 and {row[2:] for row in actual.values()} == {
        (0, None)
    }


def test_redundant_pairs_exceed_absolute_correlation_threshold(spark, tables):
    # a, b, c, a * b and a * c are orthogonal with equal norms, so r * a + sqrt(1 - r^2) * other has correlation r with a.
    a, b, c = np.array(list(product((1, -1), repeat=3))).T
    correlation_specs = {
        "t30": (0.951, b),
        "t50": (0.949, c),
        "p2": (-0.951, a * b),
        "p15": (-0.949, a * c),
    }
    series = {"t24": a} | {
        name: r * a + math.sqrt(1 - r * r) * other
        for name, (r, other) in correlation_specs.items()
    }
    rows = readings(
        1,
        **{
            name: dict(enumerate(values.tolist(), 1)) for name, values in series.items()
        },
    )
    assert sorted(
        exploration.redundant_feature_pairs(spark, tables(train_cycles=rows)).collect()
    ) == [
        ("t24", "p2", 8, approx(-0.951)),
        ("t24", "t30", 8, approx(0.951)),
    ]


def test_missing_values_report_ignores_superseded_readings(spark, tables):
    working_sensor_rows = readings(
        1, t24={1: 1, 2: None}, t30={1: 1, 2: None}
    ) + readings(1, 10, t24={2: 1}, t30={2: math.inf})
    dead_sensor_rows = readings(2, t24={1: 5}) + readings(
        2, 10, t24={1: None, 2: math.nan}, t30={1: 1, 2: 1}
    )
    report_df = exploration.missing_values(
        spark,
        tables(
            train_cycles=working_sensor_rows + dead_sensor_rows + dead_sensor_rows,
            test_cycles=[],
        ),
    )
    actual = collect_rows_by_key(report_df, "dataset", "feature")
    assert actual["train", "t24"][2:] == (1, 1, 0.5, 1, 1)
    assert actual["train", "t30"][2:] == (0, 1, 0.25, 1, 0)
    assert (actual["train", "t50"][2:], actual["test", "t24"][2:]) == (
        (4, 0, 1, 2, 2),
        (0, 0, None, 0, 0),
    )


def test_trajectory_interval_sums_noise_and_draw_variance(spark, tables):
    # Engine 1 has a true RUL of 10 and a mean prediction of 14, so the noise variance is 16. Engine 2's draws have variance 9.
    train_draws = [
        (1, 90, "ensemble", "train", 1, 13.0),
        (1, 90, "ensemble", "train", 2, 15.0),
    ]
    val_draws = [
        (2, 50, "ensemble", "val", draw_no, rul)
        for draw_no, rul in enumerate([127.0, 133.0, math.nan], 1)
    ]
    draws = [
        *train_draws,
        *val_draws,
        val_draws[0],
        (2, 201, "ensemble", "val", 1, 0.0),
    ]
    data_dir = tables(
        train_cycles=made_up.make_failure_rows([100, 200]), prediction_draws=draws
    )
    assert logged_draws.uncertainty_trajectories(spark, data_dir).collect() == [
        ("ensemble", 2, 50, 125, 130, 5, approx(120.2), approx(139.8))
    ]


def test_latest_observation_uses_resent_reading_and_ignores_late_arrivals(
    spark, tables
):
    original_rows = readings(1, t24={8: 1, 9: 2}, t30={9: 2})
    resent_rows = readings(1, 10, t24={9: 3}, t50={9: math.nan})
    data_dir = tables(
        test_cycles=original_rows
        + resent_rows
        + resent_rows
        + readings(1, 20, t24={7: 4}, t30={7: 4})
    )
    (row,) = preparation.latest_observation(spark, data_dir).collect()
    assert (row.cycle_no, row.reading_id, row.t24, row.t30, row.t50) == (
        9,
        100_019,
        3,
        None,
        None,
    )


def test_top_five_lifetimes_break_ties_by_lowest_engine_id(spark, tables):
    data_dir = tables(
        train_cycles=made_up.make_failure_rows([100, 200, 300, 200, 250, 400, 200, 350])
    )
    engines = reliability.engine_lifetimes(spark, data_dir).collect()
    assert len(engines) == 8 and {
        row.engine_id for row in engines if row.longest_five
    } == {6, 8, 3, 5, 2}


def test_audit_counts_missing_duplicate_superseded_and_late_readings(spark, tables):
    # Cycles 1 and 4 are missing, 3 arrives after 5, 6 is resent, and the first row is duplicated.
    rows = [
        (reading_id, 1, 7, cycle)
        for reading_id, cycle in [(1, 2), (1, 2), (2, 5), (3, 3), (4, 6), (5, 6)]
    ]
    audit_df = exploration.cycle_integrity_audit(
        spark, tables(train_cycles=rows, test_cycles=[(9, 1, 7, 1)])
    )
    assert sorted(audit_df.collect()) == [
        ("test", 7, 1, 1, 1, 1, 0, 0, 0, 0, True),
        ("train", 7, 6, 4, 2, 6, 2, 1, 1, 1, False),
    ]


def test_errors_are_bucketed_by_true_rul(spark, tables):
    # The true RUL values are 0, 24, 25 and 125 (capped).
    predictions = [(200, 7.0), (176, 23.0), (175, 21.0), (1, 125.0)]
    scores = [
        (score_id, 5, 1, cycle, rul)
        for score_id, (cycle, rul) in enumerate(predictions)
    ]
    data_dir = tables(
        train_cycles=made_up.make_failure_rows([200]), model_scores=scores
    )
    assert sorted(model_quality.error_by_remaining_life(spark, data_dir).collect()) == [
        (5, 0, 24, 2, 5, -3, 0.5),
        (5, 25, 49, 1, 4, 4, 0),
        (5, 125, 125, 1, 0, 0, 0),
    ]
