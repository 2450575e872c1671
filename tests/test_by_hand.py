"""Small synthetic test cases with hand-computed expected values, independent of any reference implementation."""

import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests import made_up
from tests.comparing import read_report, collect_rows_by_key
from wearline.operators import cycles, life_models, replacement, sequences
from wearline.plans import (
    exploration,
    logged_draws,
    model_quality,
    preparation,
    reliability,
)
from wearline.sources.schemas import FEATURES
from wearline.sources.tables import load
from wearline.storage import create_local_dataframe


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: made_up.write_tables(
        tmp_path / "data", rows_by_table
    )


def make_engine_history(engine_id, **series):
    """Build an engine's readings starting at cycle 1. Unspecified features are null."""
    return [
        (
            1_000 * engine_id + cycle,
            1,
            engine_id,
            cycle,
            None,
            *map(dict(zip(series, values)).get, FEATURES),
        )
        for cycle, values in enumerate(zip(*series.values()), start=1)
    ]


def test_rul_labels_count_down_to_max_cycle(spark, tables):
    rows_with_gap = [
        row for row in make_engine_history(2, t24=[0] * 5) if row[3] not in (3, 4)
    ]
    data_dir = tables(train_cycles=make_engine_history(1, t24=[0] * 5) + rows_with_gap)
    assert [
        row.rul
        for row in sorted(preparation.label_rul(spark, data_dir, cap=3).collect())
    ][:5] == [3, 3, 2, 1, 0]
    assert [
        row[2:] for row in sorted(preparation.label_rul(spark, data_dir).collect())
    ][5:] == [(5, 4), (5, 3), (5, 0)]


def test_builds_sliding_windows_and_pads_short_histories(spark, tables):
    data_dir = tables(
        train_cycles=make_engine_history(1, t24=[10, 20, 30, 40])
        + make_engine_history(2, t24=[1, 2])
    )
    telemetry_df = load(spark, data_dir, "train_cycles")
    segments_df = sequences.split_into_segments(
        cycles.index_readings(telemetry_df), F.col("t24"), seq_len=3
    )
    windows = sequences.build_sliding_windows(segments_df, 3).collect()
    assert sorted(windows) == [(1, 3, 1, [10, 20, 30], 1), (1, 4, 2, [20, 30, 40], 0)]
    assert max(
        sequences.get_latest_windows(telemetry_df, F.col("t24"), seq_len=4).collect()
    ) == (2, 2, 2, [1, 1, 1, 2])


def test_feature_screening_scaling_and_quartiles(spark, tables, tmp_path):
    train_rows = make_engine_history(
        1, t24=[0, 0.05, 0.1, None], t30=[1, 3, None, None], t50=[1, 2, 4, 8]
    )
    data_dir = tables(
        train_cycles=train_rows, test_cycles=make_engine_history(2, t30=[1, 3, 5])
    )
    screening = collect_rows_by_key(
        exploration.feature_screens(spark, data_dir), "feature"
    )["t24"]
    assert (screening.std, screening.sample_var) == approx((0.05, 0.0025))
    assert screening.kept_by_std and not screening.kept_by_variance
    assert [
        row.t30
        for row in sorted(
            preparation.standardize_test_readings(spark, data_dir).collect()
        )
    ] == [-1, 1, 3]
    assert (
        collect_rows_by_key(exploration.describe_features(spark, data_dir), "feature")[
            "t50"
        ].q25
        == 1.75
    )

    rows = sorted(preparation.training_table(spark, data_dir, str(tmp_path)).collect())
    assert [(row.features[0], row.rul) for row in rows] == [
        (-1, 3),
        (1, 2),
        (0, 1),
        (0, 0),
    ]
    scaler = read_report(tmp_path, "scaler.csv").values.tolist()
    assert scaler == [[0, "t30", 2, 1], [1, "t50", 3.75, approx(math.sqrt(7.1875))]]


def test_split_sizes_round_down_for_seven_engines(spark, tables):
    summary = preparation.split_summary(
        spark, tables(train_cycles=made_up.make_failure_rows([9] * 7))
    ).collect()
    assert [row.n_engines for row in summary] == [4, 1, 2, 5, 2]


def test_lifetime_summary_histogram_and_ecdf(spark, tables):
    data_dir = tables(train_cycles=made_up.make_failure_rows([1, 2, 4, 7]))
    assert reliability.lifetime_summary(spark, data_dir).first() == approx(
        (4, 1, 1.5, 3, 5.5, 7, 3.5, math.sqrt(5.25))
    )
    bins = sorted(reliability.lifetime_histogram(spark, data_dir, bins=2).collect())
    assert bins == [(0, 1, 4, 2, approx(1 / 6)), (1, 4, 7, 2, approx(1 / 6))]
    assert [
        row.ecdf for row in sorted(reliability.lifetime_ecdf(spark, data_dir).collect())
    ] == [0.25, 0.5, 0.75, 1]


def test_information_criteria_and_closed_form_likelihoods(spark, tables):
    fit_df = create_local_dataframe(
        spark,
        [("Gamma_3P", 100, -515.9286940203543)],
        "family string, n_engines bigint, loglik double",
    )
    ranked_fit = life_models.rank_fits(fit_df).first()
    assert (ranked_fit.aicc, ranked_fit.bic) == approx(
        (1038.1073880407087, 1045.6728985986729), rel=1e-12
    )

    # 100 lifetimes with a mean of 206.31 and a minimum of 128.
    data_dir = tables(train_cycles=made_up.make_failure_rows([128, 217, *[207] * 98]))
    fits = collect_rows_by_key(
        reliability.fit_closed_form_lifetimes(spark, data_dir), "family"
    )
    assert fits["Exponential_1P"].loglik == approx(-632.937989, abs=1e-6)
    assert (fits["Exponential_2P"].gamma, fits["Exponential_2P"].loglik) == approx(
        (127.9999, -536.067659), abs=1e-6
    )


def test_cost_curve_and_optimal_replacement_age(spark):
    survival_df = create_local_dataframe(
        spark,
        [(0, 1, 2), (1, 0.9, 2), (2, 0.5, 2)],
        "point_no int, sf double, horizon double",
    )
    costs_df = replacement.cost_curves(
        replacement.with_costs(survival_df, 1, 10), [], points=3
    )
    assert [row[1:] for row in sorted(costs_df.collect())] == [
        approx((1, 0.95, 2)),
        approx((2, 1.65, 10 / 3)),
    ]
    assert replacement.find_optimal_replacement_ages(
        costs_df, [], points=3
    ).collect() == [(1, 2, False)]


def test_tabulated_curve_interpolates_linearly_between_knots(spark, tables):
    curve_df = reliability.tabulated_life_curves(
        spark, tables(cdf_knots=[(1, 1.0, 0.2), (1, 3.0, 0.6)]), points=54
    )
    by_age = {round(row.age, 9): row for row in curve_df.collect()}
    assert [by_age[age].cdf for age in (0, 2, 4)] == approx([0, 0.4, 1])
    assert (by_age[2].pdf, by_age[2].hazard, by_age[9].hazard) == approx(
        (0.2, 0.2 / 0.6, 0)
    )


def test_error_metrics_when_rul_is_overestimated_by_one(spark, tables):
    scores = [(cycle, 1, 1, cycle, 11.0 - cycle) for cycle in (7, 8, 9)] + [
        (20, 1, 2, 5, 150.0),
        (21, 2, 2, 5, 100.0),
    ]
    data_dir = tables(
        train_cycles=made_up.make_failure_rows([10]),
        test_cycles=made_up.make_failure_rows([5], first_engine=2),
        engine_truth=[(2, 140)],
        model_scores=scores,
        scoring_models=[(1, "one"), (2, "two")],
    )
    assert model_quality.regression_metrics(spark, data_dir).collect() == [
        approx((1, 3, 1, 1, -0.5, 1, 4))
    ]
    assert {
        row.residual
        for row in model_quality.prediction_residuals(spark, data_dir).collect()
    } == {-1}
    acceptance_results = sorted(
        model_quality.acceptance_gate(spark, data_dir).collect()
    )
    assert acceptance_results == [
        (1, 1, 10, 10, "PASSED"),
        (2, 1, 40, 40, "NEEDS IMPROVEMENT"),
    ]
    assert [
        row.test_rmse
        for row in sorted(model_quality.model_comparison(spark, data_dir).collect())
    ] == [0, 25]


def test_epoch_rmse_is_weighted_by_batch_size(spark, tables):
    batches = [
        (1, "train", 1, 3, 1.0),
        (1, "train", 2, 1, 13.0),
        (1, "val", 1, 5, 9.0),
        (2, "train", 1, 4, 1.0),
    ]
    data_dir = tables(
        batch_losses=[
            (1, 20, 64, 1, 0.2, *batch) for batch in [*batches, (2, "val", 1, 5, 16.0)]
        ]
    )
    epochs = sorted(model_quality.training_history(spark, data_dir).collect())
    assert [(row.train_rmse, row.val_rmse, row.is_best) for row in epochs] == [
        (2, 3, True),
        (1, 4, False),
    ]
    assert model_quality.search_leaderboard(spark, data_dir).first()[5:] == (1, 3, 2, 1)


def test_prediction_intervals_likelihood_and_coverage(spark, tables):
    """The ensemble's training errors are 3, 0 and 0, so its noise variance is 3. MC dropout has zero error."""
    draws = [
        (1, cycle, "ensemble", "train", 1, value)
        for cycle, value in ((8, 5.0), (9, 1.0), (10, 0.0))
    ]
    draws += [(2, 5, "ensemble", "test", 1, 1.0), (2, 5, "ensemble", "test", 2, 3.0)]
    draws += [
        (1, 10, "mc_dropout", "train", 1, 0.0),
        (2, 5, "mc_dropout", "test", 1, 4.0),
    ]
    draws += [
        (1, 10, "ensemble", "val", member, value)
        for member, value in enumerate([1.0, 5.0, -3.0], start=1)
    ]
    data_dir = tables(
        train_cycles=made_up.make_failure_rows([10]),
        prediction_draws=draws,
        engine_truth=[(2, 4)],
    )
    intervals = collect_rows_by_key(
        logged_draws.prediction_intervals(spark, data_dir), "uq_method"
    )
    assert intervals["ensemble"][3:] == (2, 1, 3, 2, 0, 4)

    summary = collect_rows_by_key(
        logged_draws.uncertainty_summary(spark, data_dir), "uq_method"
    )
    assert summary["mc_dropout"][1:] == approx((1, 0, -5.988817, 0))
    assert summary["ensemble"][1:] == approx((1, 2, (math.log(8 * math.pi) + 1) / 2, 2))
    # The true RUL is one standard deviation from the ensemble mean, or 68% coverage under a normal distribution.
    for row in logged_draws.calibration_curve(spark, data_dir).collect():
        assert row.observed_share == (
            row.uq_method == "mc_dropout" or row.level_pct > 68
        )
    by_size = sorted(logged_draws.ensemble_size_convergence(spark, data_dir).collect())
    assert [row.val_rmse for row in by_size[:2]] == [3, 1]


def test_exploration_writes_auxiliary_reports(spark, tables, tmp_path):
    train_rows = make_engine_history(
        1, t24=[3, 2, 1, 0], t30=[5] * 4
    ) + make_engine_history(2, t24=[1, 0], t30=[5] * 2)
    data_dir = tables(
        train_cycles=train_rows, test_cycles=make_engine_history(3, t24=[1])
    )
    report = collect_rows_by_key(
        exploration.sensor_exploration_study(spark, data_dir, str(tmp_path)), "feature"
    )
    assert (report["t24"].rul_corr, report["t30"].rul_corr) == (approx(1), None)
    assert sorted(read_report(tmp_path, "dataset_sizes.csv").values.tolist()) == [
        ["test", 1, 1],
        ["train", 2, 6],
    ]
    assert read_report(tmp_path, "lifetime_summary.csv").values.tolist() == [
        [2, 2, 3, 3, 3, 4, 3, 1]
    ]
    assert read_report(tmp_path, "label_summary.csv").values.tolist() == [
        [0, approx(7 / 6), 3]
    ]
    assert [
        len(read_report(tmp_path, f"{name}_histogram.csv"))
        for name in ("lifetime", "label")
    ] == [20, 30]
    assert sorted(
        read_report(tmp_path, "degradation_trajectories.parquet").reading_value
    ) == [0, 0, 1, 1, 2, 3]
