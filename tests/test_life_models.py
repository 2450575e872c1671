"""Test life distribution fitting, ranking and replacement policies against textbook formulas."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import AFTSurvivalRegression
from pytest import approx

from tests import brute_force, made_up
from tests.comparing import read_report, collect_rows_by_key
from wearline.functions.likelihood import fit_family
from wearline.operators import life_models, replacement
from wearline.operators.life_models import (
    ALL_FAMILIES,
    N_PARAMS,
    PARAMETERS,
    SIMPLE_FAMILIES,
    THREE_PARAMETER_FAMILIES,
)
from wearline.plans import reliability
from wearline.storage import create_local_dataframe

_RNG = np.random.default_rng(3)
COHORTS = {
    "wear_out": np.rint(120 + _RNG.gamma(3, 25, 300)),
    "early_failures": np.ceil(200 * _RNG.weibull(0.6, 200)),
    "two_modes": np.rint(np.r_[_RNG.normal(90, 8, 60), _RNG.normal(260, 30, 140)]),
    "left_skewed": np.rint(400 - _RNG.gamma(2, 20, 150)),
    "nearly_all_tied": [200] * 97 + [199, 201, 260],
    "one_outlier": [*range(150, 190), 3_000],
    "narrow": [5_000, 5_001, 5_001, 5_003, 5_010],
    "pair": [1, 2],
}


def fit_cohorts(spark, cohorts, families=ALL_FAMILIES):
    rows = [
        (str(cohort), int(lifetime))
        for cohort, lifetimes in cohorts.items()
        for lifetime in lifetimes
    ]
    fits_df = life_models.fit_life_models(
        create_local_dataframe(spark, rows, "cohort string, lifetime int"),
        families,
        ["cohort"],
    )
    return {
        key: row.asDict()
        for key, row in collect_rows_by_key(fits_df, "cohort", "family").items()
    }


@pytest.fixture(scope="module")
def fits(spark):
    return fit_cohorts(spark, COHORTS)


@pytest.fixture(scope="module")
def lives(sample_dir):
    return brute_force.lifetimes(brute_force.table(sample_dir, "train_cycles"))


@pytest.fixture(scope="module")
def sample_fits(spark, lives):
    """Return the sample fleet's fits keyed by family, ordered by AICc (best first)."""
    cohort_fits = fit_cohorts(spark, {"sample": lives}).values()
    ranked_fits = sorted(
        cohort_fits,
        key=lambda fit: brute_force.aicc(fit, len(lives), N_PARAMS[fit["family"]]),
    )
    return {fit["family"]: fit for fit in ranked_fits}


def get_best_simple_families(sample_fits):
    return [family for family in sample_fits if family in SIMPLE_FAMILIES][:5]


@pytest.mark.parametrize("cohort", COHORTS)
def test_loglik_matches_fitted_parameters(fits, cohort):
    for family in ALL_FAMILIES:
        fit = fits[cohort, family]
        assert fit["n_engines"] == len(COHORTS[cohort])
        assert fit["loglik"] == approx(
            brute_force.loglik(fit, COHORTS[cohort]), rel=1e-7, abs=1e-7
        ), family


@pytest.mark.parametrize("cohort", COHORTS)
def test_fitted_parameters_locally_maximize_likelihood(fits, cohort):
    lifetimes = COHORTS[cohort]
    for family in SIMPLE_FAMILIES:
        fit = fits[cohort, family]
        param_names = [name for name in PARAMETERS if fit[name] is not None]
        assert len(param_names) == N_PARAMS[family]
        for steps in product((-1e-4, 0, 1e-4), repeat=len(param_names)):
            perturbed_fit = fit | {
                name: fit[name] * (1 + step) for name, step in zip(param_names, steps)
            }
            if (perturbed_fit["gamma"] or 0) <= min(lifetimes) - 1e-4:
                assert (
                    brute_force.loglik(perturbed_fit, lifetimes) <= fit["loglik"] + 1e-6
                ), family


@pytest.mark.parametrize("cohort", COHORTS)
def test_fitted_threshold_maximizes_likelihood(fits, cohort):
    values, counts = np.unique(np.array(COHORTS[cohort], float), return_counts=True)
    thresholds = np.r_[
        np.linspace(0, values[0] - 1e-4, 40), values[0] - np.geomspace(1e-4, 1, 15)
    ]
    for family in THREE_PARAMETER_FAMILIES:
        fit, base_family = fits[cohort, family], family.replace("3P", "2P")
        assert 0 <= fit["gamma"] <= values[0] - 1e-4
        best_grid_loglik = max(
            fit_family(base_family, values - gamma, counts.astype(float))["loglik"]
            for gamma in thresholds
        )
        assert fit["loglik"] >= best_grid_loglik - 1e-8 * abs(best_grid_loglik), family


@pytest.mark.parametrize("cohort", COHORTS)
def test_composite_fits_respect_bounds_and_are_no_worse_than_weibull_2p(fits, cohort):
    baseline_fit = fits[cohort, "Weibull_2P"]
    defective_fit = fits[cohort, "Weibull_DS"]
    assert defective_fit == baseline_fit | {"family": "Weibull_DS", "proportion": 1.0}
    for family in ("Weibull_Mixture", "Weibull_CR"):
        fit = fits[cohort, family]
        assert fit["loglik"] >= baseline_fit["loglik"]
        assert fit["alpha"] <= fit["alpha_2"]
        assert max(fit["beta"], fit["beta_2"]) <= max(100, baseline_fit["beta"])
    assert fits[cohort, "Weibull_CR"]["proportion"] is None
    assert 0 <= fits[cohort, "Weibull_Mixture"]["proportion"] <= 1


@pytest.mark.parametrize(
    "cohort", ["wear_out", "early_failures", "two_modes", "left_skewed", "one_outlier"]
)
def test_mixture_is_no_worse_than_median_split_fit(fits, cohort):
    lifetimes = np.sort(np.array(COHORTS[cohort], float))
    lower_fit, upper_fit = (
        fit_family("Weibull_2P", half, np.ones(len(half)))
        for half in np.split(lifetimes, [len(lifetimes) // 2])
    )
    split_fit = lower_fit | {
        "family": "Weibull_Mixture",
        "alpha_2": upper_fit["alpha"],
        "beta_2": upper_fit["beta"],
        "proportion": 0.5,
    }
    assert fits[cohort, "Weibull_Mixture"]["loglik"] >= brute_force.loglik(
        split_fit, lifetimes
    )


def test_mixture_finds_both_failure_modes(fits):
    fit = fits["two_modes", "Weibull_Mixture"]
    assert (fit["alpha"], fit["alpha_2"], fit["proportion"]) == approx(
        (93, 273, 0.3), rel=0.05
    )


def test_weibull_fit_matches_mllib_survival_regression(spark, fits):
    rows = [(lifetime, 1.0, [0.0]) for lifetime in COHORTS["wear_out"]]
    lifetimes_df = create_local_dataframe(
        spark, rows, "t double, c double, x array<double>"
    )
    model = AFTSurvivalRegression(labelCol="t", censorCol="c").fit(
        lifetimes_df.withColumn("features", array_to_vector("x"))
    )
    fit = fits["wear_out", "Weibull_2P"]
    assert (fit["alpha"], fit["beta"]) == approx(
        (math.exp(model.intercept), 1 / model.scale), rel=1e-4
    )


def test_rejects_unknown_family(spark):
    with pytest.raises(ValueError, match="Choose one or more families"):
        fit_cohorts(spark, COHORTS, ["Weibull_4P"])


@pytest.mark.parametrize(
    ("job", "families"),
    [
        (reliability.fit_two_parameter_lifetimes, life_models.TWO_PARAMETER_FAMILIES),
        (reliability.fit_three_parameter_lifetimes, THREE_PARAMETER_FAMILIES),
        (reliability.fit_composite_weibull, life_models.COMPOSITE_FAMILIES),
    ],
)
def test_fitting_jobs_use_max_cycle_per_engine(spark, awkward_dir, job, families):
    lifetimes = [max(cycles) for cycles in made_up.TRAIN_CYCLES.values()]
    rows = collect_rows_by_key(job(spark, awkward_dir), "family")
    assert set(rows) == set(families)
    for row in rows.values():
        fit = {name.removesuffix("_1"): value for name, value in row.asDict().items()}
        assert (row.n_engines, row.loglik) == approx(
            (len(lifetimes), brute_force.loglik(fit, lifetimes))
        )


def test_ranks_distributions_by_aicc(spark, sample_dir, lives, sample_fits, tmp_path):
    rows = collect_rows_by_key(
        reliability.rank_distributions(spark, sample_dir, str(tmp_path)), "aicc_rank"
    )
    assert [rows[rank].family for rank in range(1, 13)] == [
        family for family in sample_fits if family in SIMPLE_FAMILIES
    ]
    for row in rows.values():
        fit = sample_fits[row.family]
        n_params = int(row.family[-2])
        assert row.aicc == approx(
            brute_force.aicc(fit, len(lives), n_params), rel=1e-12
        )
        assert row.bic == approx(
            n_params * math.log(len(lives)) - 2 * fit["loglik"], rel=1e-12
        )
    assert len(read_report(tmp_path, "ranking.csv")) == 12


def test_fits_with_null_aicc_rank_last_by_name(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"train_cycles": made_up.make_failure_rows([100, 130, 190])}
    )
    rows = sorted(
        reliability.rank_distributions(spark, data_dir).collect(),
        key=lambda row: row.aicc_rank,
    )
    assert [row.family for row in rows] == sorted(SIMPLE_FAMILIES)
    assert [row.aicc is None for row in rows] == [False] + [True] * 11


def test_anderson_darling_statistic(spark, sample_dir, lives, sample_fits):
    actual = {
        row.family: row.ad
        for row in reliability.anderson_darling(spark, sample_dir).collect()
    }
    assert actual == approx(
        {
            family: brute_force.anderson_darling(sample_fits[family], lives)
            for family in SIMPLE_FAMILIES
        }
    )


def test_statistics_are_finite_in_extreme_tails(spark, tmp_path):
    lifetimes = [1, 1_400] + [700, 701] * 2_000
    data_dir = made_up.write_tables(
        tmp_path, {"train_cycles": made_up.make_failure_rows(lifetimes)}
    )
    assert (
        np.isfinite(reliability.anderson_darling(spark, data_dir).toPandas().ad).sum()
        == 12
    )
    hazards = reliability.hazard_curves(spark, data_dir, top_n=12).toPandas().hazard
    assert (np.isfinite(hazards) & (hazards >= 0)).sum() == 12_000


def test_distribution_curves(spark, sample_dir, lives, sample_fits):
    rows = collect_rows_by_key(
        reliability.distribution_curves(spark, sample_dir), "family", "point_no"
    )
    assert set(rows) == set(product(SIMPLE_FAMILIES, range(1000)))
    for (family, point_no), row in rows.items():
        age = point_no * (max(lives) + 20) / 999
        log_density, cdf, sf = brute_force.evaluate_life_distribution(
            sample_fits[family], age
        )
        assert (row.age, row.pdf, row.cdf, row.sf) == approx(
            (age, math.exp(log_density), cdf, sf), 1e-8, 1e-12
        )
        assert row.cdf >= rows[family, max(point_no - 1, 0)].cdf


def test_hazard_curves(spark, sample_dir, lives, sample_fits):
    rows = collect_rows_by_key(
        reliability.hazard_curves(spark, sample_dir), "family", "point_no"
    )
    best_families = get_best_simple_families(sample_fits)
    assert set(rows) == set(product(best_families, range(1000)))
    for (family, point_no), row in rows.items():
        log_density, _, sf = brute_force.evaluate_life_distribution(
            sample_fits[family], point_no * (max(lives) + 50) / 999
        )
        assert (row.aicc_rank, row.hazard) == approx(
            (best_families.index(family) + 1, math.exp(log_density) / sf)
        )


def test_infinite_density_at_age_zero_is_null(spark, tmp_path):
    lifetimes = COHORTS["early_failures"]
    data_dir = made_up.write_tables(
        tmp_path, {"train_cycles": made_up.make_failure_rows(lifetimes)}
    )
    at_zero = collect_rows_by_key(
        reliability.distribution_curves(spark, data_dir).where("point_no = 0"), "family"
    )
    assert at_zero["Weibull_2P"].pdf is None and at_zero["Gamma_2P"].pdf is None
    assert at_zero["Exponential_1P"].pdf == approx(1 / lifetimes.mean())
    assert at_zero["Lognormal_2P"].pdf == at_zero["Weibull_3P"].pdf == 0


def test_cost_curves(spark, sample_dir, lives, sample_fits):
    curves = (
        reliability.replacement_cost_curve(spark, sample_dir)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curves.family) == set(get_best_simple_families(sample_fits))
    for family, curve in curves.groupby("family"):
        expected = brute_force.compute_cost_curve(sample_fits[family], max(lives))
        np.testing.assert_allclose(
            curve[["age", "expected_length", "cost_rate"]].T, expected, rtol=1e-9
        )
        assert (
            curve.expected_length <= curve.age
        ).all() and curve.expected_length.is_monotonic_increasing


def test_optimal_replacement(spark, sample_dir, lives, sample_fits):
    rows = collect_rows_by_key(
        reliability.optimal_replacement(spark, sample_dir), "family"
    )
    for family in SIMPLE_FAMILIES:
        expected = brute_force.find_optimal_replacement_age(
            sample_fits[family], max(lives)
        )
        assert rows[family][1:] == (*expected, family == "Exponential_1P")


def test_lognormal_replacement_age_matches_known_value(spark):
    fit = dict.fromkeys(PARAMETERS) | {"mu": 5.30624485, "sigma": 0.21211571}
    schema = "family string, longest_life int, " + ", ".join(
        f"{name} double" for name in fit
    )
    fits_df = replacement.with_costs(
        create_local_dataframe(spark, [("Lognormal_2P", 362, *fit.values())], schema)
    )
    optimum = replacement.find_optimal_replacement_ages(
        replacement.compute_fitted_cost_curves(fits_df), ["family"]
    ).first()
    assert (optimum.optimal_age, optimum.cost_rate) == (122.5, 88.61)


@pytest.mark.parametrize(
    "job",
    [
        "rank_distributions",
        "anderson_darling",
        "optimal_replacement",
        "replacement_study",
    ],
)
def test_equal_lifetimes_cannot_be_fitted(spark, tmp_path, job):
    data_dir = made_up.write_tables(
        tmp_path, {"train_cycles": made_up.make_failure_rows([150] * 5)}
    )
    assert getattr(reliability, job)(spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def fleets_dir(tmp_path_factory):
    lifetimes = {
        1: COHORTS["wear_out"],
        2: COHORTS["two_modes"],
        3: [90, 100, 130, 170],
        4: [90, 100, 130],
        5: [80] * 9,
    }
    failure_rows = [
        row
        for fleet_id in lifetimes
        for row in made_up.make_failure_rows(
            lifetimes[fleet_id], fleet_id, first_engine=1000 * fleet_id
        )
    ]
    fleet_transfer_rows = [(1, 3, 1000, 60)]
    tables = {
        "train_cycles": failure_rows + failure_rows[::7] + fleet_transfer_rows,
        "test_cycles": [
            (1, 1, 1, 5),
            (2, 1, 2, 399),
            (3, 1, 3, 399),
            (4, 4, 3, 399),
            (5, 1, 3, 7),
            (6, 77, 4, 9),
        ],
        "fleets": [
            (1, "a", 3e3, 2e4),
            (2, "b", None, 4e4),
            (4, "c", 1.0, None),
            (9, "d", 1.0, 2.0),
        ],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("fleets"), tables, parts=2)


@pytest.fixture(scope="module")
def fleet_rankings(spark, fleets_dir):
    """Return the fits for each fleet with enough engines, ordered by AICc (best first)."""
    rows_by_fleet = defaultdict(list)
    for row in brute_force.table(fleets_dir, "train_cycles"):
        rows_by_fleet[row["fleet_id"]].append(row)
    fits = fit_cohorts(
        spark,
        {
            fleet_id: brute_force.lifetimes(rows_by_fleet[fleet_id])
            for fleet_id in (1, 2, 3)
        },
    )
    return {
        fleet_id: sorted(
            (fits[str(fleet_id), family] for family in replacement.FLEET_FAMILIES),
            key=lambda fit: brute_force.aicc(
                fit, fit["n_engines"], N_PARAMS[fit["family"]]
            ),
        )
        for fleet_id in (1, 2, 3)
    }


def test_ranks_distributions_per_fleet(spark, fleets_dir, fleet_rankings):
    rows = collect_rows_by_key(
        reliability.fleet_distribution_ranking(spark, fleets_dir), "fleet_id", "family"
    )
    assert set(rows) == set(product(range(1, 6), replacement.FLEET_FAMILIES))
    for fleet_id, ranking in fleet_rankings.items():
        for rank, fit in enumerate(ranking, start=1):
            row = rows[fleet_id, fit["family"]]
            assert (row.n_engines, row.loglik, row.aicc_rank) == approx(
                (fit["n_engines"], fit["loglik"], rank)
            )
    assert {row[2:] for row in rows.values() if row.fleet_id > 3} == {
        (3, *[None] * 4),
        (9, *[None] * 4),
    }


def test_fleet_policies_and_engines_due_for_replacement(
    spark, fleets_dir, fleet_rankings, tmp_path
):
    policies = collect_rows_by_key(
        reliability.fleet_replacement_policy(spark, fleets_dir, str(tmp_path)),
        "fleet_id",
    )
    for fleet_id, costs in {1: (3e3, 2e4), 2: (1e4, 4e4), 3: (1e4, 1e5)}.items():
        best_fit = fleet_rankings[fleet_id][0]
        optimum = brute_force.find_optimal_replacement_age(
            best_fit, best_fit["longest_life"], *costs
        )
        assert policies[fleet_id][1:] == (
            best_fit["n_engines"],
            *costs,
            best_fit["family"],
            *optimum,
        )
    assert policies[4][1:] == (3, 1.0, 1e5, None, None, None)
    assert policies[5][1:] == (9, 1e4, 1e5, None, None, None)

    optimal_age = policies[1].optimal_age
    due_rows = sorted(
        reliability.engines_due_for_replacement(
            spark, fleets_dir, str(tmp_path)
        ).collect()
    )
    assert due_rows == [
        (1, 1, 5, optimal_age, False),
        (2, 1, 399, optimal_age, True),
        (3, 4, 399, None, None),
        (4, 77, 9, None, None),
    ]
    assert len(read_report(tmp_path, "fleet_policies.parquet")) == 5


def test_backtest_applies_policy_to_each_engine(spark, fleets_dir):
    rows = collect_rows_by_key(
        reliability.replacement_backtest(spark, fleets_dir), "fleet_id"
    )
    assert set(rows) == {1, 2, 3}
    row, lifetimes = rows[1], COHORTS["wear_out"]
    failure_mask = lifetimes <= row.optimal_age
    backtest_cost_rate = (
        np.where(failure_mask, 2e4, 3e3).sum()
        / np.minimum(lifetimes, row.optimal_age).sum()
    )
    run_to_failure_cost_rate = 2e4 / lifetimes.mean()
    assert row[3:] == approx(
        (
            len(lifetimes),
            failure_mask.sum(),
            backtest_cost_rate,
            run_to_failure_cost_rate,
            1 - backtest_cost_rate / run_to_failure_cost_rate,
        )
    )
    assert row.replayed_cost_rate == approx(row.expected_cost_rate, rel=0.2)


def test_failure_risk_is_conditional_on_current_age(spark, fleets_dir, fleet_rankings):
    rows = collect_rows_by_key(
        reliability.engine_failure_risk(spark, fleets_dir), "engine_id"
    )
    best_fit = fleet_rankings[1][0]
    for engine_id, age in ((1, 5), (2, 399)):
        risk = (
            1
            - brute_force.evaluate_life_distribution(best_fit, age + 30)[2]
            / brute_force.evaluate_life_distribution(best_fit, age)[2]
        )
        assert rows[engine_id][1:] == (1, age, best_fit["family"], approx(risk))
    assert (rows[3][1:], rows[4][1:]) == ((4, 399, None, None), (77, 9, None, None))


def test_excluded_family_leaves_gap_in_top_ranks(spark, sample_dir, sample_fits):
    best_families = list(sample_fits)[:5]
    rows = reliability.top_distributions(
        spark, sample_dir, exclude=[best_families[1]]
    ).collect()
    assert {row.aicc_rank: row.family for row in rows} == {
        rank: best_families[rank - 1] for rank in (1, 3, 4, 5)
    }


def test_replacement_age_from_text_files(spark, tmp_path):
    lifetimes = [128, 150, 150, 171, 240]
    lines = [
        made_up.line(engine_id, cycle)
        for engine_id, lifetime in enumerate(lifetimes, 1)
        for cycle in (lifetime, 1, lifetime)
    ]
    (tmp_path / "train_1.txt").write_text(
        "\n".join([*lines, "", "engine cycle", "9 0"])
    )
    (tmp_path / "test_1.txt").write_text(made_up.line(7, 999))
    output_dir = tmp_path / "out"
    (row,) = reliability.replacement_age_from_files(
        spark, str(tmp_path), str(output_dir), failure_cost=3e4
    ).collect()
    fit = {
        "family": "Lognormal_2P",
        "mu": np.log(lifetimes).mean(),
        "sigma": np.log(lifetimes).std(),
    }
    assert tuple(row) == approx(
        (
            5,
            fit["mu"],
            fit["sigma"],
            *brute_force.find_optimal_replacement_age(fit, 240, 1e4, 3e4),
        )
    )
    assert read_report(output_dir, "rejected_lines.csv").n_rejected.tolist() == [2]


def test_replacement_age_returns_null_estimates_for_empty_input(spark, empty_dir):
    assert reliability.replacement_age_from_files(spark, empty_dir).collect() == [
        (0, None, None, None, None)
    ]


def test_replacement_study_overwrites_previous_outputs(
    spark, tiny_dir, sample_dir, lives, sample_fits, tmp_path
):
    reliability.replacement_study(spark, tiny_dir, str(tmp_path))
    rows = collect_rows_by_key(
        reliability.replacement_study(spark, sample_dir, str(tmp_path)), "family"
    )
    assert len(rows) == 15
    for rank, (family, fit) in enumerate(sample_fits.items(), start=1):
        assert (rows[family].aicc_rank, rows[family].ad) == approx(
            (rank, brute_force.anderson_darling(fit, lives))
        )
        assert rows[family][-2:] == (
            brute_force.find_optimal_replacement_age(fit, max(lives))
            if rank <= 5
            else (None, None)
        )
    expected_row_counts = {
        "fitted_parameters.parquet": 15,
        "ranking.csv": 15,
        "lifetime_summary.csv": 1,
        "lifetime_histogram.csv": 20,
        "lifetime_ecdf.csv": len(set(lives)),
        "best_curves.parquet": 5_000,
        "simple_curves.parquet": 12_000,
        "hazard_curves.parquet": 5_000,
        "cost_curves.parquet": 5 * 3_999,
        "cost_minima.csv": 5,
    }
    assert {
        name: len(read_report(tmp_path, name)) for name in expected_row_counts
    } == expected_row_counts


def test_composite_curves(spark, fits):
    lifetimes_df = create_local_dataframe(
        spark, [(int(lifetime),) for lifetime in COHORTS["two_modes"]], "lifetime int"
    )
    curves_df = life_models.compute_life_curves(
        life_models.fit_life_models(lifetimes_df, life_models.COMPOSITE_FAMILIES),
        points=200,
        margin=20,
    )
    for row in curves_df.collect():
        log_density, cdf, sf = brute_force.evaluate_life_distribution(
            fits["two_modes", row.family], row.age
        )
        density = math.exp(log_density)
        assert (row.pdf, row.cdf, row.sf, row.hazard) == approx(
            (density, cdf, sf, density / sf)
        )
