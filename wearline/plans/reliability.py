"""Reliability jobs: engine lifetimes, lifetime distribution fitting and age-based replacement policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import FAILURE_COST, PREVENTIVE_COST
from wearline.functions.columns import string_array_literal
from wearline.operators import life_models, replacement, survival, tabulated
from wearline.operators.cycles import lifetimes
from wearline.operators.life_models import select_best_fits, fit_life_models, rank_fits
from wearline.operators.lifetimes import (
    bin_lifetimes,
    compute_empirical_cdf,
    get_longest_lived_engines,
    summarize_lifetimes,
)
from wearline.operators.readings import get_latest_readings
from wearline.operators.replacement import (
    find_optimal_replacement_ages,
    compute_fitted_cost_curves,
    with_costs,
)
from wearline.partitioning import salted_join
from wearline.sources.lines import parse_valid_keys, rejected_lines
from wearline.sources.reports import ReportWriter
from wearline.sources.tables import load
from wearline.storage import checkpoint_dataframe


def _load_lifetimes(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return lifetimes(load(spark, data_dir, "train_cycles"), *by)


def _fit_training_lifetimes(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = life_models.SIMPLE_FAMILIES,
) -> DataFrame:
    return fit_life_models(_load_lifetimes(spark, data_dir), families)


def _load_engine_ages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    latest_readings = get_latest_readings(load(spark, data_dir, table))
    return checkpoint_dataframe(
        latest_readings.selectExpr("engine_id", "fleet_id", "cycle_no AS age_cycles")
    )


def _load_observed_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    failed, in_service = (
        _load_engine_ages(spark, data_dir, table)
        for table in ("train_cycles", "test_cycles")
    )
    return failed.withColumn("failed", F.lit(True)).union(
        in_service.withColumn("failed", F.lit(False))
    )


def _compute_goodness_of_fit(
    ranked_fits: DataFrame, lifetimes_df: DataFrame
) -> DataFrame:
    return (
        ranked_fits.join(
            life_models.anderson_darling(ranked_fits, lifetimes_df),
            ["family", "n_engines"],
        )
        .select(
            "family",
            "n_engines",
            "n_params",
            "loglik",
            "aicc",
            "bic",
            "ad",
            "aicc_rank",
        )
        .orderBy("aicc_rank")
    )


def engine_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed engine's lifetime and latest fleet, flagging the five longest-lived engines."""
    engines = _load_engine_ages(spark, data_dir, "train_cycles").withColumnRenamed(
        "age_cycles", "lifetime"
    )
    longest_lived_ids = get_longest_lived_engines(engines, 5).agg(
        F.collect_list("engine_id")
    )
    return engines.withColumn(
        "longest_five", F.array_contains(longest_lived_ids.scalar(), F.col("engine_id"))
    )


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, quartiles (midpoint interpolation), mean and standard deviation of engine lifetimes."""
    return summarize_lifetimes(_load_lifetimes(spark, data_dir))


def lifetime_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute lifetime counts and densities in equal-width bins."""
    return bin_lifetimes(_load_lifetimes(spark, data_dir), bins)


def lifetime_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of engine lifetimes."""
    return compute_empirical_cdf(_load_lifetimes(spark, data_dir)).drop("n_total")


def kaplan_meier_survival(
    spark: SparkSession, data_dir: str, *, confidence: float = 0.95
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve with confidence intervals, as a baseline for the censored fits.

    In-service engines are right-censored at their current age. An ID present in both tables counts as two engines.
    """
    return survival.estimate_kaplan_meier(
        _load_observed_engines(spark, data_dir), confidence
    )


def fleet_survival_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fleet's survival with the rest using a log-rank test, treating in-service engines as censored.

    Each engine is assigned to the fleet in its latest reading.
    """
    return survival.run_log_rank_test(
        _load_observed_engines(spark, data_dir), "fleet_id"
    )


def fit_closed_form_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential, normal and lognormal distributions in closed form, using only aggregations."""
    fits = _fit_training_lifetimes(spark, data_dir, life_models.CLOSED_FORM_FAMILIES)
    return fits.select("family", "n_engines", "rate", "gamma", "mu", "sigma", "loglik")


def fit_two_parameter_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two-parameter Weibull, gamma, loglogistic and Gumbel (minimum form) distributions."""
    fits = _fit_training_lifetimes(spark, data_dir, life_models.TWO_PARAMETER_FAMILIES)
    return fits.select("family", "n_engines", "alpha", "beta", "mu", "sigma", "loglik")


def fit_three_parameter_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Weibull, gamma, lognormal and loglogistic distributions with a failure-free period ``gamma``."""
    fits = _fit_training_lifetimes(
        spark, data_dir, life_models.THREE_PARAMETER_FAMILIES
    )
    return fits.select(
        "family", "n_engines", "alpha", "beta", "mu", "sigma", "gamma", "loglik"
    )


def fit_composite_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Weibull models for multiple failure modes: mixture, competing risks and defective subpopulation."""
    return _fit_training_lifetimes(
        spark, data_dir, life_models.COMPOSITE_FAMILIES
    ).selectExpr(
        "family",
        "n_engines",
        "alpha AS alpha_1",
        "beta AS beta_1",
        "alpha_2",
        "beta_2",
        "proportion",
        "loglik",
    )


def rank_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the 12 simple families by corrected Akaike information criterion (AICc) and write ``ranking.csv``."""
    ranking = rank_fits(_fit_training_lifetimes(spark, data_dir)).select(
        "family", "n_engines", "n_params", "loglik", "aicc", "bic", "aicc_rank"
    )
    return ReportWriter(spark, output_dir, "rank_distributions").csv("ranking", ranking)


def censored_lifetime_fits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and rank all 15 families, treating in-service engines as right-censored, and write ``ranking.csv``.

    Fitting only failed engines underestimates lifetimes, because the longest-lived are the most likely to still be running.
    """
    in_service = lifetimes(load(spark, data_dir, "test_cycles"))
    is_composite = f"family IN {life_models.COMPOSITE_FAMILIES}"
    first_mode_params = ("alpha", "beta")
    ranking = rank_fits(
        life_models.fit_censored_models(_load_lifetimes(spark, data_dir), in_service)
    ).selectExpr(
        *("family", "n_failed", "n_censored", "n_params", "rate"),
        *(
            f"if({is_composite}, NULL, {param}) AS {param}"
            for param in first_mode_params
        ),
        *("mu", "sigma", "gamma"),
        *(
            f"if({is_composite}, {param}, NULL) AS {param}_1"
            for param in first_mode_params
        ),
        *("alpha_2", "beta_2", "proportion", "loglik", "aicc", "bic", "aicc_rank"),
    )
    return ReportWriter(spark, output_dir, "censored_lifetime_fits").csv(
        "ranking", ranking
    )


def top_distributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    top_n: int = 5,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Write goodness-of-fit metrics for the best ``top_n`` of all 15 families to ``top_distributions.csv``.

    Families in ``exclude`` are dropped after the top-N selection, so fewer than ``top_n`` rows may be returned.
    """
    lifetimes_df = checkpoint_dataframe(_load_lifetimes(spark, data_dir))
    best_fits = checkpoint_dataframe(
        select_best_fits(
            rank_fits(fit_life_models(lifetimes_df, life_models.ALL_FAMILIES)),
            top_n,
            exclude,
        )
    )
    return ReportWriter(spark, output_dir, "top_distributions").csv(
        "top_distributions", _compute_goodness_of_fit(best_fits, lifetimes_df)
    )


def anderson_darling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Anderson-Darling statistic for each simple fit against the observed lifetimes."""
    lifetimes_df = _load_lifetimes(spark, data_dir)
    return life_models.anderson_darling(fit_life_models(lifetimes_df), lifetimes_df)


def distribution_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the PDF, CDF and survival function of each simple fit on a 1,000-point age grid."""
    return life_models.compute_density_curves(_fit_training_lifetimes(spark, data_dir))


def hazard_curves(spark: SparkSession, data_dir: str, *, top_n: int = 5) -> DataFrame:
    """Evaluate the hazard rate of the top-ranked simple fits on a 1,000-point age grid."""
    return life_models.hazard_curves(
        select_best_fits(rank_fits(_fit_training_lifetimes(spark, data_dir)), top_n)
    )


def replacement_cost_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
    top_n: int = 5,
) -> DataFrame:
    """Compute the long-run cost per cycle at each candidate replacement age for the top-ranked simple fits."""
    best_fits = select_best_fits(
        rank_fits(_fit_training_lifetimes(spark, data_dir)), top_n
    )
    return compute_fitted_cost_curves(
        with_costs(best_fits, preventive_cost, failure_cost)
    )


def optimal_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
) -> DataFrame:
    """Find the cost-optimal replacement age and its cost per cycle for each simple fit."""
    fits = with_costs(
        _fit_training_lifetimes(spark, data_dir), preventive_cost, failure_cost
    )
    return find_optimal_replacement_ages(compute_fitted_cost_curves(fits), ["family"])


def tabulated_life_curves(
    spark: SparkSession, data_dir: str, *, points: int = 1000
) -> DataFrame:
    """Compute CDF, survival, PDF and hazard curves from suppliers' tabulated distributions."""
    curves = tabulated.interpolate_cdf(
        tabulated.clean_knots(load(spark, data_dir, "cdf_knots")), points
    )
    return tabulated.with_numeric_hazard(curves.drop("horizon"))


def tabulated_replacement_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
) -> DataFrame:
    """Find the cost-optimal replacement age for each supplier-provided tabulated distribution."""
    knots = tabulated.clean_knots(load(spark, data_dir, "cdf_knots"))
    survival_curves = tabulated.interpolate_cdf(
        knots, replacement.GRID_POINTS, replacement.GRID_MARGIN
    )
    cost_curves = replacement.cost_curves(
        with_costs(survival_curves, preventive_cost, failure_cost), ["curve_id"]
    )
    knot_counts = knots.groupBy("curve_id").agg(
        F.expr("count(failed_share) AS n_knots")
    )
    return knot_counts.join(
        find_optimal_replacement_ages(cost_curves, ["curve_id"]), "curve_id"
    ).drop("at_boundary")


def fleet_distribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and rank eight families per fleet. Fleets too small to rank keep their rows, with null metrics."""
    lifetimes_df = _load_lifetimes(spark, data_dir, "fleet_id")
    fleet_families = (
        lifetimes_df.groupBy("fleet_id")
        .agg(F.expr("count(lifetime) AS n_engines"))
        .selectExpr(
            "fleet_id",
            f"explode({string_array_literal(replacement.FLEET_FAMILIES)}) AS family",
            "n_engines",
        )
    )
    ranked_fits = replacement.rank_fleet_models(lifetimes_df).select(
        "fleet_id", "family", "loglik", "aicc", "bic", "aicc_rank"
    )
    return fleet_families.join(ranked_fits, ["fleet_id", "family"], "left")


def fleet_replacement_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Each fleet's cheapest replacement age from its own model and costs, written to ``fleet_policies.parquet``."""
    policies = replacement.fleet_policies(
        _load_lifetimes(spark, data_dir, "fleet_id"), load(spark, data_dir, "fleets")
    )
    return ReportWriter(spark, output_dir, "fleet_replacement_policy").table(
        "fleet_policies", policies
    )


def engines_due_for_replacement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all in-service engines, flagging those that have reached their fleet's replacement age."""
    policies = fleet_replacement_policy(spark, data_dir, output_dir).select(
        "fleet_id", "optimal_age"
    )
    in_service = _load_engine_ages(spark, data_dir, "test_cycles")
    return salted_join(
        in_service, policies, ["fleet_id"], salt_by="engine_id", how="left"
    ).selectExpr(
        *in_service.columns, "optimal_age", "age_cycles >= optimal_age AS is_due"
    )


def replacement_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fleet's replacement age on its failed engines and compare the cost with a run-to-failure baseline.

    The backtest is in-sample, so it checks the lifetime model rather than forecasting savings.
    """
    lifetimes_df = checkpoint_dataframe(_load_lifetimes(spark, data_dir, "fleet_id"))
    return replacement.backtest_policies(
        lifetimes_df,
        replacement.fleet_policies(lifetimes_df, load(spark, data_dir, "fleets")),
    )


def engine_failure_risk(
    spark: SparkSession, data_dir: str, *, horizon: int = 30
) -> DataFrame:
    """Estimate each in-service engine's failure probability within ``horizon`` cycles using its fleet's best-fit model."""
    in_service = _load_engine_ages(spark, data_dir, "test_cycles")
    models = replacement.select_best_fleet_models(
        _load_lifetimes(spark, data_dir, "fleet_id")
    )
    return replacement.with_failure_risk(in_service, models, horizon).select(
        *in_service.columns, "family", "failure_risk"
    )


def replacement_age_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
) -> DataFrame:
    """Fit a lognormal model directly from raw run-to-failure lines and find its cost-optimal replacement age.

    Writes the single result row to ``replacement_age.csv`` and the number of rejected lines to
    ``rejected_lines.csv``.
    """
    writer = ReportWriter(spark, output_dir, "replacement_age_from_files")
    lines = load(spark, data_dir, "telemetry_lines").filter("file_kind = 'train'")
    writer.csv(
        "rejected_lines", rejected_lines(lines).selectExpr("count(*) AS n_rejected")
    )
    lifetimes_df = writer.table("lifetimes", lifetimes(parse_valid_keys(lines)))
    fit = with_costs(
        fit_life_models(lifetimes_df, ["Lognormal_2P"]), preventive_cost, failure_cost
    )
    policy = find_optimal_replacement_ages(
        compute_fitted_cost_curves(fit, by=["mu", "sigma"]), ["mu", "sigma", "family"]
    )
    result = lifetimes_df.selectExpr("count(*) AS n_engines").withColumn(
        "policy",
        policy.selectExpr("first(struct(mu, sigma, optimal_age, cost_rate))").scalar(),
    )
    return writer.csv("replacement_age", result.select("n_engines", "policy.*"))


def replacement_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
    top_n: int = 5,
) -> DataFrame:
    """Rank all 15 lifetime distributions and find the cost-optimal replacement age for each top-ranked fit.

    Telemetry is scanned once. Writes the lifetimes with their summary, histogram and empirical
    CDF, the fitted parameters, the ranking, the density, hazard and cost curves, and the cost minima.
    """
    writer = ReportWriter(spark, output_dir, "replacement_study")
    lifetimes_df = writer.table("lifetimes", _load_lifetimes(spark, data_dir))
    fits = writer.table(
        "fitted_parameters",
        rank_fits(fit_life_models(lifetimes_df, life_models.ALL_FAMILIES)),
    )
    ranking = writer.csv("ranking", _compute_goodness_of_fit(fits, lifetimes_df))
    best_fits = fits.join(select_best_fits(ranking, top_n), "family", "left_semi")
    cost_curves = writer.table(
        "cost_curves",
        compute_fitted_cost_curves(
            with_costs(best_fits, preventive_cost, failure_cost)
        ),
    )
    cost_minima = writer.csv(
        "cost_minima", find_optimal_replacement_ages(cost_curves, ["family"])
    )
    writer.write_all(
        csv={
            "lifetime_summary": summarize_lifetimes(lifetimes_df),
            "lifetime_histogram": bin_lifetimes(lifetimes_df),
            "lifetime_ecdf": compute_empirical_cdf(lifetimes_df).drop("n_total"),
        },
        tables={
            "best_curves": life_models.compute_density_curves(best_fits),
            "simple_curves": life_models.compute_density_curves(
                fits.filter(F.col("family").isin(*life_models.SIMPLE_FAMILIES))
            ),
            "hazard_curves": life_models.hazard_curves(best_fits),
        },
    )
    return ranking.join(cost_minima.drop("at_boundary"), "family", "left")
