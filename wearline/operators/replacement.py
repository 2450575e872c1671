"""Age replacement (Barlow and Hunter, 1960): replace at a fixed age or at failure, whichever comes first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.defaults import FAILURE_COST, PREVENTIVE_COST
from wearline.functions.columns import double
from wearline.functions.distributions import evaluate_distributions
from wearline.operators.life_models import (
    CLOSED_FORM_FAMILIES,
    TWO_PARAMETER_FAMILIES,
    fit_life_models,
    compute_life_curves,
    rank_fits,
)
from wearline.operators.lifetimes import count_by_lifetime
from wearline.partitioning import salted_join

# Candidate ages: GRID_POINTS evenly spaced values from 0 to GRID_MARGIN cycles past the longest lifetime.
GRID_POINTS = 4000
GRID_MARGIN = 50

# Individual fleets are often small, so model selection is limited to families with at most two parameters. Four
# engines is the smallest sample for which the corrected Akaike criterion (AICc) is defined for all of them.
FLEET_FAMILIES = CLOSED_FORM_FAMILIES + TWO_PARAMETER_FAMILIES
FLEET_MIN_ENGINES = 4


def with_costs(
    df: DataFrame,
    preventive_cost: float = PREVENTIVE_COST,
    failure_cost: float = FAILURE_COST,
) -> DataFrame:
    """Add constant ``preventive_cost`` and ``failure_cost`` columns."""
    return df.selectExpr(
        "*",
        f"{double(preventive_cost)} AS preventive_cost",
        f"{double(failure_cost)} AS failure_cost",
    )


def cost_curves(
    survival: DataFrame, curve_keys: Sequence[str], points: int = GRID_POINTS
) -> DataFrame:
    """Compute the long-run cost per cycle for each positive replacement age on each survival curve.

    ``survival`` must contain both cost columns and ``sf`` at ``points`` evenly spaced ages from 0 to ``horizon``. The
    expected time in service is the trapezoidal integral of ``sf``; ages where it is 0 have no cost rate and are dropped.
    """
    cumulative_window = (
        Window.partitionBy(*curve_keys)
        .orderBy("point_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        survival.selectExpr(
            *curve_keys,
            "point_no",
            "horizon",
            "sf",
            "preventive_cost * sf + failure_cost * (1 - sf) AS price",
        )
        .withColumn(
            "area", F.expr("sum(if(point_no = 0, sf / 2, sf))").over(cumulative_window)
        )
        .selectExpr("*", f"(area - sf / 2) * horizon / {points - 1} AS expected_length")
        .filter("expected_length > 0")
        .selectExpr(
            *curve_keys,
            "point_no",
            f"point_no * horizon / {points - 1} AS age",
            "expected_length",
            "price / expected_length AS cost_rate",
        )
    )


def compute_fitted_cost_curves(
    fits_with_costs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`cost_curves` for fitted life models on the default age grid."""
    return cost_curves(
        compute_life_curves(fits_with_costs, GRID_POINTS, GRID_MARGIN, by),
        [*by, "family"],
    )


def find_optimal_replacement_ages(
    costs: DataFrame, curve_keys: Sequence[str], points: int = GRID_POINTS
) -> DataFrame:
    """Find the age that minimises each cost curve, comparing unrounded costs and breaking ties by the earliest age.

    ``at_boundary`` is true when the optimum is the last grid point, meaning preventive replacement does not reduce cost.
    """
    return (
        costs.groupBy(*curve_keys)
        .agg(F.expr("min(struct(cost_rate, point_no, age)) AS best"))
        .selectExpr(
            *curve_keys,
            "bround(best.age, 2) AS optimal_age",
            "bround(best.cost_rate, 2) AS cost_rate",
            f"best.point_no = {points - 1} AS at_boundary",
        )
    )


def rank_fleet_models(fleet_lifetimes: DataFrame) -> DataFrame:
    """Fit and rank life models for each fleet that has enough failed engines."""
    fits = fit_life_models(
        fleet_lifetimes, FLEET_FAMILIES, ["fleet_id"], FLEET_MIN_ENGINES
    )
    return rank_fits(fits, ["fleet_id"])


def select_best_fleet_models(fleet_lifetimes: DataFrame) -> DataFrame:
    """Return the best fit by AICc for each fleet that has enough failed engines."""
    return rank_fleet_models(fleet_lifetimes).filter("aicc_rank = 1")


def fleet_policies(fleet_lifetimes: DataFrame, fleets: DataFrame) -> DataFrame:
    """Compute each fleet's optimal replacement age from its best model and its costs, or null if it has no model."""
    fleet_costs = (
        fleet_lifetimes.groupBy("fleet_id")
        .agg(F.expr("count(lifetime) AS n_engines"))
        .join(fleets, "fleet_id", "left")
        .selectExpr(
            "fleet_id",
            "n_engines",
            f"coalesce(preventive_cost, {double(PREVENTIVE_COST)}) AS preventive_cost",
            f"coalesce(failure_cost, {double(FAILURE_COST)}) AS failure_cost",
        )
    )
    best_models = select_best_fleet_models(fleet_lifetimes).join(
        fleet_costs, ["fleet_id", "n_engines"]
    )
    optimal_ages = find_optimal_replacement_ages(
        compute_fitted_cost_curves(best_models, ["fleet_id"]), ["fleet_id", "family"]
    )
    return fleet_costs.join(optimal_ages.drop("at_boundary"), "fleet_id", "left")


def backtest_policies(fleet_lifetimes: DataFrame, policies: DataFrame) -> DataFrame:
    """Backtest each fleet's policy on its failed engines and compare the cost per cycle with run-to-failure.

    An engine whose lifetime is at most the policy's age counts as a failure; all others are replaced at that age.
    """
    is_failure = "lifetime <= optimal_age"
    total_cost = f"sum(n_engines * if({is_failure}, failure_cost, preventive_cost))"
    return (
        count_by_lifetime(fleet_lifetimes, ["fleet_id"])
        .join(policies.drop("n_engines").filter("optimal_age > 0"), "fleet_id")
        .groupBy(
            "fleet_id", "optimal_age", F.col("cost_rate").alias("expected_cost_rate")
        )
        .agg(
            F.expr("sum(n_engines) AS n_engines"),
            F.expr(f"sum(if({is_failure}, n_engines, 0)) AS n_failures"),
            F.expr(
                f"{total_cost} / sum(n_engines * least(double(lifetime), optimal_age)) AS replayed_cost_rate"
            ),
            F.expr(
                "sum(n_engines * failure_cost) / sum(n_engines * lifetime) AS run_to_failure_rate"
            ),
        )
        .withColumn(
            "saving_share", F.expr("1 - replayed_cost_rate / run_to_failure_rate")
        )
    )


def with_failure_risk(
    in_service: DataFrame, fleet_models: DataFrame, horizon: int
) -> DataFrame:
    """Add ``failure_risk``: the probability that an engine aged ``age_cycles`` fails in the next ``horizon`` cycles.

    ``fleet_models`` has one fit per fleet; the risk and its ``family`` are null for a fleet without one. A model is
    evaluated once per distinct age, not per engine.
    """
    join_keys = ["fleet_id", "age_cycles"]
    endpoints = (
        in_service.select(*join_keys)
        .distinct()
        .join(fleet_models, "fleet_id")
        .withColumn(
            "age",
            F.expr(
                f"explode(array(double(age_cycles), double(age_cycles) + {horizon}))"
            ),
        )
    )
    # Survival is non-increasing, so the minimum is at the later age. NaN means survival is already 0 at the current age.
    risk_expr = "nanvl(abs(expm1(min(log_sf) - max(log_sf))), 1D) AS failure_risk"
    risks = (
        evaluate_distributions(endpoints)
        .groupBy(*join_keys, "family")
        .agg(F.expr(risk_expr))
    )
    return salted_join(in_service, risks, join_keys, salt_by="engine_id", how="left")
