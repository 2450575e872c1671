"""Fit life distributions to the lifetimes of one or more cohorts, rank the fits and compute their curves."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.censored import fit_censored_family
from wearline.functions.columns import double, string_array_literal
from wearline.functions.distributions import evaluate_distributions
from wearline.functions.likelihood import THRESHOLD_MARGIN, fit_family
from wearline.operators.lifetimes import compute_empirical_cdf, count_by_lifetime
from wearline.partitioning import spread

CLOSED_FORM_FAMILIES = ("Exponential_1P", "Exponential_2P", "Normal_2P", "Lognormal_2P")
TWO_PARAMETER_FAMILIES = ("Weibull_2P", "Gamma_2P", "Loglogistic_2P", "Gumbel_2P")
THREE_PARAMETER_FAMILIES = ("Weibull_3P", "Gamma_3P", "Lognormal_3P", "Loglogistic_3P")
COMPOSITE_FAMILIES = ("Weibull_Mixture", "Weibull_CR", "Weibull_DS")
SIMPLE_FAMILIES = (
    CLOSED_FORM_FAMILIES + TWO_PARAMETER_FAMILIES + THREE_PARAMETER_FAMILIES
)
ALL_FAMILIES = SIMPLE_FAMILIES + COMPOSITE_FAMILIES

# Number of free parameters of each family.
N_PARAMS = {family: int(family[-2]) for family in SIMPLE_FAMILIES} | {
    "Weibull_Mixture": 5,
    "Weibull_CR": 4,
    "Weibull_DS": 3,
}

# Scale and shape, location and spread, failure rate, threshold, and the second component of a composite model.
PARAMETERS = (
    "alpha",
    "beta",
    "mu",
    "sigma",
    "rate",
    "gamma",
    "alpha_2",
    "beta_2",
    "proportion",
)
_ESTIMATES = (*PARAMETERS, "loglik")

_THRESHOLD = f"(shortest_life - {double(THRESHOLD_MARGIN)})"
_CLOSED_FORMS = {
    "Exponential_1P": {"rate": "1 / mean", "loglik": "-n_engines * (ln(mean) + 1)"},
    "Exponential_2P": {
        "rate": f"1 / (mean - {_THRESHOLD})",
        "gamma": _THRESHOLD,
        "loglik": f"-n_engines * (ln(mean - {_THRESHOLD}) + 1)",
    },
    "Normal_2P": {
        "mu": "mean",
        "sigma": "std",
        "loglik": "-n_engines * (ln(std) + ln(2 * pi() * e()) / 2)",
    },
    "Lognormal_2P": {
        "mu": "log_mean",
        "sigma": "log_std",
        "loglik": "-n_engines * (log_mean + ln(log_std) + ln(2 * pi() * e()) / 2)",
    },
}


def fit_life_models(
    lifetimes: DataFrame,
    families: Sequence[str] = SIMPLE_FAMILIES,
    by: Sequence[str] = (),
    min_engines: int = 2,
) -> DataFrame:
    """Fit distributions to uncensored lifetimes by maximum likelihood, returning one row per cohort and family.

    Each row contains ``n_engines``, ``longest_life``, the family's :data:`PARAMETERS` (the others are null) and
    ``loglik``. Cohorts with fewer than ``min_engines`` lifetimes, or only one distinct lifetime, are skipped.
    """
    if not families or not set(families) <= set(ALL_FAMILIES):
        raise ValueError(
            f"Choose one or more families from {ALL_FAMILIES}, not {tuple(families)}."
        )
    fittable = f"n_engines >= {min_engines} AND shortest_life < longest_life"
    closed_form = [family for family in families if family in _CLOSED_FORMS]
    iterative = [family for family in families if family not in _CLOSED_FORMS]
    results = [
        fit_fn(lifetimes, selected_families, by, fittable)
        for fit_fn, selected_families in (
            (_fit_closed_forms, closed_form),
            (_fit_iteratively, iterative),
        )
        if selected_families
    ]
    return results[0] if len(results) == 1 else results[0].unionByName(results[1])


def _fit_closed_forms(
    lifetimes: DataFrame, families: list[str], by: Sequence[str], fittable: str
) -> DataFrame:
    def build_fit_expr(family: str) -> str:
        fields = (
            f"double({_CLOSED_FORMS[family].get(name, 'NULL')}) AS {name}"
            for name in _ESTIMATES
        )
        return f"struct('{family}' AS family, n_engines, longest_life, {', '.join(fields)})"

    moments = lifetimes.groupBy(*by).agg(
        F.expr("count(*) AS n_engines"),
        F.expr("min(lifetime) AS shortest_life"),
        F.expr("max(lifetime) AS longest_life"),
        F.expr("avg(lifetime) AS mean"),
        F.expr("stddev_pop(lifetime) AS std"),
        F.expr("avg(ln(lifetime)) AS log_mean"),
        F.expr("stddev_pop(ln(lifetime)) AS log_std"),
    )
    return moments.filter(fittable).selectExpr(
        *by, f"inline(array({', '.join(map(build_fit_expr, families))}))"
    )


def _fit_iteratively(
    lifetimes: DataFrame, families: list[str], by: Sequence[str], fittable: str
) -> DataFrame:
    """Fit each cohort and family within one task, using the cohort's counts per lifetime as sufficient statistics."""
    fit_inputs = (
        count_by_lifetime(lifetimes, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n_engines) AS n_engines"),
            F.expr("min(lifetime) AS shortest_life"),
            F.expr("max(lifetime) AS longest_life"),
            F.expr(
                "sort_array(collect_list(array(double(lifetime), n_engines))) AS counts"
            ),
        )
        .filter(fittable)
        .selectExpr(
            *by,
            f"explode({string_array_literal(families)}) AS family",
            "n_engines",
            "longest_life",
            "counts",
        )
    )
    return _apply_solver(fit_inputs, fit_family, by)


def fit_censored_models(
    lifetimes: DataFrame,
    in_service: DataFrame,
    families: Sequence[str] = ALL_FAMILIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit as in :func:`fit_life_models`, with ``in_service`` engines right-censored at their current ``lifetime``.

    Rows also contain ``n_failed`` and ``n_censored``. A cohort needs at least two distinct failure ages.
    """
    censored = in_service.selectExpr(*by, "lifetime", "false AS failed")
    engines = censored.union(lifetimes.selectExpr(*by, "lifetime", "true"))
    fit_inputs = (
        engines.groupBy(*by, "lifetime")
        .agg(
            F.expr("count_if(failed) AS failed"),
            F.expr("count_if(NOT failed) AS running"),
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(failed + running) AS n_engines"),
            F.expr("sum(failed) AS n_failed"),
            F.expr("sum(running) AS n_censored"),
            F.expr("max(lifetime) AS longest_life"),
            F.expr(
                "sort_array(collect_list(array(double(lifetime), failed, running))) AS counts"
            ),
        )
        .filter("size(filter(counts, age -> age[1] > 0)) > 1")
        .selectExpr(f"explode({string_array_literal(families)}) AS family", "*")
    )
    return _apply_solver(fit_inputs, fit_censored_family, by)


def _repartition_fits(fits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition to at most one task per core (or per family for a single cohort), as fits are few but expensive."""
    n_cores = fits.sparkSession.sparkContext.defaultParallelism
    return spread(
        fits, *by, "family", at_most=n_cores if by else min(n_cores, len(ALL_FAMILIES))
    )


def _apply_solver(
    fit_inputs: DataFrame, solver: Callable[..., dict[str, float]], by: Sequence[str]
) -> DataFrame:
    """Run ``solver`` on each row's family and the columns of its small ``counts`` matrix, replacing it with estimates."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = [
                solver(
                    family.as_py(),
                    *np.array(counts.values.flatten()).reshape(len(counts), -1).T,
                )
                for family, counts in zip(batch["family"], batch["counts"])
            ]
            result = batch.drop_columns("counts")
            for name in _ESTIMATES:
                result = result.append_column(
                    name, pa.array([fit.get(name) for fit in fits], pa.float64())
                )
            yield result

    fit_ddl = ", ".join(f"{name} double" for name in _ESTIMATES)
    return _repartition_fits(fit_inputs, by).mapInArrow(
        fit_batches, f"{fit_inputs.drop('counts').schema.toDDL()}, {fit_ddl}"
    )


def rank_fits(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n_params``, ``aicc``, ``bic`` and ``aicc_rank``, where rank 1 is each cohort's best family.

    The corrected Akaike criterion (AICc) needs more than ``n_params + 1`` engines; fits with a null AICc rank last.
    """
    param_counts = ", ".join(f"'{family}', {k}" for family, k in N_PARAMS.items())
    penalty = (
        "2 * n_params + 2D * n_params * (n_params + 1) / (n_engines - n_params - 1)"
    )
    rank_window = Window.partitionBy(*by).orderBy(F.asc_nulls_last("aicc"), "family")
    return (
        fits.withColumn("n_params", F.expr(f"map({param_counts})[family]"))
        .selectExpr(
            "*",
            f"if(n_engines > n_params + 1, {penalty} - 2 * loglik, NULL) AS aicc",
            "n_params * ln(n_engines) - 2 * loglik AS bic",
        )
        .withColumn("aicc_rank", F.row_number().over(rank_window))
    )


def select_best_fits(
    ranked_fits: DataFrame, n: int = 5, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` fits by AICc rank. Excluded families are not replaced by lower-ranked fits."""
    return ranked_fits.filter(f"aicc_rank <= {n}").filter(
        ~F.col("family").isin(*exclude)
    )


def anderson_darling(
    fits: DataFrame, lifetimes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Anderson-Darling statistic ``ad`` for each fit, without a small-sample adjustment.

    Tied lifetimes get consecutive ranks, whose weights are summed in closed form.
    """
    ecdf_weights = compute_empirical_cdf(lifetimes, by).selectExpr(
        *by,
        f"explode({string_array_literal(ALL_FAMILIES)}) AS family",
        "double(lifetime) AS age",
        "n_engines * (2D * n_failed - n_engines) AS lower_weight",
        "n_engines * (2D * (n_total - n_failed) + n_engines) AS upper_weight",
    )
    return (
        evaluate_distributions(fits.join(ecdf_weights, [*by, "family"]))
        .groupBy(*by, "family", "n_engines")
        .agg(
            F.expr(
                "-n_engines - sum(lower_weight * log_cdf + upper_weight * log_sf) / n_engines AS ad"
            )
        )
    )


def compute_life_curves(
    fits: DataFrame, points: int, margin: int, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each fit at ``points`` evenly spaced ages from 0 to ``horizon``, the longest lifetime plus ``margin``."""
    grid = (
        _repartition_fits(fits, by)
        .selectExpr("*", f"double(longest_life) + {margin} AS horizon")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr("*", f"point_no * horizon / {points - 1} AS age")
    )
    return evaluate_distributions(grid)


def compute_density_curves(
    fits: DataFrame, points: int = 1000, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the PDF, CDF and survival function up to 20 cycles past the longest lifetime."""
    return compute_life_curves(fits, points, 20, by).select(
        *by, "family", "point_no", "age", "pdf", "cdf", "sf"
    )


def hazard_curves(
    ranked_fits: DataFrame, points: int = 1000, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the hazard rate of ranked fits up to 50 cycles past the longest lifetime."""
    return compute_life_curves(ranked_fits, points, 50, by).select(
        *by, "family", "point_no", "aicc_rank", "age", "hazard"
    )
