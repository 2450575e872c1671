"""Descriptive statistics for observed engine lifetimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.histograms import histogram


def count_by_lifetime(lifetimes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count engines (``n_engines``) per distinct lifetime.

    Lifetimes are whole cycles, so a cohort's row count is bounded by its longest lifetime (a few hundred in practice),
    regardless of the number of engines. This table is the starting point for sorting and fitting lifetimes.
    """
    return lifetimes.groupBy(*by, "lifetime").agg(F.expr("count(*) AS n_engines"))


def compute_empirical_cdf(lifetimes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend :func:`count_by_lifetime` with cumulative ``n_failed``, the cohort's ``n_total`` and their ratio, ``ecdf``."""
    cumulative_window = Window.partitionBy(*by).orderBy("lifetime")
    cohort_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    engine_count = F.sum("n_engines")
    return (
        count_by_lifetime(lifetimes, by)
        .withColumns(
            {
                "n_failed": engine_count.over(cumulative_window),
                "n_total": engine_count.over(cohort_window),
            }
        )
        .withColumn("ecdf", F.expr("n_failed / n_total"))
    )


def summarize_lifetimes(lifetimes: DataFrame) -> DataFrame:
    """Return one row with the count, range, midpoint quartiles, mean and population standard deviation."""

    def build_quartile_expr(percent: int) -> str:
        low, high = (
            f"min(if(n_failed > {round_fn}({percent / 100} * (n_total - 1)), double(lifetime), NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"({low} + {high}) / 2 AS q{percent}"

    return (
        compute_empirical_cdf(lifetimes)
        .withColumn(
            "mean", F.expr("sum(double(lifetime) * n_engines) OVER () / n_total")
        )
        .selectExpr(
            "coalesce(max(n_total), 0) AS n_engines",
            "min(lifetime) AS min_life",
            *map(build_quartile_expr, (25, 50, 75)),
            "max(lifetime) AS max_life",
            "max(mean) AS mean_life",
            "sqrt(sum(n_engines * pow(lifetime - mean, 2)) / max(n_total)) AS std_life",
        )
    )


def bin_lifetimes(lifetimes: DataFrame, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram of lifetimes, with counts and a density for comparison with fitted PDFs."""
    return histogram(lifetimes, "lifetime", bins).selectExpr(
        "bin_no", "bin_low", "bin_high", "n AS n_engines", "density"
    )


def get_longest_lived_engines(lifetimes: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` engines with the longest lifetimes, breaking ties by lowest engine id."""
    return lifetimes.orderBy(F.desc("lifetime"), "engine_id").limit(n)
