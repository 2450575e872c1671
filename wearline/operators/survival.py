"""Non-parametric survival analysis of failed and in-service engines.

``engines`` has one row per engine with its ``age_cycles`` and whether it ``failed`` at that age. An engine that did not
fail is right-censored and still counts as at risk at that age. Window functions run only over distinct ages, which are
whole cycles, so they process a few hundred rows regardless of the number of engines.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import double
from wearline.storage import checkpoint_dataframe


def build_risk_sets(engines: DataFrame, *by: str) -> DataFrame:
    """Count the at-risk, failed and censored engines per cohort and observed age."""
    age_desc_window = Window.partitionBy(*by).orderBy(F.desc("age_cycles"))
    return (
        engines.groupBy(*by, "age_cycles")
        .agg(
            F.expr("count_if(failed) AS n_failed"),
            F.expr("count_if(NOT failed) AS n_censored"),
        )
        .withColumn(
            "n_at_risk", F.expr("sum(n_failed + n_censored)").over(age_desc_window)
        )
    )


def estimate_kaplan_meier(engines: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Estimate Kaplan-Meier ``survival`` at each observed age, with Greenwood's ``std_error`` and a confidence interval.

    The interval is pointwise and symmetric in log(-log(survival)), which keeps it between 0 and 1. It is null where
    survival is 1 or 0. The standard error is null where survival is 0.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}.")
    cumulative_window = Window.orderBy("age_cycles")
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    sum_exprs = {
        "log_survival": "sum(log1p(-n_failed / n_at_risk))",
        "log_variance": "sum(try_divide(n_failed / n_at_risk, n_at_risk - n_failed))",
    }
    return (
        build_risk_sets(engines)
        .withColumns(
            {
                name: F.expr(sql).over(cumulative_window)
                for name, sql in sum_exprs.items()
            }
        )
        .withColumn(
            "survival", F.expr("if(n_failed = n_at_risk, 0D, exp(log_survival))")
        )
        .withColumn(
            "log_error", F.expr("if(n_failed = n_at_risk, NULL, sqrt(log_variance))")
        )
        .withColumn(
            "stretch",
            F.expr(f"exp(try_divide({double(z)} * log_error, -log_survival))"),
        )
        .selectExpr(
            *("age_cycles", "n_at_risk", "n_failed", "n_censored", "survival"),
            "survival * log_error AS std_error",
            "pow(survival, stretch) AS survival_low",
            "pow(survival, 1 / stretch) AS survival_high",
        )
    )


def run_log_rank_test(engines: DataFrame, cohort_col: str) -> DataFrame:
    """Run a one-vs-rest log-rank test per cohort, returning observed and expected failures and the ``z_score``.

    A positive score indicates early failures. It is null if the cohort and the rest never share a risk set at a failure
    age. To avoid cross-joining cohorts with failure ages, the pooled terms are computed as cumulative sums and joined
    to each cohort only at its own observed ages.
    """
    risk_sets = checkpoint_dataframe(
        build_risk_sets(engines, cohort_col).withColumn(
            "n_leaving", F.expr("n_failed + n_censored")
        )
    )
    tie_factor = "n_failed * ((n_at_risk - n_failed) / greatest(n_at_risk - 1, 1))"
    terms = {
        "hazard": "n_failed / n_at_risk",
        "linear": f"{tie_factor} / n_at_risk",
        "square": f"{tie_factor} / pow(n_at_risk, 2)",
    }
    pooled = (
        risk_sets.groupBy("age_cycles")
        .agg(F.sum("n_failed").alias("n_failed"), F.sum("n_leaving").alias("n_leaving"))
        .withColumn(
            "n_at_risk", F.expr("sum(n_leaving) OVER (ORDER BY age_cycles DESC)")
        )
        .selectExpr(
            "age_cycles",
            *(
                f"sum({sql}) OVER (ORDER BY age_cycles) AS {name}"
                for name, sql in terms.items()
            ),
        )
    )
    totals = (
        risk_sets.join(pooled, "age_cycles")
        .groupBy(cohort_col)
        .agg(
            F.expr("sum(n_leaving) AS n_engines"),
            F.expr("sum(n_failed) AS n_failed"),
            F.expr("sum(n_leaving * hazard) AS expected_failures"),
            F.expr("sum(n_leaving * linear) AS linear"),
            F.expr("sum(square * n_leaving * (2 * n_at_risk - n_leaving)) AS square"),
        )
    )
    # The variance is computed by subtraction, so a true zero can appear as floating-point noise.
    variance = "if(linear - square > 1e-12 * linear, linear - square, NULL)"
    return totals.selectExpr(
        *(cohort_col, "n_engines", "n_failed", "expected_failures"),
        "try_divide(n_failed, expected_failures) AS failure_ratio",
        f"(n_failed - expected_failures) / sqrt({variance}) AS z_score",
    )
