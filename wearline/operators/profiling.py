"""Telemetry profiling: per-feature variance, quartiles and missing values, and dataset sizes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.defaults import SPREAD_THRESHOLD
from wearline.functions.columns import double, is_finite, string_array_literal, variance
from wearline.operators.readings import (
    CYCLE_KEY,
    replace_non_finite_with_null,
    deduplicate_readings,
)
from wearline.partitioning import running, with_range_tier
from wearline.sources.schemas import FEATURES

_QUARTILES = (25, 50, 75)


def unpivot_features(
    readings: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per reading and feature, with its ``value`` and its index in ``features`` as ``feature_no``."""
    values_expr = f"CAST(array({', '.join(features)}) AS array<double>)"
    return readings.selectExpr(
        *id_columns, f"posexplode({values_expr}) AS (feature_no, value)"
    )


def unpivot_finite_values(
    readings: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Apply :func:`unpivot_features` and drop null, NaN and infinite values."""
    return unpivot_features(readings, features, *id_columns).filter(is_finite("value"))


def join_feature_names(statistics: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add feature names to a table keyed by ``feature_no``. Features with no match get a row of null statistics."""
    feature_names = statistics.sparkSession.range(
        len(features), numPartitions=1
    ).selectExpr(
        "int(id) AS feature_no", f"{string_array_literal(features)}[int(id)] AS feature"
    )
    return feature_names.join(statistics, "feature_no", "left")


def compute_feature_moments(
    readings: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``mean``, ``sample_var`` and ``population_var`` per feature. Results are exact for constant features."""
    moments = (
        unpivot_finite_values(readings, features)
        .groupBy("feature_no")
        .agg(
            F.expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            F.expr(f"{variance('value', 'samp')} AS sample_var"),
            F.expr(
                f"coalesce({variance('value', 'samp')}, 0) * (count(*) - 1) / count(*) AS population_var"
            ),
        )
    )
    return join_feature_names(moments, features)


def screen_features(
    readings: DataFrame,
    features: Sequence[str] = FEATURES,
    threshold: float = SPREAD_THRESHOLD,
) -> DataFrame:
    """Rank features by standard deviation and compare both standard deviation and variance to ``threshold``."""
    threshold_expr = double(threshold)
    return compute_feature_moments(readings, features).selectExpr(
        "feature",
        "sample_var",
        "sqrt(sample_var) AS std",
        f"coalesce(sqrt(sample_var) > {threshold_expr}, false) AS kept_by_std",
        f"coalesce(sample_var > {threshold_expr}, false) AS kept_by_variance",
        f"coalesce(sample_var < {threshold_expr}, false) AS low_variance",
        "row_number() OVER (ORDER BY sqrt(sample_var) NULLS FIRST, feature) AS spread_rank",
    )


def describe(readings: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact interpolated quartiles of each feature.

    ``percentile`` would collect all of a feature's values in one task. Instead, equal values are counted map-side,
    the counts are sorted across the cluster, and a running total locates the order statistics.
    """
    counts = (
        unpivot_finite_values(readings, features)
        .groupBy("feature_no", "value")
        .agg(F.expr("count(*) AS n"))
    )
    counts = with_range_tier(counts, "feature_no", "value")
    totals = counts.groupBy("feature_no").agg(
        F.expr("sum(n) AS n_values"),
        F.expr("if(count(*) = 1, min(value), sum(value * n) / sum(n)) AS mean"),
    )

    def build_quartile_expr(percent: int) -> str:
        position = f"{percent / 100} * (n_values - 1)"
        low, high = (
            f"max(if(coalesce(below, 0) <= {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * double({position} % 1) AS q{percent}"

    summary = (
        running(
            counts,
            "below",
            "sum",
            "n",
            by=["feature_no"],
            order=["value"],
            tiers=["range_no"],
        )
        # Safe to broadcast: the totals have only one row per feature.
        .join(F.broadcast(totals), "feature_no")
        .groupBy("feature_no", "n_values", "mean")
        .agg(
            F.expr(
                "sqrt(try_divide(sum(n * pow(value - mean, 2)), n_values - 1)) AS std"
            ),
            F.expr("min(value) AS min_value"),
            *(F.expr(build_quartile_expr(percent)) for percent in _QUARTILES),
            F.expr("max(value) AS max_value"),
        )
    )
    return (
        join_feature_names(summary, features).drop("feature_no").fillna(0, "n_values")
    )


def approximate_quartiles(
    telemetry: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    sketch_size: int = 1600,
) -> DataFrame:
    """Compute approximate quartiles and the exact count and range per group and feature.

    A KLL sketch (Karnin, Lang and Liberty, 2016) is exact up to ``sketch_size`` values. Beyond that it samples at
    random: at the default size the rank error is typically below 0.1%, and results may differ between runs.
    """
    summary_structs = ", ".join(
        f"""struct('{name}' AS feature, count({name}) AS n_values, min({name}) AS min_value,
                   kll_sketch_agg_double({name}, {sketch_size}) AS sketch, max({name}) AS max_value)"""
        for name in features
    )
    quartile_exprs = (
        f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {percent / 100}D), NULL) AS q{percent}"
        for percent in _QUARTILES
    )
    return (
        replace_non_finite_with_null(telemetry, features)
        .groupBy(*by)
        .agg(F.expr(f"array({summary_structs}) AS summaries"))
        .selectExpr(*by, "inline(summaries)")
        .selectExpr(
            *by, "feature", "n_values", "min_value", *quartile_exprs, "max_value"
        )
    )


def approximate_sizes(telemetry: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the raw row count and approximate distinct counts of engines and cycles per group.

    A theta sketch keeps the 16,384 smallest hashes. It is exact up to that many, within about 0.8% beyond, and
    unaffected by duplicates and row order.
    """

    def build_approx_distinct_expr(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, 14))"

    return telemetry.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("max(cycle_no) AS max_cycle"),
        F.expr(f"{build_approx_distinct_expr('engine_id')} AS approx_engines"),
        F.expr(
            f"{build_approx_distinct_expr('xxhash64(engine_id, cycle_no)')} AS approx_cycles"
        ),
    )


def _count_missing_patterns(telemetry: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count deduplicated readings by engine and missing-value bitmasks, where bit i represents feature i.

    The features are replaced by two bitmasks before deduplication to reduce the shuffle size.
    """
    if len(features) > 63:
        raise ValueError("Gaps are counted for at most 63 features at a time.")

    def build_bitmask_expr(predicate: str) -> str:
        return " + ".join(
            f"if({predicate.format(name)}, {1 << i}L, 0L)"
            for i, name in enumerate(features)
        )

    bitmasks = telemetry.selectExpr(
        "engine_id",
        "cycle_no",
        "reading_id",
        f"{build_bitmask_expr('{} IS NULL')} AS nulls",
        f"{build_bitmask_expr('NOT ' + is_finite('{}'))} AS not_finite",
    )
    return (
        deduplicate_readings(bitmasks)
        .groupBy("engine_id", "nulls", "not_finite")
        .agg(F.expr("count(*) AS n"))
    )


def count_missing(
    telemetry: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count missing values per feature, and the engines where it is missing from any or all readings."""
    # The sentinel feature_no -1 counts all readings, so the totals are computed in the same pass.
    missing_counts = (
        _count_missing_patterns(telemetry, features)
        .selectExpr(
            "*",
            f"explode(sequence(-1, if(nulls | not_finite = 0, -1, {len(features) - 1}))) AS feature_no",
        )
        .filter("feature_no = -1 OR shiftright(nulls | not_finite, feature_no) & 1 = 1")
        .groupBy("engine_id", "feature_no")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * (shiftright(nulls, feature_no) & 1)) AS n_null"),
        )
        .selectExpr("*", "n = max(n) OVER (PARTITION BY engine_id) AS dead")
        .groupBy("feature_no")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n_null) AS n_null"),
            F.expr("count(*) AS engines_affected"),
            F.expr("count_if(dead) AS engines_dead"),
        )
    )
    return (
        join_feature_names(
            missing_counts.withColumn("feature_no", F.expr("feature_no + 1")),
            ["", *features],
        )
        .fillna(0)
        .selectExpr(
            "feature",
            "n_null",
            "n - n_null AS n_not_finite",
            "try_divide(n, max(n) OVER ()) AS missing_share",
            "engines_affected",
            "engines_dead",
        )
        .filter("feature <> ''")
    )


def count_readings(
    telemetry: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row with the counts of raw rows, deduplicated readings, engines and missing cells."""
    engine_counts = (
        _count_missing_patterns(telemetry, features)
        .groupBy("engine_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * bit_count(nulls | not_finite)) AS missing"),
        )
    )
    return engine_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_readings",
        "count(*) AS n_engines",
        "coalesce(sum(missing), 0) AS missing_cells",
    ).select(telemetry.selectExpr("count(*)").scalar().alias("n_rows"), "*")


def union_dataset_reports(
    datasets: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each telemetry table and union the results, with the table's name in ``dataset``."""
    reports = (
        report_fn(telemetry).select(F.lit(name).alias("dataset"), "*")
        for name, telemetry in datasets.items()
    )
    return reduce(DataFrame.unionByName, reports)


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`count_readings` per dataset and add how many features pass standard deviation screening on ``train``."""
    selected_count = screen_features(
        deduplicate_readings(datasets["train"])
    ).selectExpr("int(count_if(kept_by_std))")
    return (
        union_dataset_reports(datasets, count_readings)
        .withColumn("kept_features", selected_count.scalar())
        .selectExpr("*", f"{len(FEATURES)} - kept_features AS dropped_features")
    )


def get_feature_series(
    telemetry: DataFrame, engine_ids: Collection[int], features: Sequence[str]
) -> DataFrame:
    """Return cleaned values of the given engines and features in long format, using predicate pushdown and column pruning."""
    readings = replace_non_finite_with_null(
        deduplicate_readings(telemetry.filter(F.col("engine_id").isin(*engine_ids))),
        features,
    )
    return unpivot_features(readings, features, *CYCLE_KEY).selectExpr(
        *CYCLE_KEY,
        f"{string_array_literal(features)}[feature_no] AS feature",
        "value AS reading_value",
    )
