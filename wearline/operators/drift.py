"""Measure feature drift between the training data and in-service engines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import string_array_literal
from wearline.operators.profiling import unpivot_finite_values
from wearline.operators.readings import CYCLE_KEY
from wearline.partitioning import get_parallelism, with_range_tier
from wearline.sources.schemas import FEATURES

_PEER_GROUP = ("feature_no", "cycle_no")

# Unpivoting makes the data several times larger, so use more tasks than for wide-format readings.
_TASKS_PER_PARTITION = 4


def compute_feature_drift(
    training: DataFrame, in_service: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute drift per in-service fleet and feature against a baseline of training values at the same cycle.

    A value's percentile rank is the fraction of baseline values below it, with ties counting as half. ``shift`` is the
    mean percentile rank minus 0.5, so 0 means no drift regardless of the feature's unit. ``shift_rank`` ranks a fleet's
    features by absolute shift. ``n_compared`` counts values with a baseline, ``n_unmatched`` those without one, and
    ``n_outside`` those outside the baseline range. Missing values are ignored.
    """
    percentile_rank = "try_divide(n_below + n_equal / 2, n_peers)"
    drift_stats = (
        _rank_against_baseline(training, in_service, features)
        .groupBy("fleet_id", "feature_no")
        .agg(
            F.expr("sum(if(n_peers > 0, n, 0)) AS n_compared"),
            F.expr("sum(if(n_peers = 0, n, 0)) AS n_unmatched"),
            F.expr(
                "sum(if(n_peers > 0 AND n_equal = 0 AND n_below IN (0, n_peers), n, 0)) AS n_outside"
            ),
            F.expr(
                f"try_divide(sum(n * ({percentile_rank} - 0.5D)), sum(if(n_peers > 0, n, 0))) AS shift"
            ),
        )
    )
    fleets = in_service.select("fleet_id").distinct()
    rank_window = Window.partitionBy("fleet_id").orderBy(
        F.round(F.abs("shift"), 9).desc_nulls_last(), "feature"
    )
    count_columns = "n_compared", "n_unmatched", "n_outside"
    return (
        fleets.selectExpr(
            "fleet_id",
            f"posexplode({string_array_literal(features)}) AS (feature_no, feature)",
        )
        .join(drift_stats, ["fleet_id", "feature_no"], "left")
        .fillna(0, count_columns)
        .select(
            "fleet_id",
            "feature",
            *count_columns,
            "shift",
            F.row_number().over(rank_window).alias("shift_rank"),
        )
    )


def _rank_against_baseline(
    training: DataFrame, in_service: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each fleet's :func:`_count_feature_values` with baseline counts ``n_peers``, ``n_below`` and ``n_equal``.

    To avoid a pairwise join with the baseline, both inputs are counted and sorted together within value ranges.
    Each range only needs the baseline totals of the other ranges.
    """
    n_tasks = _TASKS_PER_PARTITION * get_parallelism(training.sparkSession)
    baseline = training.withColumn("fleet_id", F.lit(None).cast("bigint"))
    readings = DataFrame.union(
        *(df.select("fleet_id", *CYCLE_KEY, *features) for df in (baseline, in_service))
    )
    counts = with_range_tier(
        _count_feature_values(readings, features, n_tasks),
        *_PEER_GROUP,
        "value",
        n_ranges=n_tasks,
    )
    counts = counts.withColumn("peers", F.expr("if(fleet_id IS NULL, n, 0)"))

    group_window = Window.partitionBy(*_PEER_GROUP)
    range_key = [*_PEER_GROUP, "range_no"]
    range_offsets = (
        counts.groupBy(*range_key)
        .agg(F.sum("peers").alias("peers"))
        .select(
            *range_key,
            (
                F.sum("peers").over(group_window.orderBy("range_no")) - F.col("peers")
            ).alias("n_earlier"),
            F.sum("peers").over(group_window).alias("n_peers"),
        )
    )
    by_value = Window.partitionBy(*range_key).orderBy("value")
    window_sums = {
        "n_up_to": F.sum("peers").over(by_value),
        "n_equal": F.sum("peers").over(by_value.rangeBetween(0, 0)),
    }
    ranked = (
        counts.repartition(n_tasks, *range_key)
        .withColumns(window_sums)
        .filter("fleet_id IS NOT NULL")
    )
    return ranked.join(range_offsets, range_key).withColumn(
        "n_below", F.expr("n_earlier + n_up_to - n_equal")
    )


def _count_feature_values(
    readings: DataFrame, features: Sequence[str], n_tasks: int
) -> DataFrame:
    """Count occurrences (``n``) of each feature value per cohort (one fleet at one cycle).

    Readings are repartitioned by cohort before unpivoting, so values are counted without another shuffle. Skewed
    cohorts, those with more than one task's share of the readings, are salted and produce separate rows per salt.
    There are always fewer skewed cohorts than tasks, regardless of input size.
    """
    readings = readings.withColumn("cohort", F.xxhash64("cycle_no", "fleet_id"))
    sizes = readings.groupBy("cohort").agg(F.expr("count(*) AS size"))
    total = sizes.agg(F.sum("size")).scalar()
    skewed = sizes.select(
        "cohort", F.ceil(n_tasks * F.col("size") / total).alias("n_pieces")
    ).filter("n_pieces > 1")
    salted = (
        readings.join(F.broadcast(skewed), "cohort", "left")
        .withColumn(
            "piece", F.expr("int(pmod(xxhash64(engine_id), coalesce(n_pieces, 1)))")
        )
        .repartition(n_tasks, "fleet_id", "cycle_no", "piece")
    )
    finite_values = unpivot_finite_values(
        salted, features, "fleet_id", "cycle_no", "piece"
    )
    return (
        finite_values.groupBy(*_PEER_GROUP, "value", "fleet_id", "piece")
        .agg(F.expr("count(*) AS n"))
        .drop("piece")
    )
