"""Compute a scalar wear index and detect the cycle at which each engine starts to degrade."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import double
from wearline.operators.cycles import join_engines
from wearline.operators.scaling import Scaler, fit_scaler
from wearline.storage import checkpoint_dataframe

# The hinge model has three parameters, so it would trivially fit fewer readings than this.
_MIN_READINGS = 4

# Candidate onsets within this tolerance of the best R-squared are treated as ties, and the earliest is selected.
_R2_TOLERANCE = 1e-9


@dataclass(frozen=True)
class WearIndex:
    """A weighted sum of standardised features."""

    scaler: Scaler
    weights: tuple[float, ...]

    def column(self) -> Column:
        """Return the wear index as a column expression, imputing missing values with the training mean."""
        terms = (
            self.scaler.vector()[i] * weight for i, weight in enumerate(self.weights)
        )
        return sum(terms, F.lit(0.0))

    def as_table(self, spark: SparkSession) -> DataFrame:
        weights = F.lit(list(self.weights)).cast("array<double>")
        return self.scaler.as_table(spark).withColumn(
            "weight", weights[F.col("position")]
        )


def fit_wear_index(readings: DataFrame) -> WearIndex:
    """Fit the first principal component, excluding low-variance features, and orient it to increase with engine age.

    Standardised features have mean 0, so only their Gram matrix and their cross products with age are needed.
    """
    scaler = fit_scaler(readings, screen="std")
    if not (n_features := len(scaler.features)):
        return WearIndex(scaler, ())

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, n_features)
            sums += values.T @ np.column_stack([values, batch["cycle_no"]])
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    standardised = readings.select(scaler.vector().alias("features"), "cycle_no")
    totals = (
        standardised.mapInArrow(sum_cross_products, "place bigint, total double")
        .groupBy("place")
        .sum("total")
    )
    sums = np.reshape(
        [total for _, total in sorted(totals.collect())], (n_features, n_features + 1)
    )
    component = np.linalg.eigh(sums[:, :-1]).eigenvectors[:, -1]
    return WearIndex(
        scaler,
        tuple((component if component @ sums[:, -1] >= 0 else -component).tolist()),
    )


def wear_onsets(readings: DataFrame) -> DataFrame:
    """Fit ``wear = healthy_level + wear_rate * max(0, cycle_no - onset_cycle)`` per engine by least squares.

    Every recorded cycle except the last is a candidate onset, evaluated in constant time from suffix sums over the
    later readings. The fit is null for an engine with fewer than four readings or with constant wear.
    """
    engine_stats = checkpoint_dataframe(
        readings.groupBy("engine_id").agg(
            F.expr("count(*) AS n_readings"),
            F.expr("max(cycle_no) AS lifetime"),
            F.expr("avg(wear) AS mean_wear"),
            F.expr(
                "if(min(wear) < max(wear), var_pop(wear) * count(*), 0) AS wear_squares"
            ),
        )
    )
    eligible_readings = join_engines(
        readings,
        engine_stats.filter(f"n_readings >= {_MIN_READINGS} AND wear_squares > 0"),
    )
    centred = eligible_readings.selectExpr(
        "*", "double(lifetime - cycle_no) AS to_go", "wear - mean_wear AS excess"
    )
    suffix_terms = {
        "n": "1D",
        "ways": "to_go",
        "squares": "to_go * to_go",
        "excesses": "excess",
        "mixed": "to_go * excess",
    }
    # With the current row as the onset, a later reading's hinge term is this row's ``to_go`` minus its own.
    candidates = (
        _with_suffix_sums(centred, suffix_terms)
        .filter("n > 0")
        .selectExpr(
            "*", "n * to_go - ways AS worn", "to_go * excesses - mixed AS covariation"
        )
        .withColumn(
            "variation",
            F.expr("to_go * (worn - ways) + squares - worn * worn / n_readings"),
        )
        .withColumn("wear_rate", F.expr("covariation / variation"))
        .withColumn("r2", F.expr("wear_rate * covariation / wear_squares"))
    )
    # Prune per block first: a candidate must have a higher r2 than all earlier ones and be within tolerance of the best.
    block_window = Window.partitionBy("engine_id", "block")
    best_preceding_r2 = F.max("r2").over(
        block_window.orderBy("cycle_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    within_tolerance = f"r2 >= best - {double(_R2_TOLERANCE)}"
    fit_fields = "cycle_no AS onset_cycle, lifetime - cycle_no AS worn_cycles, "
    fit_fields += (
        "mean_wear - wear_rate * worn / n_readings AS healthy_level, wear_rate, r2"
    )
    onsets = (
        candidates.withColumns(
            {"best": F.max("r2").over(block_window), "best_earlier": best_preceding_r2}
        )
        .filter(f"{within_tolerance} AND (r2 > best_earlier) IS NOT FALSE")
        .withColumn("best", F.max("r2").over(Window.partitionBy("engine_id")))
        .filter(within_tolerance)
        .groupBy("engine_id")
        .agg(F.expr(f"min(struct({fit_fields})) AS fit"))
    )
    engine_fits = engine_stats.join(onsets, "engine_id", "left")
    return engine_fits.selectExpr(
        "engine_id", "n_readings", "lifetime AS last_cycle", "fit.*"
    )


def _with_suffix_sums(readings: DataFrame, terms: dict[str, str]) -> DataFrame:
    """Add the sum of each term over an engine's later readings.

    Readings are partitioned by ``block``, which limits each window partition to 4,096 cycles.
    """
    blocks = readings.withColumn("block", F.shiftright("cycle_no", 12))

    def suffix_sum(term: str, order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(F.desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(F.expr(term)).over(window), F.lit(0.0))

    subtotals = blocks.groupBy("engine_id", "block").agg(
        *(F.expr(f"sum({terms[name]}) AS {name}") for name in terms)
    )
    block_offsets = subtotals.withColumns(
        {name: suffix_sum(name, "block", "engine_id") for name in terms}
    )
    sum_columns = {
        name: F.col(name) + suffix_sum(term, "cycle_no", "engine_id", "block")
        for name, term in terms.items()
    }
    return blocks.join(block_offsets, ["engine_id", "block"]).withColumns(sum_columns)
