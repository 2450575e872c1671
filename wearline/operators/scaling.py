"""Drop low-variance features and standardise the rest, using statistics from training readings only."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.defaults import SPREAD_THRESHOLD
from wearline.functions.columns import double, finite_or_null
from wearline.operators.profiling import compute_feature_moments
from wearline.sources.schemas import FEATURES
from wearline.storage import create_local_dataframe


@dataclass(frozen=True)
class Scaler:
    """A model's ordered input features, with the mean and scale used to standardise each."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def _formulas(self) -> dict[str, str]:
        return {
            feature: f"({finite_or_null(feature)} - {double(mean)}) / {double(scale)}"
            for feature, mean, scale in zip(self.features, self.means, self.scales)
        }

    def standardize(
        self, readings: DataFrame, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Replace ``features`` with their scaled values. Missing values and features without statistics become null."""
        formulas = self._formulas()
        return readings.withColumns(
            {
                feature: F.expr(formulas.get(feature, "double(NULL)"))
                for feature in features
            }
        )

    def vector(self, element_type: Literal["double", "float"] = "double") -> Column:
        """Assemble the scaled features into an array column, imputing missing values with 0 (the training mean)."""
        values = ", ".join(
            f"{element_type}(coalesce({formula}, 0D))"
            for formula in self._formulas().values()
        )
        return F.expr(f"CAST(array({values}) AS array<{element_type}>)")

    def rounded(self, digits: int = 9) -> Scaler:
        """Round to ``digits`` significant digits so that summation order does not change training inputs across runs."""
        means, scales = (
            tuple(float(f"{x:.{digits}g}") for x in values)
            for values in (self.means, self.scales)
        )
        return Scaler(self.features, means, scales)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per feature, with its ``position`` in the vector."""
        rows = zip(range(len(self.features)), self.features, self.means, self.scales)
        return create_local_dataframe(
            spark, rows, "position int, feature string, mean double, scale double"
        )


def fit_scaler(
    readings: DataFrame,
    screen: Literal["std", "variance"] | None = None,
    features: Sequence[str] = FEATURES,
    threshold: float = SPREAD_THRESHOLD,
) -> Scaler:
    """Compute each feature's mean and population standard deviation (1 for a constant feature) in one pass.

    ``screen`` keeps only the features whose sample standard deviation, or variance, exceeds ``threshold``.
    """
    dispersion_fn = {"std": math.sqrt, "variance": float, None: lambda _: math.inf}[
        screen
    ]
    selected_stats = [
        row
        for row in sorted(compute_feature_moments(readings, features).collect())
        if row.mean is not None and dispersion_fn(row.sample_var or 0) > threshold
    ]
    return Scaler(
        features=tuple(row.feature for row in selected_stats),
        means=tuple(row.mean for row in selected_stats),
        scales=tuple(math.sqrt(row.population_var) or 1.0 for row in selected_stats),
    )
