"""Clean and deduplicate raw telemetry, which may contain duplicates, corrections and late-arriving readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.columns import finite_or_null
from wearline.partitioning import get_top_n_per_group
from wearline.sources.schemas import FEATURES

CYCLE_KEY = ("engine_id", "cycle_no")
OBSERVATION_COLUMNS = (*CYCLE_KEY, "reading_id", "fleet_id", *FEATURES)


def replace_non_finite_with_null(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace NaN and infinite feature values with null, since aggregate functions only skip nulls."""
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if name in features else f"`{name}`"
            for name in df.columns
        )
    )


def deduplicate_readings(telemetry: DataFrame) -> DataFrame:
    """Keep the most recently sent reading for each engine and cycle."""
    return get_top_n_per_group(telemetry, CYCLE_KEY, ["reading_id"])


def get_latest_readings(telemetry: DataFrame) -> DataFrame:
    """Return the most recently sent reading of each engine's latest cycle."""
    return get_top_n_per_group(telemetry, ["engine_id"], ["cycle_no", "reading_id"])
