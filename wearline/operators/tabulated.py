"""Life distributions defined by tabulated points (knots) instead of a formula."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import is_finite
from wearline.partitioning import filter_non_null_keys, salted_join, spread


def clean_knots(knots: DataFrame) -> DataFrame:
    """Drop invalid knots and deduplicate by curve and age, keeping the highest ``failed_share``."""
    return (
        filter_non_null_keys(knots, "curve_id")
        .filter(
            f"age_cycles >= 0 AND {is_finite('age_cycles')} AND failed_share BETWEEN 0 AND 1"
        )
        .groupBy("curve_id", "age_cycles")
        .agg(F.expr("max(failed_share) AS failed_share"))
    )


def interpolate_cdf(knots: DataFrame, points: int, margin: int = 50) -> DataFrame:
    """Interpolate each curve's ``cdf`` and ``sf`` at ``points`` evenly spaced ages up to ``margin`` past its last knot.

    ``knots`` must already be cleaned. The CDF is linear between knots, 0 before the first and 1 after the last. Each
    interval between knots is exploded into its own grid points, so the grid is never joined or shuffled.
    """
    curve_window = Window.partitionBy("curve_id").orderBy("cell")
    intervals = spread(_get_cell_bounds(knots, points, margin), "curve_id").withColumns(
        {
            "first_point": F.when(F.row_number().over(curve_window) == 1, 0).otherwise(
                F.col("cell")
            ),
            "last_point": F.lead("cell", default=points).over(curve_window) - 1,
            "next": F.lead("earliest").over(curve_window),
        }
    )
    cdf_increment = (
        "(next.share - latest.share) / (next.age - latest.age) * (age - latest.age)"
    )
    return (
        intervals.selectExpr(
            "*", "explode(sequence(first_point, last_point)) AS point_no"
        )
        .selectExpr("*", f"point_no * horizon / {points - 1} AS age")
        .selectExpr(
            "curve_id",
            "point_no",
            "horizon",
            "age",
            f"""CASE WHEN age < latest.age THEN 0D
                     WHEN age = latest.age THEN latest.share
                     ELSE coalesce(latest.share + {cdf_increment}, 1D) END AS cdf""",
        )
        .selectExpr("*", "1 - cdf AS sf")
    )


def _get_cell_bounds(knots: DataFrame, points: int, margin: int) -> DataFrame:
    """Return the ``earliest`` and ``latest`` knot per grid cell; ``cell`` is the first grid point at or after them.

    Knots between those two do not affect any grid point, so a curve of any size reduces to at most ``points`` rows.
    """
    horizons = knots.groupBy("curve_id").agg(
        F.expr(f"max(age_cycles) + {margin} AS horizon")
    )
    knot_expr = "struct(age_cycles AS age, failed_share AS share)"
    cell_expr = f"least(nearest + int(nearest * horizon / {points - 1} < age_cycles), {points - 1})"
    return (
        salted_join(knots, horizons, ["curve_id"], salt_by="age_cycles")
        .withColumn(
            "nearest", F.expr(f"int(rint(age_cycles / horizon * {points - 1}))")
        )
        .groupBy("curve_id", "horizon", F.expr(f"{cell_expr} AS cell"))
        .agg(
            F.expr(f"min({knot_expr}) AS earliest"),
            F.expr(f"max({knot_expr}) AS latest"),
        )
    )


def with_numeric_hazard(curves: DataFrame) -> DataFrame:
    """Add ``pdf`` using central differences (one-sided at the endpoints) and ``hazard``, which is 0 where ``sf`` is 0."""

    def central_difference(column: str) -> str:
        next_value, prev_value = (
            f"coalesce({offset_fn}({column}) OVER (PARTITION BY curve_id ORDER BY point_no), {column})"
            for offset_fn in ("lead", "lag")
        )
        return f"({next_value} - {prev_value})"

    return curves.selectExpr(
        "*", f"{central_difference('cdf')} / {central_difference('age')} AS pdf"
    ).selectExpr("*", "if(sf > 0, pdf / sf, 0D) AS hazard")
