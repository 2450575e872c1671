"""Column expression helpers. Most return Spark SQL strings that can be nested and passed to ``selectExpr``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.defaults import RUL_CAP

INFINITY = "double('inf')"


def double(value: float) -> str:
    """Return an exact double literal. Spark would parse a bare ``1.5`` as a decimal."""
    return f"double('{float(value)!r}')"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal from simple names."""
    return f"CAST(array({', '.join(map(repr, values))}) AS array<string>)"


def is_finite(expr: str) -> str:
    """Return a predicate that is false for NaN and infinity. Relies on Spark ordering NaN above every number."""
    return f"abs({expr}) < {INFINITY}"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(expr)}, {expr}, NULL)"


def clip_upper(expr: str, cap: int = RUL_CAP) -> str:
    """Clip values to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return f"if({expr} > {cap}, {cap}, {expr})"


def clip_to_range(expr: str, low: int = 0, high: int = RUL_CAP) -> str:
    """Clip values to ``[low, high]``, preserving nulls."""
    return f"CASE WHEN {expr} < {low} THEN {low} WHEN {expr} > {high} THEN {high} ELSE {expr} END"


def variance(expr: str, kind: str) -> str:
    """Build a ``samp`` or ``pop`` variance aggregate that is exactly 0 for constant input in any merge order."""
    return f"var_{kind}({expr}) * if(min({expr}) = max({expr}), 0, 1)"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def map_lookup(column: str, mapping: Mapping, data_type: str) -> Column:
    """Look up ``column`` in a small ``mapping`` and cast the result to ``data_type``. Missing keys return null."""
    return F.coalesce(
        *(F.when(F.col(column) == key, value) for key, value in mapping.items()),
        F.lit(None),
    ).cast(data_type)
