"""PDF, CDF, survival and hazard functions of fitted lifetime distributions, as Spark columns.

Each family is a standard distribution (extreme value, logistic, normal or gamma) of a transformed age ``z``. Values
are computed in log space to preserve precision in the tails.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import INFINITY, double
from wearline.functions.special import log_gamma_tails

_TAIL_COLUMNS = ("log_kernel", "log_lower", "log_upper")


def _softplus(z: str) -> str:
    return f"(greatest({z}, 0D) + log1p(exp(-abs({z}))))"


def _log_add_exp(a: str, b: str) -> str:
    return f"(greatest({a}, {b}) + nanvl(log1p(exp(-abs(({a}) - ({b})))), 0D))"


def _extreme_value_log_cdf(z: str) -> str:
    """Return SQL for ``ln(1 - exp(-exp(z)))``, the log CDF of the smallest extreme value distribution."""
    return f"if({z} < -40, {z}, ln(-expm1(-exp({z}))))"


def _case_by_distribution(**exprs: str) -> str:
    return f"CASE _law {' '.join(f'WHEN {distribution!r} THEN {expr}' for distribution, expr in exprs.items())} END"


# Each step can reference columns from earlier steps. ``_log_dz`` is ln(dz / d age).
_TRANSFORM_STEPS = (
    {"_shape": "split_part(family, '_', 1)", "_x": "age - coalesce(gamma, 0D)"},
    {
        "_law": """CASE WHEN family = 'Weibull_Mixture' THEN 'mixture'
                        WHEN family = 'Weibull_CR' THEN 'competing'
                        WHEN _shape IN ('Normal', 'Lognormal') THEN 'normal'
                        WHEN _shape = 'Loglogistic' THEN 'logistic'
                        WHEN _shape = 'Gamma' THEN 'gamma'
                        ELSE 'extreme' END""",
        "_can_fail": "_x > 0 OR _shape IN ('Normal', 'Gumbel')",
        "_z": """CASE WHEN _shape IN ('Normal', 'Gumbel') THEN (age - mu) / sigma
                      WHEN _shape = 'Lognormal' THEN (ln(_x) - mu) / sigma
                      WHEN _shape = 'Exponential' THEN ln(rate * _x)
                      WHEN _shape = 'Gamma' THEN _x / alpha
                      ELSE beta * ln(_x / alpha) END""",
        "_log_dz": """CASE WHEN _shape IN ('Normal', 'Gumbel') THEN -ln(sigma)
                           WHEN _shape = 'Lognormal' THEN -ln(sigma * _x)
                           ELSE ln(coalesce(beta, 1D)) - ln(_x) END""",
        "_z2": "beta_2 * ln(_x / alpha_2)",
        "_log_p": f"coalesce(ln(proportion), -{INFINITY})",
        "_log_q": f"coalesce(log1p(-proportion), -{INFINITY})",
    },
    {
        "_log_h1": "_z + _log_dz",
        "_log_h2": "_z2 + ln(beta_2) - ln(_x)",
        "_z_both": f"if(_law = 'competing', {_log_add_exp('_z', '_z2')}, NULL)",
        # Log odds that an engine belongs to the first mixture component, given survival to this age.
        "_odds": "if(_law = 'mixture', _log_p - _log_q + nanvl(exp(_z2) - exp(_z), 1e300 * sign(_z2 - _z)), NULL)",
    },
)

# A normal tail is half the upper tail of a gamma variable of shape 1/2 at z^2 / 2.
_GAMMA_ARGUMENTS = (
    _case_by_distribution(normal="0.5D", gamma="beta"),
    _case_by_distribution(normal="greatest(_z * _z / 2, 1e-300)", gamma="_z"),
)
_LOG_NEAR_TAIL = "(_tails.log_upper - ln(2D))"
_LOG_FAR_TAIL = "log1p(-exp(_tails.log_upper) / 2)"

_LOG_SF = _case_by_distribution(
    extreme="-exp(_z)",
    logistic=f"-{_softplus('_z')}",
    normal=f"if(_z > 0, {_LOG_NEAR_TAIL}, {_LOG_FAR_TAIL})",
    gamma="_tails.log_upper",
    competing="-exp(_z_both)",
    mixture=f"least({_log_add_exp('_log_p - exp(_z)', '_log_q - exp(_z2)')}, 0D)",
)
_LOG_CDF = _case_by_distribution(
    extreme=_extreme_value_log_cdf("_z"),
    logistic=f"-{_softplus('-_z')}",
    normal=f"if(_z > 0, {_LOG_FAR_TAIL}, {_LOG_NEAR_TAIL})",
    gamma="_tails.log_lower",
    competing=_extreme_value_log_cdf("_z_both"),
    mixture=_log_add_exp(
        f"_log_p + {_extreme_value_log_cdf('_z')}",
        f"_log_q + {_extreme_value_log_cdf('_z2')}",
    ),
)
_LOG_HAZARD = _case_by_distribution(
    extreme="_log_h1",
    logistic="log_cdf + _log_dz",
    normal="_log_dz - (_z * _z + ln(2 * pi())) / 2 - log_sf",
    gamma="_tails.log_kernel - ln(_x) - log_sf",
    competing=_log_add_exp("_log_h1", "_log_h2"),
    mixture=_log_add_exp(
        f"_log_h1 - {_softplus('-_odds')}", f"_log_h2 - {_softplus('_odds')}"
    ),
)

# Density and hazard at or below the threshold (the earliest possible failure age). Null represents infinity.
_AT_THRESHOLD = """CASE WHEN _x < 0 THEN 0D
                        WHEN _shape = 'Exponential' THEN rate
                        WHEN least(beta, beta_2) < 1 THEN NULL
                        ELSE if(beta = 1, coalesce(proportion, 1D) / alpha, 0D)
                           + if(beta_2 = 1, coalesce(1 - proportion, 1D) / alpha_2, 0D) END"""

_RESULT_STEPS = (
    {
        "log_sf": f"if(_can_fail, {_LOG_SF}, 0D)",
        "log_cdf": f"if(_can_fail, {_LOG_CDF}, -{INFINITY})",
    },
    {"_log_hazard": _LOG_HAZARD},
    {
        "pdf": f"if(_can_fail, exp(_log_hazard + log_sf), {_AT_THRESHOLD})",
        "cdf": "abs(expm1(log_sf))",
        "sf": "exp(log_sf)",
        "hazard": f"if(_can_fail, least(exp(_log_hazard), {double(sys.float_info.max)}), {_AT_THRESHOLD})",
    },
)


def _gamma_tails(shape: pd.Series, x: pd.Series) -> pd.DataFrame:
    tails = np.zeros((len(_TAIL_COLUMNS), len(x)))
    is_positive = (x > 0).to_numpy()
    tails[:, is_positive] = log_gamma_tails(
        shape.to_numpy()[is_positive], x.to_numpy()[is_positive]
    )
    return pd.DataFrame(dict(zip(_TAIL_COLUMNS, tails)))


def _apply_column_steps(df: DataFrame, steps: tuple[dict[str, str], ...]) -> DataFrame:
    for step in steps:
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in step.items()))
    return df


def evaluate_distributions(fits_df: DataFrame) -> DataFrame:
    """Add ``pdf``, ``cdf``, ``sf``, ``hazard``, ``log_cdf`` and ``log_sf`` for each row's fit at its ``age``."""
    tails_udf = F.pandas_udf(
        _gamma_tails, ", ".join(f"{name} double" for name in _TAIL_COLUMNS)
    )
    df = _apply_column_steps(fits_df, _TRANSFORM_STEPS).withColumn(
        "_tails", tails_udf(*map(F.expr, _GAMMA_ARGUMENTS))
    )
    result_columns = ("pdf", "cdf", "sf", "hazard", "log_cdf", "log_sf")
    return _apply_column_steps(df, _RESULT_STEPS).select(
        *fits_df.columns, *result_columns
    )
