"""Gamma and normal special functions that Spark SQL lacks. Tails are computed in log space to avoid underflow."""

from __future__ import annotations

import math

import numpy as np

_TOLERANCE = 1e-15


def stirling_error(shape: np.ndarray) -> np.ndarray:
    """Return ``ln Gamma(a)`` minus its Stirling approximation, avoiding cancellation for large ``a``."""
    values, inverse = np.unique(shape, return_inverse=True)
    direct = (
        np.array([math.lgamma(a) - (a - 0.5) * math.log(a) + a for a in values])
        - math.log(2 * math.pi) / 2
    )
    series = np.polyval([-1 / 1680, 1 / 1260, -1 / 360, 1 / 12], values**-2.0) / values
    return np.where(values < 30, direct, series)[inverse].reshape(np.shape(shape))


def log_minus_digamma(shape: np.ndarray) -> np.ndarray:
    """Return ``ln a - digamma(a)``, using the asymptotic series at ``a + 16`` and downward recurrence."""
    reciprocals = 1 / (shape[..., None] + np.arange(16))
    shifted = shape + 16
    series = (
        np.polyval([1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0], shifted**-2.0)
        + 0.5 / shifted
    )
    return series + (reciprocals - np.log1p(reciprocals)).sum(axis=-1)


def log_normal_survival(z: np.ndarray) -> np.ndarray:
    """Return ``ln(1 - Phi(z))``, using the asymptotic series for ``z > 30``, where ``erfc`` is close to underflow."""
    tail = (
        np.frompyfunc(math.erfc, 1, 1)(np.minimum(np.abs(z), 30) / math.sqrt(2)).astype(
            float
        )
        / 2
    )
    x = np.maximum(z, 30)
    series = (
        np.log(
            np.polyval([-945, 105, -15, 3, -1, 1], x**-2) / (x * math.sqrt(2 * math.pi))
        )
        - x * x / 2
    )
    return np.where(z > 30, series, np.where(z > 0, np.log(tail), np.log1p(-tail)))


def log_gamma_tails(
    shape: np.ndarray, x: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logs of ``x * pdf(x)``, the CDF and the survival function of a unit-scale gamma at ``x > 0``."""
    ratio = x / shape
    log_prefactor = (
        np.log(shape / (2 * np.pi)) / 2
        - stirling_error(shape)
        - shape * (ratio - 1 - np.log(ratio))
    )
    is_lower = x < shape + 1
    log_tail = log_prefactor.copy()
    log_tail[is_lower] += np.log(_lower_series(shape[is_lower], x[is_lower]))
    log_tail[~is_lower] += np.log(
        _upper_continued_fraction(shape[~is_lower], x[~is_lower])
    )
    log_complement = np.log1p(-np.exp(log_tail))
    return (
        log_prefactor,
        np.where(is_lower, log_tail, log_complement),
        np.where(is_lower, log_complement, log_tail),
    )


def _lower_series(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    total = term = 1 / shape
    k = 0
    while (term > total * _TOLERANCE).any():
        k += 1
        term = term * x / (shape + k)
        total = total + term
    return total


def _upper_continued_fraction(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate Legendre's continued fraction term by term using Steed's method."""
    total = term = quotient = 1 / (x + 1 - shape)
    k = 0
    while (np.abs(term) > total * _TOLERANCE).any():
        k += 1
        scaled_numerator = k * (k - shape) * quotient
        quotient = 1 / (x + 2 * k + 1 - shape - scaled_numerator)
        term = term * scaled_numerator * quotient
        total = total + term
    return total
