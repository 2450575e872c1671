"""Maximum-likelihood fitting for right-censored lifetimes, where some engines are still running.

Like the other solvers, these take distinct ``ages`` in ascending order, with counts of ``failed`` and ``running``
engines at each age. A failure contributes its log density and a running engine its log survival probability.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wearline.functions.likelihood import THRESHOLD_MARGIN, fit_two_modes
from wearline.functions.newton import maximize
from wearline.functions.special import (
    log_gamma_tails,
    log_normal_survival,
    stirling_error,
)

# Log density and log survival functions of the standard distributions.
_EXTREME_VALUE = (lambda z: z - np.exp(z), lambda z: -np.exp(z))
_NORMAL = (lambda z: -(z * z + np.log(2 * np.pi)) / 2, log_normal_survival)
_LOGISTIC = (lambda z: z - 2 * np.logaddexp(0, z), lambda z: -np.logaddexp(0, z))

# Each family's standard distribution, and whether it applies to log-transformed ages.
_DISTRIBUTIONS = {
    "Gumbel": (_EXTREME_VALUE, False),
    "Normal": (_NORMAL, False),
    "Weibull": (_EXTREME_VALUE, True),
    "Lognormal": (_NORMAL, True),
    "Loglogistic": (_LOGISTIC, True),
    "Gamma": (None, True),
}

# Number of thresholds evaluated per batch, to bound memory usage.
_THRESHOLD_BATCH = 9


class _CensoredLikelihood:
    """A family's likelihood per threshold, parameterized by ``shift`` and ``log_slope`` (near 0 at the optimum)."""

    def __init__(
        self,
        shape: str,
        ages: np.ndarray,
        failed: np.ndarray,
        running: np.ndarray,
        thresholds: np.ndarray,
    ):
        self.shape, (self.law, self.of_logs) = shape, _DISTRIBUTIONS[shape]
        self.n_failed = failed.sum()
        x = ages - thresholds[:, None]
        # Survival is 1 up to the threshold, so engines censored at or before it do not affect the likelihood.
        running = np.where(x > 0, running, 0)
        x = np.where(x > 0, x, x[:, -1:])
        y = np.log(x) if self.of_logs else x
        self.centre = y @ failed[:, None] / self.n_failed
        weights = failed + running * (y > self.centre)
        variance = np.average(
            (y - self.centre) ** 2, axis=1, weights=weights, keepdims=True
        )
        self.spread = np.maximum(np.sqrt(variance), (y[:, -1:] - self.centre) / 6)
        u = (y - self.centre) / self.spread
        has_running = running.any(axis=0)
        self.failed = failed[failed > 0]
        self.u_failed = u[:, failed > 0]
        self.running = running[:, has_running]
        self.u_running = u[:, has_running]
        self.constant = -(np.log(self.spread) + self.of_logs * self.centre)[:, 0]

    def mean_loglik(self, points: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per failure. An optional third parameter is the log odds of being able to fail."""
        shift = points[..., :1]
        log_slope = points[..., 1:2]
        log_density, log_survival = self.law or _log_gamma_distribution(
            self.spread / np.exp(log_slope)
        )
        log_pdf = log_density(np.exp(log_slope) * self.u_failed - shift) + log_slope
        log_sf = log_survival(np.exp(log_slope) * self.u_running - shift)
        if points.shape[-1] == 3:
            log_p_susceptible = -np.logaddexp(0, -points[..., 2:])
            log_p_immune = -np.logaddexp(0, points[..., 2:])
            log_pdf = log_pdf + log_p_susceptible
            log_sf = np.logaddexp(log_sf + log_p_susceptible, log_p_immune)
        return (
            log_pdf @ self.failed + (log_sf * self.running).sum(axis=-1)
        ) / self.n_failed + self.constant

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        return maximize(self.mean_loglik, np.zeros((len(self.centre), 2)))

    def described(self, point: np.ndarray, mean_loglik: float) -> dict[str, float]:
        """Convert a solution for the first threshold to the family's conventional parameters and total ``loglik``."""
        sigma = self.spread.item(0) / np.exp(point[1])
        mu = self.centre.item(0) + point[0] * sigma
        if self.shape == "Gamma":
            params = {"alpha": np.exp(mu) * sigma**2, "beta": sigma**-2}
        elif self.shape in ("Weibull", "Loglogistic"):
            params = {"alpha": np.exp(mu), "beta": 1 / sigma}
        else:
            params = {"mu": mu, "sigma": sigma}
        return params | {"loglik": mean_loglik * self.n_failed}


def _log_gamma_distribution(sigma: np.ndarray) -> tuple[Callable, Callable]:
    """Return the log density and log survival functions of ``ln(x / mean) / sigma``.

    ``x`` is gamma-distributed with shape ``1 / sigma^2`` (Prentice, 1974).
    """
    shape = sigma**-2

    def log_density(z: np.ndarray) -> np.ndarray:
        return (
            -np.log(2 * np.pi) / 2
            - stirling_error(shape)
            - shape * (np.expm1(sigma * z) - sigma * z)
        )

    return (
        log_density,
        lambda z: log_gamma_tails(
            np.broadcast_to(shape, z.shape), shape * np.exp(sigma * z)
        )[2],
    )


def _find_best_threshold(
    profile_loglik: Callable[[np.ndarray], np.ndarray], min_lifetime: float
) -> float:
    """Grid-search the profile likelihood, more densely near the upper bound, and refine each local maximum."""
    upper_bound = min_lifetime - THRESHOLD_MARGIN
    tail_grid = (
        min_lifetime - np.geomspace(min_lifetime / 32, THRESHOLD_MARGIN, 22)[1:-1]
    )
    grid = np.concatenate([np.arange(32) * min_lifetime / 32, tail_grid, [upper_bound]])
    logliks = np.concatenate(
        [
            profile_loglik(batch)
            for batch in np.array_split(grid, len(grid) // _THRESHOLD_BATCH + 1)
        ]
    )
    candidates = {0.0: logliks[0], upper_bound: logliks[-1]}
    is_increasing = np.diff(logliks, prepend=-np.inf, append=-np.inf) > 0
    for best_idx in np.flatnonzero(is_increasing[:-1] & ~is_increasing[1:]):
        local_grid = grid
        for _ in range(8):
            local_grid = np.linspace(
                *local_grid.take([best_idx - 1, best_idx + 1], mode="clip"),
                _THRESHOLD_BATCH,
            )
            logliks = profile_loglik(local_grid)
            best_idx = logliks.argmax()
        # A local maximum must exceed the boundary values by more than rounding error.
        candidates.setdefault(float(local_grid[best_idx]), logliks[best_idx] - 1e-12)
    return max(candidates, key=candidates.get)


def fit_censored_family(
    family: str, ages: np.ndarray, failed: np.ndarray, running: np.ndarray
) -> dict[str, float]:
    """Fit one family and return its parameters and ``loglik``. Requires failures at two or more distinct ages."""
    (shape, variant), min_lifetime = family.split("_"), float(ages[failed > 0][0])
    if shape == "Exponential":
        threshold = (
            {"gamma": min_lifetime - THRESHOLD_MARGIN} if variant == "2P" else {}
        )
        rate = failed.sum() / (
            np.maximum(ages - threshold.get("gamma", 0), 0) @ (failed + running)
        )
        return threshold | {"rate": rate, "loglik": failed.sum() * (np.log(rate) - 1)}

    def profile_loglik(thresholds: np.ndarray) -> np.ndarray:
        return _CensoredLikelihood(shape, ages, failed, running, thresholds).solve()[1]

    threshold = (
        {"gamma": _find_best_threshold(profile_loglik, min_lifetime)}
        if variant == "3P"
        else {}
    )
    likelihood = _CensoredLikelihood(
        shape, ages, failed, running, np.array([threshold.get("gamma", 0.0)])
    )
    (point,), (loglik,) = likelihood.solve()
    base_fit = likelihood.described(point, loglik) | threshold
    if variant in ("Mixture", "CR"):
        return fit_two_modes(ages, failed, running, base_fit, competing=variant == "CR")
    if variant != "DS":
        return base_fit

    failure_log_odds = np.log(failed.sum() / (running.sum() + 1))
    points, logliks = maximize(
        likelihood.mean_loglik, np.array([[*point, 4], [0, 0, failure_log_odds]])
    )
    if logliks.max() <= loglik + 1e-12:
        return base_fit | {"proportion": 1.0}
    point = points[logliks.argmax()]
    return likelihood.described(point, logliks.max()) | {
        "proportion": 1 / (1 + np.exp(-point[2]))
    }
