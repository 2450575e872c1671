"""Maximum-likelihood solvers for the life distributions that have no closed form.

The input is a frequency table (distinct lifetimes in ascending order, with their counts), so the cost does not grow
with fleet size. Each solver is vectorised over the rows of its input, one problem per row, so that candidate
thresholds and starting points can be evaluated in a single batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wearline.functions.newton import maximize, iter_tolerances
from wearline.functions.special import log_minus_digamma, stirling_error

# Minimum gap between a threshold and the shortest lifetime, where the likelihood may be unbounded.
THRESHOLD_MARGIN = 1e-4

# Upper bound on the shape of a composite model's components, which prevents degenerate fits on tied lifetimes.
SHAPE_LIMIT = 100.0

# Expectation-maximisation (EM) iterations that warm-start a composite fit before Newton's method refines it.
_WARM_UP_STEPS = 40

# Maximum batch size (thresholds times lifetimes) in the threshold search, to bound memory usage.
_MAX_CELLS = 1_000_000

# Initial splits for a composite fit: engines below each lifetime quantile are assigned to the first failure mode.
_STARTING_CUTS = (0.05, 0.25, 0.5, 0.75, 0.95)

# Parameters (one column vector each), the log density at every value, and its derivative with respect to the value.
Solution = tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]
Solver = Callable[[np.ndarray, np.ndarray], Solution]


def _weighted_mean(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (values * weights).sum(axis=-1, keepdims=True) / weights.sum(
        axis=-1, keepdims=True
    )


def _weighted_std(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.sqrt(
        _weighted_mean((values - _weighted_mean(values, weights)) ** 2, weights)
    )


def _fit_extreme_value(
    y: np.ndarray,
    failed: np.ndarray,
    exposed: np.ndarray,
    slope: np.ndarray,
    max_slope: float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the location and slope (1 / scale) of a smallest-extreme-value model by Newton's method from ``slope``.

    At each ``y``, ``failed`` of the ``exposed`` engines fail and the rest are censored.
    """
    centre = _weighted_mean(y, failed)
    low = np.zeros_like(slope)
    high = np.full_like(slope, np.inf)
    log_exposed = np.log(exposed)
    for tolerance in iter_tolerances():
        # Given the slope, the optimal location has a closed form, so only the root of one decreasing score is needed.
        exponent = slope * (y - centre) + log_exposed
        max_exponent = exponent.max(axis=-1, keepdims=True)
        weights = np.exp(exponent - max_exponent)
        location = (
            centre
            + (
                max_exponent
                + np.log(weights.sum(axis=-1) / failed.sum(axis=-1))[..., None]
            )
            / slope
        )
        score = 1 / slope - _weighted_mean(y - centre, weights)
        low = np.where(score > 0, slope, low)
        high = np.where(score < 0, slope, high)
        next_slope = slope + score / (slope**-2 + _weighted_std(y, weights) ** 2)
        in_bracket = (next_slope >= low) & (next_slope <= high) & (next_slope > 0)
        next_slope = np.minimum(
            np.where(in_bracket, next_slope, (low + high) / 2), max_slope
        )
        if np.allclose(next_slope, slope, rtol=10 * tolerance, atol=0):
            break
        slope = next_slope
    return location, slope


def _fit_gumbel(x: np.ndarray, counts: np.ndarray) -> Solution:
    location, slope = _fit_extreme_value(
        x, counts, counts, 1.28 / _weighted_std(x, counts)
    )
    z = slope * (x - location)
    return (
        {"mu": location, "sigma": 1 / slope},
        np.log(slope) + z - np.exp(z),
        -slope * np.expm1(z),
    )


def _fit_normal(x: np.ndarray, counts: np.ndarray) -> Solution:
    mu = _weighted_mean(x, counts)
    sigma = _weighted_std(x, counts)
    z = (x - mu) / sigma
    return (
        {"mu": mu, "sigma": sigma},
        -np.log(sigma * np.sqrt(2 * np.pi)) - z * z / 2,
        -z / sigma,
    )


def _fit_logistic(x: np.ndarray, counts: np.ndarray) -> Solution:
    """Fit a logistic model by damped Newton steps on ``z = slope * u - shift``, where the log-likelihood is concave."""
    mean = _weighted_mean(x, counts)
    std = _weighted_std(x, counts)
    u = (x - mean) / std

    def log_density(slope: np.ndarray, shift: np.ndarray) -> np.ndarray:
        abs_z = np.abs(slope * u - shift)
        return np.log(slope / std) - abs_z - 2 * np.log1p(np.exp(-abs_z))

    slope, shift = np.full_like(mean, np.pi / np.sqrt(3)), np.zeros_like(mean)
    for tolerance in iter_tolerances():
        # Negated first and second derivatives of the log density in z. Centring on the pivot decouples the two steps.
        gradient = np.tanh((slope * u - shift) / 2)
        curvature = (1 - gradient * gradient) / 2
        pivot = _weighted_mean(u, curvature * counts)
        slope_step = (1 / slope - _weighted_mean(gradient * (u - pivot), counts)) / (
            slope**-2 + _weighted_mean(curvature * (u - pivot) ** 2, counts)
        )
        shift_step = (
            _weighted_mean(gradient, counts) / _weighted_mean(curvature, counts)
            + pivot * slope_step
        )
        if (np.hypot(slope_step, shift_step) < 10 * tolerance * slope).all():
            break
        # Line search: cap the step to keep the slope positive, then halve it until the likelihood does not decrease.
        loglik = _weighted_mean(log_density(slope, shift), counts)
        step_size = 1 / np.maximum(1, -2 * slope_step / slope)
        for search_tolerance in iter_tolerances():
            trial = _weighted_mean(
                log_density(
                    slope + step_size * slope_step, shift + step_size * shift_step
                ),
                counts,
            )
            is_worse = trial < loglik - 10 * search_tolerance
            if not is_worse.any():
                break
            step_size = np.where(is_worse, step_size / 2, step_size)
        slope, shift = slope + step_size * slope_step, shift + step_size * shift_step
    sigma = std / slope
    return (
        {"mu": mean + shift * sigma, "sigma": sigma},
        log_density(slope, shift),
        -gradient / sigma,
    )


def _make_log_solver(solver: Solver, as_scale_and_shape: bool) -> Solver:
    """Return a solver for a variable whose logarithm follows the distribution that ``solver`` fits."""

    def solve(x: np.ndarray, counts: np.ndarray) -> Solution:
        params, log_density, derivative = solver(np.log(x), counts)
        if as_scale_and_shape:
            params = {"alpha": np.exp(params["mu"]), "beta": 1 / params["sigma"]}
        return params, log_density - np.log(x), (derivative - 1) / x

    return solve


def _fit_gamma(x: np.ndarray, counts: np.ndarray) -> Solution:
    """Fit a gamma model, solving ``ln(beta) - digamma(beta) = ln(mean x) - mean(ln x)`` by fixed-point iteration."""
    mean = _weighted_mean(x, counts)
    deviance = x / mean - 1 - np.log(x / mean)
    target = _weighted_mean(deviance, counts)
    beta = 0.5 / target
    for tolerance in iter_tolerances():
        correction = log_minus_digamma(beta) / target
        beta = beta * correction
        if np.allclose(correction, 1, rtol=tolerance, atol=0):
            break
    log_density = (
        np.log(beta / (2 * np.pi)) / 2
        - stirling_error(beta)
        - beta * deviance
        - np.log(x)
    )
    return (
        {"alpha": mean / beta, "beta": beta},
        log_density,
        (beta * (1 - x / mean) - 1) / x,
    )


_SOLVERS: dict[str, Solver] = {
    "Gumbel": _fit_gumbel,
    "Gamma": _fit_gamma,
    "Weibull": _make_log_solver(_fit_gumbel, as_scale_and_shape=True),
    "Loglogistic": _make_log_solver(_fit_logistic, as_scale_and_shape=True),
    "Lognormal": _make_log_solver(_fit_normal, as_scale_and_shape=False),
}


def _select_best_fit(
    params: dict[str, np.ndarray], loglik: np.ndarray
) -> dict[str, float]:
    best_row = np.nanargmax(loglik)
    return {name: float(values[best_row, 0]) for name, values in params.items()} | {
        "loglik": float(loglik[best_row])
    }


def _fit_without_threshold(
    solver: Solver, lives: np.ndarray, counts: np.ndarray
) -> dict[str, float]:
    params, log_density, _ = solver(lives[None], counts)
    return _select_best_fit(params, log_density @ counts)


def _fit_with_threshold(
    solver: Solver, lives: np.ndarray, counts: np.ndarray
) -> dict[str, float]:
    """Fit the threshold by profile likelihood, comparing both bounds with every local maximum from a grid search."""

    def bracket_maxima(thresholds: np.ndarray) -> list[np.ndarray]:
        batches = np.array_split(
            thresholds,
            min(len(thresholds), len(thresholds) * len(lives) // _MAX_CELLS + 1),
        )
        is_increasing = np.concatenate(
            [
                solver(lives - batch[:, None], counts)[2] @ counts < 0
                for batch in batches
            ]
        )
        return [
            thresholds[i : i + 2]
            for i in np.flatnonzero(is_increasing[:-1] & ~is_increasing[1:])
        ]

    candidates = [0.0, lives[0] - THRESHOLD_MARGIN]
    for bracket in bracket_maxima(
        lives[0] - np.geomspace(lives[0], THRESHOLD_MARGIN, 96)
    ):
        while bracket[1] - bracket[0] > 1e-11 * lives[0] and (
            refined := bracket_maxima(np.linspace(*bracket, 17))
        ):
            bracket = refined[0]
        candidates.append(bracket.mean())
    fits = [
        _fit_without_threshold(solver, lives - gamma, counts) | {"gamma": float(gamma)}
        for gamma in candidates
    ]
    return max(fits, key=lambda fit: fit["loglik"])


def _initial_mode_assignments(counts: np.ndarray) -> np.ndarray:
    """Return initial EM responsibilities for two modes, splitting the shortest or middle lifetimes from the rest."""
    n = counts.sum()
    n_below = counts.cumsum() - counts

    def fraction_below(quantile: float) -> np.ndarray:
        return np.clip(
            np.clip(np.floor(quantile * n), 1, n - 1) - n_below, 0, counts
        ) / np.maximum(counts, 1)

    interquartile = 0.1 + 0.8 * (fraction_below(0.75) - fraction_below(0.25))
    first_mode = np.array([*map(fraction_below, _STARTING_CUTS), interquartile])
    return np.stack([first_mode, 1 - first_mode])


def fit_two_modes(
    ages: np.ndarray,
    failed: np.ndarray,
    censored: np.ndarray,
    base_fit: dict[str, float],
    competing: bool,
) -> dict[str, float]:
    """Fit two Weibull failure modes when the mode of each failure is unknown. ``base_fit`` is the single-mode fit.

    In a mixture an engine is exposed to its own mode only; under competing risks it is exposed to both.
    ``censored`` counts the engines that are right-censored (still running) at each age.
    """
    y = np.log(ages)
    max_shape = max(SHAPE_LIMIT, base_fit["beta"])
    n_failed = failed.sum()

    def log_terms(
        log_alpha: np.ndarray, beta: np.ndarray, log_weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log of each mode's contribution to the density and to the survival function."""
        z = np.minimum(beta * (y - log_alpha), 300)
        log_survival = -np.exp(z) - (np.exp(z[::-1]) if competing else -log_weight)
        return np.log(beta) + z - y + log_survival, log_survival - competing * np.log(2)

    def unpack_params(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack optimiser points: each mode's shift from the base fit, each log shape, and mode 1's log odds."""
        shift, log_beta, (log_odds,) = np.split(
            np.moveaxis(points, -1, 0)[..., None], [2, 4]
        )
        beta = np.exp(log_beta)
        return (
            np.log(base_fit["alpha"]) + shift / beta,
            beta,
            -np.logaddexp(0, [-log_odds, log_odds]),
        )

    def mean_loglik(points: np.ndarray) -> np.ndarray:
        log_densities, log_survivals = log_terms(*unpack_params(points))
        return (
            np.logaddexp(*log_densities) @ failed
            + np.logaddexp(*log_survivals) @ censored
        ) / n_failed

    failed_resp = censored_resp = _initial_mode_assignments(failed)
    beta = np.full((*failed_resp.shape[:2], 1), base_fit["beta"])
    for step in range(_WARM_UP_STEPS):
        mode_failed = np.maximum(failed_resp, 1e-300) * failed
        mode_counts = mode_failed + censored_resp * censored
        exposed = failed + censored if competing else np.maximum(mode_counts, 1e-300)
        log_alpha, beta = _fit_extreme_value(y, mode_failed, exposed, beta, max_shape)
        log_weight = np.log(
            mode_counts.sum(axis=-1, keepdims=True) / (n_failed + censored.sum())
        )
        if step == 0:
            log_weight[:, _STARTING_CUTS.index(0.5)] = np.log(0.5)
        failed_resp, censored_resp = (
            np.exp(t - np.logaddexp(*t)) for t in log_terms(log_alpha, beta, log_weight)
        )

    x0 = np.hstack(
        [
            *(beta * (log_alpha - np.log(base_fit["alpha"]))),
            *np.log(beta),
            log_weight[0] - log_weight[1],
        ]
    )
    points, values = maximize(
        mean_loglik,
        x0,
        np.array([np.inf, np.inf, np.log(max_shape), np.log(max_shape), np.inf]),
    )
    if values.max() * n_failed <= base_fit["loglik"]:
        alpha = base_fit["alpha"] * (2 ** (1 / base_fit["beta"]) if competing else 1)
        first = second = alpha, base_fit["beta"], 0.5
    else:
        log_alpha, beta, log_weight = np.squeeze(unpack_params(points[values.argmax()]))
        first, second = sorted(
            zip(
                np.exp(np.minimum(log_alpha, 700)),
                np.minimum(beta, max_shape),
                np.exp(log_weight),
            )
        )
    return {
        "alpha": first[0],
        "beta": first[1],
        "alpha_2": second[0],
        "beta_2": second[1],
        "proportion": None if competing else first[2],
        "loglik": max(values.max() * n_failed, base_fit["loglik"]),
    }


def fit_family(family: str, lives: np.ndarray, counts: np.ndarray) -> dict[str, float]:
    """Fit a distribution family and return its parameters and ``loglik``. Requires at least two distinct lifetimes."""
    distribution, variant = family.split("_")
    if variant == "3P":
        return _fit_with_threshold(_SOLVERS[distribution], lives, counts)
    fit = _fit_without_threshold(_SOLVERS[distribution], lives, counts)
    if variant in ("Mixture", "CR"):
        return fit_two_modes(
            lives, counts, np.zeros_like(counts), fit, competing=variant == "CR"
        )
    # Every engine failed, so the maximum-likelihood estimate of the defective proportion is 1.
    return fit | {"proportion": 1.0} if variant == "DS" else fit
