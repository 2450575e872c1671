"""Convergence tolerances for iterative solvers, and a damped Newton optimiser for low-dimensional likelihoods."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

_FINITE_DIFF_STEP = 1e-4
_DAMPING_FACTORS = np.geomspace(1e-10, 1e6, 17)
_MAX_STEP_SIZE = 3.0


def iter_tolerances(n_steps: int = 200) -> Iterator[float]:
    """Yield the relative tolerance for each solver iteration, then raise so that non-convergence is never silent.

    The tolerance is relaxed gradually, as rounding error can keep an ill-conditioned problem from meeting the first.
    """
    yield from np.geomspace(1e-13, 1e-8, n_steps)
    raise ArithmeticError(f"A life model did not converge within {n_steps} steps.")


def maximize(
    objective: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    upper: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a local maximum from each row of ``start``, bounded above by ``upper``. Return the points and their values.

    ``objective`` maps ``(trial, row, parameter)`` to ``(trial, row)``. It should be a mean log-likelihood that varies
    on a scale of about 1 in every parameter. Each iteration uses the best of several damping factors (Levenberg, 1944).
    """

    def evaluate(points: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.nan_to_num(
                objective(points), nan=-1e200, neginf=-1e200, posinf=-1e200
            )

    point, rows = start, np.arange(len(start))
    for tolerance in iter_tolerances(1_000):
        value, gradient, hessian = _estimate_derivatives(evaluate, point)
        is_free = (point < upper) | (gradient < 0)
        eigvals, eigvecs = np.linalg.eigh(
            hessian * is_free[:, :, None] * is_free[:, None, :]
        )
        eig_steps = np.einsum("rij,ri->rj", eigvecs, gradient * is_free) / (
            np.abs(eigvals) + _DAMPING_FACTORS[:, None, None]
        )
        steps = np.einsum("rij,drj->dri", eigvecs, eig_steps)
        steps /= np.maximum(
            np.abs(steps).max(axis=2, keepdims=True) / _MAX_STEP_SIZE, 1
        )
        trials = np.concatenate([point[None], np.minimum(point + steps, upper)])
        values = evaluate(trials)
        point = trials[values.argmax(axis=0), rows]
        best_value = values.max(axis=0)
        if (best_value - value <= tolerance * np.maximum(np.abs(value), 1)).all():
            return point, best_value


def _estimate_derivatives(
    evaluate: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the value, gradient and Hessian, using central differences along each axis and each sum of two axes."""
    n = point.shape[1]
    i, j = np.triu_indices(n, 1)
    directions = np.vstack([np.eye(n), np.eye(n)[i] + np.eye(n)[j]])
    stencil_values = evaluate(
        point
        + _FINITE_DIFF_STEP * np.vstack([np.zeros(n), directions, -directions])[:, None]
    )
    value, (forward, backward) = stencil_values[0], np.split(stencil_values[1:], 2)
    curvatures = ((forward + backward - 2 * value) / _FINITE_DIFF_STEP**2).T
    hessian = np.eye(n) * curvatures[:, :n, None]
    hessian[:, i, j] = hessian[:, j, i] = (
        curvatures[:, n:] - curvatures[:, i] - curvatures[:, j]
    ) / 2
    return value, (forward - backward)[:n].T / (2 * _FINITE_DIFF_STEP), hessian
