"""Brute-force reference implementations of the library's computations, based on the textbook definitions."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

_LAGUERRE_NODES, _LAGUERRE_WEIGHTS = np.polynomial.laguerre.laggauss(150)


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_engine_histories(rows):
    """Return each engine's readings in cycle order, keeping the latest reading per cycle."""
    latest_per_cycle = {
        (row["engine_id"], row["cycle_no"]): row
        for row in sorted(rows, key=lambda row: row["reading_id"])
    }
    histories = defaultdict(list)
    for key in sorted(latest_per_cycle):
        histories[key[0]].append(latest_per_cycle[key])
    return dict(histories)


def lifetimes(rows):
    return sorted(
        history[-1]["cycle_no"] for history in get_engine_histories(rows).values()
    )


def _weibull(x, alpha, beta):
    log_power = beta * math.log(x / alpha)
    power = math.exp(min(log_power, 700))
    return math.log(beta / x) + log_power - power, -math.expm1(-power), math.exp(-power)


def _normal(x, mu, sigma):
    z = (x - mu) / sigma / math.sqrt(2)
    return (
        -z * z - math.log(sigma * math.sqrt(2 * math.pi)),
        math.erfc(-z) / 2,
        math.erfc(z) / 2,
    )


def _gamma(x, alpha, beta):
    z = x / alpha
    log_density = (beta - 1) * math.log(z) - z - math.lgamma(beta)
    if z < beta + 5 * math.sqrt(beta):
        cdf = (
            math.exp(log_density)
            * np.cumprod(z / (beta + np.arange(200 + 20 * int(math.sqrt(beta))))).sum()
        )
        return log_density - math.log(alpha), cdf, 1 - cdf
    sf = (
        math.exp(log_density)
        * _LAGUERRE_WEIGHTS
        @ (1 + _LAGUERRE_NODES / z) ** (beta - 1)
    )
    return log_density - math.log(alpha), 1 - sf, sf


def evaluate_life_distribution(fit, age):
    """Return the log density, CDF and survival probability at ``age`` for a dict of fitted parameters."""
    x = age - (fit.get("gamma") or 0)
    match fit["family"].split("_"):
        case "Normal", _:
            return _normal(age, fit["mu"], fit["sigma"])
        case "Gumbel", _:
            z = (age - fit["mu"]) / fit["sigma"]
            power = math.exp(min(z, 700))
            return (
                z - power - math.log(fit["sigma"]),
                -math.expm1(-power),
                math.exp(-power),
            )
        case "Exponential", _ if x >= 0:
            return (
                math.log(fit["rate"]) - fit["rate"] * x,
                -math.expm1(-fit["rate"] * x),
                math.exp(-fit["rate"] * x),
            )
        case _ if x <= 0:
            return -math.inf, 0.0, 1.0
        case "Lognormal", _:
            log_density, cdf, sf = _normal(math.log(x), fit["mu"], fit["sigma"])
            return log_density - math.log(x), cdf, sf
        case "Gamma", _:
            return _gamma(x, fit["alpha"], fit["beta"])
        case "Loglogistic", _:
            odds = (x / fit["alpha"]) ** fit["beta"]
            return (
                math.log(fit["beta"] / x * odds / (1 + odds) ** 2),
                odds / (1 + odds),
                1 / (1 + odds),
            )
        case _, "DS":
            (log_density, cdf, sf), proportion = (
                _weibull(x, fit["alpha"], fit["beta"]),
                fit["proportion"],
            )
            return (
                log_density + math.log(proportion),
                proportion * cdf,
                1 - proportion + proportion * sf,
            )
        case _, "Mixture" | "CR" as variant:
            first = _weibull(x, fit["alpha"], fit["beta"])
            second = _weibull(x, fit["alpha_2"], fit["beta_2"])
            if variant == "CR":
                density = (
                    math.exp(first[0]) * second[2] + math.exp(second[0]) * first[2]
                )
                cdf = first[1] + first[2] * second[1]
                sf = first[2] * second[2]
            else:
                weights = np.array([fit["proportion"], 1 - fit["proportion"]])
                density, cdf, sf = weights @ [
                    (math.exp(component[0]), *component[1:])
                    for component in (first, second)
                ]
            return math.log(density) if density else -math.inf, cdf, sf
    return _weibull(x, fit["alpha"], fit["beta"])


def loglik(fit, failure_ages):
    return math.fsum(evaluate_life_distribution(fit, age)[0] for age in failure_ages)


def aicc(fit, n, k):
    return (
        2 * k - 2 * fit["loglik"] + 2 * k * (k + 1) / (n - k - 1) if n > k + 1 else None
    )


def anderson_darling(fit, failure_ages):
    n, total = len(failure_ages), 0
    for i, age in enumerate(sorted(failure_ages), start=1):
        _, cdf, sf = evaluate_life_distribution(fit, age)
        total += (2 * i - 1) * math.log(cdf) + (2 * n + 1 - 2 * i) * math.log(sf)
    return -n - total / n


def compute_cost_curve(fit, max_lifetime, preventive_cost=1e4, failure_cost=1e5):
    """Return the positive grid ages with their expected time in service and cost per cycle."""
    ages = np.linspace(0, max_lifetime + 50, 4000)
    sf = np.array([evaluate_life_distribution(fit, age)[2] for age in ages])
    service_times = np.cumsum((sf[1:] + sf[:-1]) / 2 * np.diff(ages))
    return (
        ages[1:],
        service_times,
        (preventive_cost * sf[1:] + failure_cost * (1 - sf[1:])) / service_times,
    )


def find_optimal_replacement_age(fit, max_lifetime, *cost_args):
    ages, _, costs = compute_cost_curve(fit, max_lifetime, *cost_args)
    return round(ages[costs.argmin()], 2), round(costs.min(), 2)


def get_latest_window(history, length=50):
    return [history[0]] * (length - len(history)) + history[-length:]


def _affine(network, layer, inputs):
    bias = np.array(network[f"b_{layer}"])
    return inputs @ np.reshape(network[f"w_{layer}"], (len(bias), -1)).T + bias


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -700, 700)))


def compute_network_output(network, window, masks=(1, 1)):
    """Run a single-layer LSTM forward pass over a list of readings, optionally applying dropout masks."""
    bias = np.array(network["b_gates"])
    w_input, w_hidden = (
        np.reshape(network[name], (len(bias), -1)) for name in ("w_input", "w_hidden")
    )
    hidden = cell = np.zeros(len(bias) // 4)
    for reading in window:
        raw = np.array([reading[name] for name in network["feature_names"]], float)
        x = np.where(
            np.isfinite(raw), (raw - network["input_mean"]) / network["input_scale"], 0
        )
        i, f, g, o = np.split(w_input @ x + w_hidden @ hidden + bias, 4)
        cell = _sigmoid(f) * cell + _sigmoid(i) * np.tanh(g)
        hidden = _sigmoid(o) * np.tanh(cell)
    dense1 = np.maximum(_affine(network, "dense1", hidden * masks[0]), 0)
    dense2 = np.maximum(_affine(network, "dense2", dense1 * masks[1]), 0)
    return _affine(network, "out", dense2).T[0]


def networks(data_dir, kind):
    return [
        {
            name: np.array(value) if name[:2] in ("w_", "b_") else value
            for name, value in row.items()
        }
        for row in table(data_dir, "networks")
        if row["network_kind"] == kind
    ]


def compute_mean_rul_label(data_dir):
    histories = get_engine_histories(table(data_dir, "train_cycles")).values()
    return np.mean(
        [
            min(history[-1]["cycle_no"] - row["cycle_no"], 125)
            for history in histories
            for row in history
        ]
    )


def rmse(actual, predicted):
    return math.sqrt(np.mean(np.square(np.subtract(actual, predicted))))
