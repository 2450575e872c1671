"""Test shallow forest optimizations and parity with MLlib's random forest for the same seed."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx
from wearline.functions.draws import poisson_draws
from wearline.models import forest_levels
from wearline.operators.readings import CYCLE_KEY


def readings(spark, n_rows):
    """Generate synthetic rows with degradation, noise, discrete, sparse, duplicated discrete and constant features."""
    noise_exprs = [f"pmod(xxhash64(id, {salt}), 100003) / 100003" for salt in range(3)]
    discrete_expr = "double(id % 150 DIV 40 - 1)"
    features_sql = f"id % 150 / 50 + {noise_exprs[0]}, {noise_exprs[1]} - 0.5, {discrete_expr}, greatest({noise_exprs[2]} - 0.8, 0), {discrete_expr}, 1D"
    return spark.range(n_rows).selectExpr(
        "id DIV 150 AS engine_id",
        "int(id % 150 + 1) AS cycle_no",
        "int(least(149 - id % 150, 125) - id % 2) AS rul",
        f"array({features_sql}) AS features",
    )


def collect_predictions(scored_df):
    return sorted(scored_df.select(*CYCLE_KEY, "predicted_rul").collect())


@pytest.mark.parametrize(("seed", "n"), [(43, 1), (-7, 5_000), (2**40 + 1, 400_000)])
def test_vectorized_poisson_draws_match_sequential_sampling(spark, seed, n):
    jvm_sampler = spark._jvm.org.apache.commons.math3.distribution.PoissonDistribution(
        1.0
    )
    jvm_sampler.reseedRandomGenerator(seed)
    expected = np.array(
        spark._jvm.java.util.Arrays.toString(jvm_sampler.sample(n))[1:-1].split(","),
        int,
    )
    assert np.array_equal(poisson_draws(seed, n), expected)


@pytest.mark.parametrize(
    "labels", [[0, 1, 125], [-127, 3, 127], [0.5, 7.25, -1.0], [128, -4_000, 2**20]]
)
def test_packed_histogram_sums_are_flushed_before_overflow(monkeypatch, labels):
    rng, n_rows = np.random.default_rng(0), 30
    bins = rng.integers(4, size=(2, n_rows), dtype=np.uint8)
    weights = rng.integers(3, size=n_rows, dtype=np.uint8)
    labels = rng.choice(labels, n_rows).astype(float)
    input_batch = pa.record_batch(
        {
            "bins": [bins.tobytes()],
            "weights": [weights.tobytes()],
            "labels": [labels.tobytes()],
        }
    )
    monkeypatch.setattr(forest_levels, "_PACKED_WEIGHT", 64)

    root = forest_levels._make_leaves(0, np.arange(1), 0.0)
    sums = np.zeros((3, 2, 1, 4))
    for output_batch in forest_levels._build_histograms(
        iter([input_batch] * 20), root, 0, (2, 4), {-1: np.array([[0]])}
    ):
        forest_levels._accumulate_histograms(
            sums, output_batch["histograms"][0].as_buffer()
        )
    expected = [
        [
            [20 * np.bincount(feature_bins, weights * labels**power, 4)]
            for feature_bins in bins
        ]
        for power in range(3)
    ]
    np.testing.assert_array_equal(sums, expected)
