"""Test scoring with supplied networks against a reference implementation that processes one reading at a time."""

import numpy as np
import pytest
from pytest import approx
from tests.brute_force import (
    get_engine_histories,
    get_latest_window,
    compute_network_output,
    networks,
    table,
)
from tests.comparing import collect_rows_by_key, run_sql
from wearline.plans import live
from wearline.sources.tables import load


def compute_latest_outputs(data_dir, network_kind):
    """Return the latest cycle and raw output for each network and in-service engine."""
    return {
        (network["network_id"], engine_id): (
            history[-1]["cycle_no"],
            compute_network_output(network, get_latest_window(history)),
        )
        for network in networks(data_dir, network_kind)
        for engine_id, history in get_engine_histories(
            table(data_dir, "test_cycles")
        ).items()
    }


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_final_streaming_scores_match_batch_scores(spark, data_dir):
    rows = collect_rows_by_key(
        live.stream_sequence_scoring(spark, data_dir, files_per_batch=1),
        "network_id",
        "engine_id",
    )
    expected = compute_latest_outputs(data_dir, "single")
    histories = get_engine_histories(table(data_dir, "test_cycles"))
    assert set(rows) == set(expected)
    for key, (cycle, output) in expected.items():
        assert rows[key][2:] == approx(
            (cycle, max(50 - len(histories[key[1]]), 0), np.clip(output, 0, 125)),
            abs=1e-6,
        )
