"""Schemas of the input tables."""

# The three operating settings and 21 sensors of a reading, in telemetry file column order.
FEATURES = tuple(
    "altitude mach_nr tra t2 t24 t30 t50 p2 p15 p30 nf nc epr ps30 phi nrf nrc "
    "bpr farb htbleed nf_dmd pcnfr_dmd w31 w32".split()
)

FEATURE_FIELDS = ", ".join(f"{feature} double" for feature in FEATURES)

_TELEMETRY_SCHEMA = f"reading_id bigint, fleet_id bigint, engine_id bigint, cycle_no int, flown_at timestamp, {FEATURE_FIELDS}"

TABLE_SCHEMAS = {
    "train_cycles": _TELEMETRY_SCHEMA,
    "test_cycles": _TELEMETRY_SCHEMA,
    "engine_truth": "engine_id bigint, true_rul int",
    "telemetry_lines": "line_id bigint, delivery_id bigint, file_kind string, raw_line string",
    "delivered_rul": "delivery_id bigint, file_text string",
    "fleets": "fleet_id bigint, fleet_name string, preventive_cost double, failure_cost double, remarks string",
    "scoring_models": (
        "model_id bigint, model_name string, seq_len int, hidden_size int, num_layers int, dropout double"
    ),
    "model_scores": "score_id bigint, model_id bigint, engine_id bigint, cycle_no int, predicted_rul float",
    "prediction_draws": (
        "engine_id bigint, cycle_no int, uq_method string, split_name string, draw_no int, predicted_rul float"
    ),
    "batch_losses": (
        "search_id bigint, seq_len int, hidden_size int, num_layers int, dropout double, "
        "epoch_no int, phase string, batch_no int, batch_rows int, mse float"
    ),
    "cdf_knots": "curve_id bigint, age_cycles double, failed_share double",
    # The last three columns are optional; without them, networks are single-layer with default settings.
    "networks": (
        "network_id bigint, network_kind string, "
        "feature_names array<string>, input_mean array<double>, input_scale array<double>, "
        "w_input array<float>, w_hidden array<float>, b_gates array<float>, "
        "w_dense1 array<float>, b_dense1 array<float>, w_dense2 array<float>, b_dense2 array<float>, "
        "w_out array<float>, b_out array<float>, "
        "upper_layers array<array<float>>, seq_len int, dropout double"
    ),
}
