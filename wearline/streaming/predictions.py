"""Streaming remaining useful life (RUL) predictions, and incremental error metrics for streamed model scores."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from wearline.defaults import SEQ_LEN
from wearline.functions.columns import clip_to_range
from wearline.models.sequence_scoring import for_each_group, score_segments
from wearline.operators.evaluation import with_actual_rul
from wearline.operators.readings import CYCLE_KEY
from wearline.operators.sequences import pad_windows
from wearline.sources.keyed_table import KeyedTable
from wearline.sources.schemas import FEATURES
from wearline.storage import Folder, checkpoint_dataframe, fingerprint
from wearline.streaming.live_table import (
    LiveTable,
    to_record_array,
    get_latest_per_cycle,
    stateful,
    deduplicate_map_side,
)

_READING_DTYPE = np.dtype(
    [("cycle_no", "<i4"), ("reading_id", "<i8"), ("values", "<f8", len(FEATURES))]
)

_SCORE_DTYPE = np.dtype([("cycle_no", "<i4"), ("score_id", "<i8"), ("error", "<f8")])

# Scores for each model and engine are stored in blocks of this many cycles, one state store row per block.
_BLOCK_CYCLES = 1_024

# Each term is ``mantissa * 2^exponent`` and contributes to the count or to the squared, absolute or signed error sum.
_TERM_KEY_SCHEMA = "model_id bigint, measure int, exponent int"
_METRICS_SCHEMA = (
    "model_id bigint, n_scores bigint, rmse double, mae double, bias double"
)


def build_sequence_scoring(
    telemetry: DataFrame, networks: DataFrame, folder: str
) -> LiveTable:
    """Build a live table of each network's clipped prediction for every engine's latest window.

    Only that window is kept as state, and an engine is rescored only when its window changes.
    Raises ``ValueError`` if ``folder`` was built with different networks.
    """
    Folder(telemetry.sparkSession, folder).claim("networks", fingerprint(networks))
    seq_len = (
        networks.selectExpr(f"max(coalesce(seq_len, {SEQ_LEN}))").first()[0] or SEQ_LEN
    )
    schema = "network_id bigint, engine_id bigint, cycle_no int, n_padded int, predicted_rul double"
    keys = ["network_id", "engine_id"]
    predictions = KeyedTable(
        telemetry.sparkSession,
        f"{folder}/predictions",
        schema,
        keys,
        bucket_by="engine_id",
    )

    def update_window(
        key: tuple[int], arrivals: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_bytes = bytes(state.get[0]) if state.exists else b""
        window = np.frombuffer(previous_bytes, _READING_DTYPE)
        for pdf in arrivals:
            window = _merge_into_window(window, pdf, seq_len)
        if window.tobytes() != previous_bytes:
            state.update((window.tobytes(),))
            yield pd.DataFrame(
                {
                    "engine_id": key,
                    "end_cycles": [window["cycle_no"][-1:]],
                    "readings": [list(window["values"])],
                }
            )

    @stateful
    def commit_batch(windows: DataFrame, batch_id: int) -> None:
        padded_windows = pad_windows(windows, seq_len)
        scores = for_each_group(
            networks, lambda group: score_segments(padded_windows, group, FEATURES)
        )
        predictions.upsert(
            scores.withColumn("predicted_rul", F.expr(clip_to_range("predicted_rul"))),
            batch_id,
        )

    readings = telemetry.select(
        *CYCLE_KEY, "reading_id", F.array(*FEATURES).alias("values")
    )
    changes = (
        deduplicate_map_side(
            readings, CYCLE_KEY, version="reading_id", highest=("cycle_no", seq_len)
        )
        .groupBy("engine_id")
        .applyInPandasWithState(
            update_window,
            outputStructType="engine_id bigint, end_cycles array<int>, readings array<array<double>>",
            stateStructType="window binary",
            outputMode="update",
            timeoutConf="NoTimeout",
        )
    )
    return LiveTable(folder, changes, commit_batch, predictions.read)


def _merge_into_window(
    window: np.ndarray, pdf: pd.DataFrame, seq_len: int
) -> np.ndarray:
    new_readings = np.rec.fromarrays(
        [pdf["cycle_no"], pdf["reading_id"], np.stack(pdf["values"])],
        dtype=_READING_DTYPE,
    )
    return get_latest_per_cycle(np.concatenate([window, new_readings]), "reading_id")[
        -seq_len:
    ]


def model_error(
    scores: DataFrame, engine_lifetimes: DataFrame, folder: str
) -> LiveTable:
    """Build a live table of RMSE, MAE and bias over each model's valid scores for failed engines.

    When a score arrives, its block's old sums are retracted from the model's totals and the new sums are added, so a
    micro-batch only has to read those totals. Totals are stored exactly, as integer multiples of powers of two, so a
    retraction leaves no rounding residue, however large the error was. Raises ``ValueError`` if ``folder`` was built
    with different lifetimes.
    """
    spark = scores.sparkSession
    keys = ["model_id", "measure", "exponent"]
    lifetimes = checkpoint_dataframe(engine_lifetimes)
    Folder(spark, folder).claim("lifetimes", fingerprint(lifetimes))
    totals = KeyedTable(
        spark, f"{folder}/totals", f"{_TERM_KEY_SCHEMA}, mantissa decimal(38)", keys
    )
    metrics = KeyedTable(spark, f"{folder}/model_error", _METRICS_SCHEMA, ["model_id"])

    @stateful
    def commit_batch(terms: DataFrame, batch_id: int) -> None:
        totals.upsert(
            totals.read()
            .union(terms)
            .groupBy(keys)
            .agg(F.sum("mantissa").alias("mantissa")),
            batch_id,
        )
        n, sum_sq, sum_abs, sum_signed = (
            f"sum(if(measure = {i}, mantissa * pow(2, exponent), 0))" for i in range(4)
        )
        updated_metrics = (
            totals.read()
            .groupBy("model_id")
            .agg(
                F.expr(f"bigint({n}) AS n_scores"),
                F.expr(f"sqrt(try_divide({sum_sq}, {n})) AS rmse"),
                F.expr(f"try_divide({sum_abs}, {n}) AS mae"),
                F.expr(f"try_divide({sum_signed}, {n}) AS bias"),
            )
        )
        metrics.upsert(updated_metrics, batch_id)

    errors = with_actual_rul(
        deduplicate_map_side(scores, ["model_id", *CYCLE_KEY], version="score_id"),
        lifetimes,
    ).selectExpr(
        "model_id",
        "engine_id",
        f"cycle_no DIV {_BLOCK_CYCLES} AS block_no",
        "cycle_no",
        "score_id",
        "actual_rul - double(predicted_rul) AS error",
    )
    changes = errors.groupBy(
        "model_id", "engine_id", "block_no"
    ).applyInPandasWithState(
        _update_error_terms,
        f"{_TERM_KEY_SCHEMA}, mantissa bigint",
        "scores binary",
        "update",
        "NoTimeout",
    )
    return LiveTable(
        folder, changes, commit_batch, lambda: metrics.read().where("n_scores > 0")
    )


def _update_error_terms(
    key: tuple[int, ...], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    def aggregate_errors(scores: np.ndarray) -> np.ndarray:
        errors = scores["error"][np.isfinite(scores["error"])]
        return np.array(
            [len(errors), *map(math.fsum, (errors * errors, np.abs(errors), errors))]
        )

    old_scores = new_scores = np.frombuffer(
        state.get[0] if state.exists else b"", _SCORE_DTYPE
    )
    for pdf in arrivals:
        new_scores = get_latest_per_cycle(
            np.concatenate([new_scores, to_record_array(pdf, _SCORE_DTYPE)]), "score_id"
        )
    state.update((new_scores.tobytes(),))
    fractions, exponents = np.frexp(
        np.concatenate([aggregate_errors(new_scores), -aggregate_errors(old_scores)])
    )
    terms = {
        "exponent": exponents - 53,
        "mantissa": np.ldexp(fractions, 53).astype(np.int64),
    }
    yield pd.DataFrame({"model_id": key[0], "measure": np.arange(8) % 4} | terms)
