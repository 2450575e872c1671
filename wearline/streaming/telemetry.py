"""Live views of a telemetry stream: each engine's state, remaining-life labels and daily sensor statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from wearline.defaults import RUL_CAP
from wearline.functions.columns import (
    finite_or_null,
    string_array_literal,
    utc_date,
    variance,
)
from wearline.operators.profiling import unpivot_features
from wearline.operators.readings import (
    CYCLE_KEY,
    OBSERVATION_COLUMNS,
    replace_non_finite_with_null,
)
from wearline.partitioning import get_top_n_per_group
from wearline.sources.keyed_table import KeyedTable
from wearline.sources.schemas import FEATURES
from wearline.streaming.live_table import (
    LiveTable,
    to_record_array,
    get_latest_per_cycle,
    stateful,
    deduplicate_map_side,
)

_READING_KEY_DTYPE = np.dtype([("cycle_no", "<i4"), ("reading_id", "<i8")])

# Each engine's labels are written in chunks of this many cycles to avoid task skew.
_CYCLES_PER_CHUNK = 128

# PySpark buffers a fixed number of rows before sending them, so larger bundles would use more memory.
_LABELS_PER_BUNDLE = 8
_BATCHED_LABELS_SCHEMA = "engine_id array<bigint>, cycle_no array<int>, reading_id array<bigint>, rul array<int>"


def _create_upsert_table(
    updates_df: DataFrame, base_path: str, table_name: str, key_columns: list[str]
) -> LiveTable:
    table = KeyedTable(
        updates_df.sparkSession,
        f"{base_path}/{table_name}",
        updates_df.schema.toNullable().toDDL(),
        key_columns,
        key_columns[0],
    )
    return LiveTable(base_path, updates_df, stateful(table.upsert), table.read)


def engine_state(telemetry_df: DataFrame, base_path: str) -> LiveTable:
    """Maintain each engine's valid reading at its latest cycle. Late readings for older cycles never overwrite it."""
    latest_reading = F.max_by(
        F.struct(*OBSERVATION_COLUMNS), F.struct("cycle_no", "reading_id")
    ).alias("newest")
    updates_df = replace_non_finite_with_null(
        telemetry_df.groupBy("engine_id").agg(latest_reading).select("newest.*")
    )
    return _create_upsert_table(updates_df, base_path, "engine_state", ["engine_id"])


def rul_labels(
    telemetry_df: DataFrame, base_path: str, cap: int = RUL_CAP
) -> LiveTable:
    """Maintain a remaining useful life (RUL) label for every cycle seen so far.

    A higher cycle updates that engine's labels that are below the cap. Capped labels are final, so each engine's state
    holds only its uncapped cycles (at most ``cap``), and a micro-batch never reads stored labels. Rows for the same
    cycle are deduplicated by keeping the highest ``reading_id``, then the highest ``rul``.
    """
    spark = telemetry_df.sparkSession
    schema = "engine_id bigint, cycle_no int, reading_id bigint, rul int"
    rank_columns = ["reading_id", "rul"]
    labels_table = KeyedTable(
        spark,
        f"{base_path}/rul_labels",
        schema,
        CYCLE_KEY,
        "engine_id",
        ranked_by=rank_columns,
    )

    def assign_group_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Key cycles by engine, or by input partition if they are already capped within the batch and need no state."""
        for batch_pdf in batches:
            deduplicated_pdf = batch_pdf.groupby(list(CYCLE_KEY), as_index=False).max()
            is_uncapped = (
                deduplicated_pdf.groupby("engine_id").cycle_no.transform("max")
                - deduplicated_pdf.cycle_no
                < cap
            )
            yield deduplicated_pdf.assign(
                is_open=is_uncapped,
                owner=deduplicated_pdf.engine_id.where(
                    is_uncapped, TaskContext.get().partitionId()
                ),
            )

    def update_labels(
        key: tuple[bool, int], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        is_uncapped, engine_id = key
        for batch_pdf in batches:
            if not is_uncapped:
                yield _batch_labels(
                    **batch_pdf[[*CYCLE_KEY, "reading_id"]].assign(rul=cap)
                )
                continue
            previous_cycles = np.frombuffer(
                state.get[0] if state.exists else b"", _READING_KEY_DTYPE
            )
            cycles = get_latest_per_cycle(
                np.concatenate(
                    [previous_cycles, to_record_array(batch_pdf, _READING_KEY_DTYPE)]
                ),
                "reading_id",
            )
            rul = np.minimum(cycles["cycle_no"][-1] - cycles["cycle_no"], cap)
            state.update((cycles[rul < cap].tobytes(),))
            cycle_columns = {name: cycles[name] for name in _READING_KEY_DTYPE.names}
            yield _batch_labels(
                engine_id=np.full(len(cycles), engine_id), **cycle_columns, rul=rul
            )

    @stateful
    def upsert_labels(batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = labels_table.by_writer(
            batch_df, piece=f"cycle_no DIV {_CYCLES_PER_CHUNK}"
        )
        labels_table.upsert(
            get_top_n_per_group(
                partitioned_df, ["writer", *CYCLE_KEY], rank_columns
            ).drop("writer"),
            batch_id,
        )

    readings_df = telemetry_df.select(*CYCLE_KEY, "reading_id")
    keyed_df = readings_df.mapInPandas(
        assign_group_keys,
        f"{readings_df.schema.toDDL()}, is_open boolean, owner bigint",
    )
    grouped_readings = keyed_df.groupBy("is_open", "owner")
    batched_labels_df = grouped_readings.applyInPandasWithState(
        update_labels,
        _BATCHED_LABELS_SCHEMA,
        "open_cycles binary",
        "update",
        "NoTimeout",
    )
    updates_df = batched_labels_df.select(
        F.inline(F.arrays_zip(*batched_labels_df.columns))
    )
    return LiveTable(base_path, updates_df, upsert_labels, labels_table.read)


def _batch_labels(**columns: np.ndarray | pd.Series) -> pd.DataFrame:
    """Pack label columns into array columns with several labels per row.

    PySpark pads every row that a stateful function yields with an empty state row, which costs far more than a label.
    """
    column_values = [column.tolist() for column in columns.values()]
    offsets = range(0, len(column_values[0]), _LABELS_PER_BUNDLE)
    rows = [
        [values[offset : offset + _LABELS_PER_BUNDLE] for values in column_values]
        for offset in offsets
    ]
    return pd.DataFrame(rows, columns=list(columns), dtype=object)


def sensor_statistics(telemetry_df: DataFrame, base_path: str) -> LiveTable:
    """Maintain each feature's mean, standard deviation and missing count per UTC day, over deduplicated readings."""
    dated_df = telemetry_df.where("flown_at IS NOT NULL").selectExpr(
        "reading_id", f"{utc_date('flown_at')} AS flight_day", *FEATURES
    )
    deduplicated_df = deduplicate_map_side(
        dated_df, ["reading_id"], version="reading_id"
    ).dropDuplicates(["reading_id"])
    updates_df = (
        unpivot_features(deduplicated_df, FEATURES, "flight_day")
        .withColumn("value", F.expr(finite_or_null("value")))
        .groupBy("flight_day", "feature_no")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("count_if(value IS NULL) AS n_missing"),
            F.expr("avg(value) AS mean"),
            F.expr(f"sqrt({variance('value', 'samp')}) AS std"),
        )
        .selectExpr(
            "flight_day",
            f"{string_array_literal(FEATURES)}[feature_no] AS feature",
            "n_values",
            "n_missing",
            "mean",
            "std",
        )
    )
    return _create_upsert_table(
        updates_df, base_path, "sensor_statistics", ["flight_day", "feature"]
    )
