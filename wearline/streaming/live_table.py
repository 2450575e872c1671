"""Building blocks for live tables, which combine a change stream, a commit function and a read function."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wearline.storage import cached

_MAX_COALESCE_PARTITIONS = 1_000_000

CommitFn = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LiveTable:
    """A table in ``folder`` that is updated incrementally from a stream.

    Spark replays an interrupted micro-batch with the same batch ID. For exactly-once semantics, ``commit`` must be
    idempotent and skip batch IDs it has already committed.
    """

    folder: str
    changes: DataFrame
    commit: CommitFn
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and run every ``trigger_interval``, or if unset, until the backlog is processed."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.commit)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table."""
        self.start().awaitTermination()
        return self.read()


def stateful(commit: CommitFn) -> CommitFn:
    """Wrap ``commit`` so each stateful micro-batch is computed exactly once, however often it is read.

    State only advances when the batch is computed, and a replayed commit would otherwise not read the batch at all.
    """

    def compute_and_commit(batch: DataFrame, batch_id: int) -> None:
        # The coalesce merges no partitions. It hides a stale sort order that makes Spark 4.1 fail to cache some batches.
        with cached(batch.coalesce(_MAX_COALESCE_PARTITIONS)) as cached_batch:
            cached_batch.count()
            commit(cached_batch, batch_id)

    return compute_and_commit


def get_latest_per_cycle(records: np.ndarray, version: str) -> np.ndarray:
    """Return the record with the highest ``version`` for each ``cycle_no``, sorted by cycle."""
    records = records[np.lexsort([records[version], records["cycle_no"]])]
    return records[np.append(np.diff(records["cycle_no"]) > 0, True)]


def to_record_array(pdf: pd.DataFrame, dtype: np.dtype) -> np.ndarray:
    return np.rec.fromarrays(
        [pdf[name].to_numpy() for name in dtype.names], dtype=dtype
    )


def deduplicate_map_side(
    stream_df: DataFrame,
    keys: Sequence[str],
    version: str,
    highest: tuple[str, int] | None = None,
) -> DataFrame:
    """Deduplicate each Arrow batch, keeping the row with the highest ``version`` per key.

    Spark's stateful operators have no map-side combiner, so a hot key could otherwise overload one task. With
    ``highest = (column, n)``, only the top ``n`` values of that key column are kept per combination of the other keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pdf = batch.select(list({*keys, version})).to_pandas()
            pdf = pdf.sort_values(version).drop_duplicates(list(keys), keep="last")
            if highest:
                column, n = highest
                pdf = (
                    pdf.sort_values(column)
                    .groupby([key for key in keys if key != column])
                    .tail(n)
                )
            yield batch.take(pdf.index.to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
