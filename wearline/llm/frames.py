"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.text import digest
from wearline.partitioning import salted_join
from wearline.storage import checkpoint_dataframe

# Broadcast threshold. Lookup tables have only a few numeric columns, so this many rows take a few megabytes.
_BROADCAST_ROWS = 100_000


def wrap_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing any existing columns with the same names."""
    selected = df.select("row", *result_cols)
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in selected.schema["row"].dataType.names
    }
    return selected.select(
        *(
            columns | {name.lower(): F.col(name) for name in selected.columns[1:]}
        ).values()
    )


def document_join_key() -> Column:
    """Return the key for joining results back to documents. It is a struct, so null ``doc_id`` values still match."""
    return F.struct(F.col("doc_id"), digest("text").alias("text_hash"))


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a narrow ``lookup`` table to a DataFrame that may be heavily skewed on ``key``.

    The lookup table is checkpointed and counted. It is broadcast if small; otherwise the join is salted by ``salt_by``.
    """
    lookup = checkpoint_dataframe(lookup)
    if lookup.count() <= _BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key, "left")
    return salted_join(df, lookup, [key], salt_by, "left")


def with_group_index(
    df: DataFrame,
    index_col: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``index_col``, a consecutive 0-based row index per group. Group keys must be low-cardinality and non-null.

    A single range shuffle sorts the rows, splitting ties by source partition. Each range partition then needs only
    the count of preceding rows, which comes from a broadcast table with one row per partition and group.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *by, *order_by, "_origin"
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    checkpointed = checkpoint_dataframe(
        partitioned.sortWithinPartitions(*by, *order_by)
        .drop("_origin")
        .withColumns(id_cols)
    )
    cumulative_rows = F.sum("n_rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = (
        checkpointed.groupBy(*by, "_range")
        .agg(F.count("*").alias("n_rows"), F.max("_serial").alias("last_serial"))
        .select(
            *by, "_range", (cumulative_rows - 1 - F.col("last_serial")).alias("_shift")
        )
    )
    joined = checkpointed.join(F.broadcast(offsets), [*by, "_range"])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(index_col)
    )
