"""Window aggregations and joins that stay parallel on skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wearline.storage import checkpoint_dataframe, resolve_output_folder

_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, *keys: str, at_most: float = math.inf) -> DataFrame:
    """Hash-partition rows across the cluster before a step that is expensive relative to its input size.

    Adaptive query execution would coalesce such rows into a few partitions, but respects an explicit partition count.
    """
    return df.repartition(min(get_parallelism(df.sparkSession), at_most), *keys)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a checkpointed DataFrame with :func:`spread` if it has fewer partitions than there are cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        spread(df, *keys, at_most=n_cores)
        if df.rdd.getNumPartitions() < n_cores
        else df
    )


def filter_non_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Filter out null ``keys`` up front, so that all branches of a plan can reuse one scan and shuffle.

    Spark otherwise adds this filter only to the branches that join on a key, and then scans once per branch.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def collect_in_groups(
    registry_df: DataFrame, key: str, group_size: int
) -> Iterator[list[Row]]:
    """Collect a model registry in groups of at most ``group_size`` rows, each small enough to send to every task.

    ``key`` must be unique. An empty registry yields one empty group.
    """
    remaining_df = registry_df
    while True:
        rows = remaining_df.orderBy(key).take(group_size + 1)
        yield rows[:group_size]
        if len(rows) <= group_size:
            return
        remaining_df = registry_df.filter(F.col(key) >= rows[-1][key])


def union_group_results(results: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames whose query plans each embed a group of models.

    All but the first are appended one at a time to a staging table in the shared folder, so that neither memory usage
    nor the final plan grows with the number of groups.
    """
    results = iter(results)
    first_df, path = next(results), None
    for result_df in results:
        path = path or resolve_output_folder(first_df.sparkSession, None, "staged")
        result_df.write.mode("append").parquet(path)
    return (
        first_df.unionByName(
            first_df.sparkSession.read.schema(first_df.schema).parquet(path)
        )
        if path
        else first_df
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that one Spark job can use the cores another leaves idle.

    After a failure, items that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, salting the join keys with a hash of ``salt_by`` to mitigate skew.

    Each row of ``lookup_df`` is replicated only for the salt values that occur for its key.
    """
    salted_df = df.withColumn(
        "_salt",
        F.expr(f"pmod(xxhash64({salt_by}), {get_parallelism(df.sparkSession)})"),
    )
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys), how)
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"]).drop("_salt")


def build_id_tiers(column: str) -> list[str]:
    """Return tiers for a bigint column that limit each window to 2^16 ids or 2^24 subtotals for any id distribution."""
    return [f"shiftright({column}, 40)", f"shiftright({column}, 16)"]


def build_hash_tiers(column: str) -> list[str]:
    """Return tiers that split a 64-bit hash column into 16,384 balanced ranges."""
    return [f"shiftright({column}, 50)"]


def with_range_tier(
    df: DataFrame, *order: str, n_ranges: int | None = None
) -> DataFrame:
    """Add the range partition id as ``range_no``, a balanced tier for values with an unknown distribution.

    Spark finds the range bounds by sampling, so the result is checkpointed to keep them stable downstream. If
    ``n_ranges`` is omitted, Spark also chooses the number of ranges.
    """
    partitioned_df = (
        df.repartitionByRange(n_ranges, *order)
        if n_ranges
        else df.repartitionByRange(*order)
    )
    return checkpoint_dataframe(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )


def running(
    df: DataFrame,
    output_col: str,
    agg_func: str,
    value_expr: str,
    *,
    order: Sequence[str],
    tiers: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the running sum, max or min of ``value_expr`` over the preceding rows of each group.

    ``tiers`` are SQL expressions, coarse to fine, that split the sort order into contiguous ranges. The window
    runs within each range and only subtotals are passed to the next coarser tier, so no task sorts a whole group.
    Group keys and tiers must not be null. The result is null for the first row of each group.
    """
    tier_cols = [f"_tier{level}" for level in range(len(tiers))]
    tiered_df = df.withColumns(
        {column: F.expr(tier) for column, tier in zip(tier_cols, tiers)}
    )

    def prefix_scan(
        level_df: DataFrame,
        result_col: str,
        expr: str,
        depth: int,
        order_by: Sequence[str],
    ) -> DataFrame:
        range_keys = [*by, *tier_cols[:depth]]
        agg_expr = F.expr(f"{agg_func}({expr})")
        window = (
            Window.partitionBy(*range_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_df = level_df.withColumn(result_col, agg_expr.over(window))
        if depth == 0:
            return partial_df
        carry_col = f"_carry{depth}"
        subtotals_df = level_df.groupBy(*range_keys).agg(agg_expr.alias("_subtotal"))
        carry_df = prefix_scan(
            subtotals_df, carry_col, "_subtotal", depth - 1, [tier_cols[depth - 1]]
        )
        return (
            partial_df.join(
                carry_df.select(*range_keys, carry_col).filter(
                    f"{carry_col} IS NOT NULL"
                ),
                range_keys,
                "left",
            )
            .withColumn(
                result_col, F.expr(_MERGE_EXPRS[agg_func].format(result_col, carry_col))
            )
            .drop(carry_col)
        )

    return prefix_scan(tiered_df, output_col, value_expr, len(tiers), order).drop(
        *tier_cols
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    *,
    order: Sequence[str],
    tiers: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group. See :func:`running` for ``tiers``."""
    counted_df = running(df, output_col, "sum", "1L", order=order, tiers=tiers, by=by)
    return counted_df.withColumn(output_col, F.expr(f"coalesce({output_col}, 0) + 1"))


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked by ``order`` descending.

    Spark applies this limit on the map side as well (``WindowGroupLimit``), so at most ``n`` rows per group
    are shuffled from each input task, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(*map(F.desc, order))
    )
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")
