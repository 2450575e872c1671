"""Measure filter overlap by counting the documents removed at each step of every possible filter order.

Texts are scanned once to build *posting lists*: the sorted ids that fail each filter, per corpus part and id range.
What a filter removes depends on the set of preceding filters, not on their order. Each task therefore computes the
union of every filter subset and subtracts it from each remaining list (:mod:`wearline.llm.postings`), and Spark sums
the counts across ranges. Ranges have a bounded size, so a large part is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm import postings
from wearline.llm.batches import (
    apply_kernel,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from wearline.llm.frames import skew_safe_left_join
from wearline.llm.text import digest, null_to_empty
from wearline.storage import create_local_dataframe, staged

# The steps of all filter permutations are broadcast, which takes 35,280 rows at this limit.
MAX_FILTERS = 7

# Each range covers 2^14 ids.
_RANGE_BITS = 14


class DuplicateFilter(NamedTuple):
    """Filter that rejects a document if one with a smaller ``doc_id``, in any part, has the same ``text``."""

    text: str | Column = "text"


# A Column filter is a predicate that is true for the documents that fail it.
Filters = Mapping[str, Column | DuplicateFilter]


def audit_filters(
    docs: DataFrame,
    filters: Filters,
    part: str | Column = "lang",
    marks: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return document counts per ``part``, ``filter_order`` (the filters' one-letter names) and 1-based ``step``.

    Each row counts the part's documents that are ``kept`` after the step, ``removed`` by it, or ``redundant`` (failing
    its filter but already removed). Rows with zero counts are included. ``unique_fails`` counts documents that fail
    only that filter. ``shapley`` is the filter's total removals across all orders, which equals its Shapley value
    times the number of orders. Each entry in ``marks`` is a DataFrame of ``doc_id`` and adds ``<name>_lost``, the
    number of removed documents that appear in it.

    Every row counts as a document, including duplicates. A null part is treated as the empty string, and a null
    predicate passes. A row with a null ``doc_id`` matches no mark and is ignored by duplicate detection. Empty input
    has no parts and returns no rows. No other column of ``docs`` is read or returned.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by one letter."
        )
    marks, names = marks or {}, list(filters)
    posting_lists = build_posting_lists(docs, filters, part, marks)
    removal_counts = apply_kernel(
        partial(_count_filter_removals, n_filters=len(filters)),
        F.col("lists"),
        "array<struct<earlier: bigint, filter_no: bigint, sizes: array<bigint>>>",
    )
    mark_aggs = [
        F.sum(F.col("sizes")[i]).alias(f"{name}_lost")
        for i, name in enumerate(marks, start=2)
    ]
    totals = (
        posting_lists.select("part", "n_documents", removal_counts.alias("measured"))
        .select("part", "n_documents", F.inline_outer("measured"))
        .groupBy("part", "earlier", "filter_no")
        .agg(
            F.expr("sum(n_documents - sizes[0] - sizes[1]) AS kept"),
            F.expr("sum(sizes[1]) AS removed"),
            *mark_aggs,
        )
    )
    steps = create_local_dataframe(
        docs.sparkSession,
        (
            (
                "".join(names[i] for i in order),
                step + 1,
                sum(1 << i for i in order[:step]),
                filter_no,
            )
            for order in permutations(range(len(names)))
            for step, filter_no in enumerate(order)
        ),
        "filter_order string, step int, earlier bigint, filter_no bigint",
    )
    # A filter removes all its failures when it runs first (max), and only its unique failures when it runs last (min).
    filter_window = Window.partitionBy("part", "filter_no")
    return totals.join(F.broadcast(steps), ["earlier", "filter_no"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        (F.max("removed").over(filter_window) - F.col("removed")).alias("redundant"),
        F.min("removed").over(filter_window).alias("unique_fails"),
        *(f"{name}_lost" for name in marks),
        F.sum("removed").over(filter_window).alias("shapley"),
    )


def build_posting_lists(
    docs: DataFrame,
    filters: Filters,
    part: str | Column,
    marks: Mapping[str, DataFrame],
) -> DataFrame:
    """Return ``n_documents`` and sorted id ``lists`` (one per filter, then per mark) by ``part`` and ``range_no``.

    The ids are surrogate keys, because ``doc_id`` may be null, duplicated, or so sparse that each range holds only one.
    """
    filter_exprs = [
        digest(rule.text) if isinstance(rule, DuplicateFilter) else rule
        for rule in filters.values()
    ]
    filter_results = staged(
        docs.select(
            F.monotonically_increasing_id().alias("id"),
            "doc_id",
            null_to_empty(
                (F.col(part) if isinstance(part, str) else part).cast("string")
            ).alias("part"),
            *(expr.alias(f"outcome_{i}") for i, expr in enumerate(filter_exprs)),
        )
    )
    doc_sets = [
        *(
            _select_failing_docs(filter_results, f"outcome_{i}", rule)
            for i, rule in enumerate(filters.values())
        ),
        *(
            filter_results.join(
                marked.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            for marked in marks.values()
        ),
        filter_results,
    ]
    posting_dfs = (
        df.select("part", "id", F.lit(i).alias("list_no"))
        for i, df in enumerate(doc_sets)
    )
    *id_cols, all_ids = (
        F.when(F.col("list_no") == i, F.col("id")) for i in range(len(doc_sets))
    )
    return (
        reduce(DataFrame.union, posting_dfs)
        .groupBy("part", F.shiftright("id", _RANGE_BITS).alias("range_no"))
        .agg(
            F.count(all_ids).alias("n_documents"),
            F.struct(
                *(F.sort_array(F.collect_list(id_col)) for id_col in id_cols)
            ).alias("lists"),
        )
    )


def _select_failing_docs(
    filter_results: DataFrame, outcome_col: str, rule: Column | DuplicateFilter
) -> DataFrame:
    if not isinstance(rule, DuplicateFilter):
        return filter_results.filter(outcome_col)
    groups = filter_results.groupBy(outcome_col).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_groups = groups.filter("first_id < last_id").drop("last_id")
    return skew_safe_left_join(
        filter_results, duplicate_groups, outcome_col, salt_by="id"
    ).filter("doc_id > first_id")


def _count_filter_removals(ranges: pa.StructArray, n_filters: int) -> pa.ListArray:
    """Count prior removals, new removals and new removals per mark, by range, ``earlier`` filter set and next filter."""
    # Put each range's row index in the high bits of its ids, so that all ranges in a slice can be merged at once.
    posting_lists = [
        offsets_to_row_indices(lengths_to_offsets(ids.value_lengths())) << _RANGE_BITS
        | ids.flatten().to_numpy() % 2**_RANGE_BITS
        for ids in ranges.flatten()
    ]
    failing_ids = posting_lists[:n_filters]
    marked_ids = posting_lists[n_filters:]
    cases = []
    counts = []

    def count_by_range(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids >> _RANGE_BITS, minlength=len(ranges))

    for applied_mask in range(2**n_filters - 1):
        already_removed = postings.union(
            *(ids for i, ids in enumerate(failing_ids) if applied_mask >> i & 1)
        )
        for filter_no in (i for i in range(n_filters) if not applied_mask >> i & 1):
            removed = postings.difference(failing_ids[filter_no], already_removed)
            mark_counts = (
                count_by_range(removed)
                - count_by_range(postings.difference(removed, ids))
                for ids in marked_ids
            )
            cases.append((applied_mask, filter_no))
            counts.append(
                [count_by_range(already_removed), count_by_range(removed), *mark_counts]
            )

    applied_mask, filter_no = np.tile(cases, (len(ranges), 1)).T
    range_counts = np.moveaxis(counts, -1, 0)
    case_counts = to_list_array(
        np.arange(0, range_counts.size + 1, range_counts.shape[-1]),
        range_counts.ravel(),
    )
    removal_counts = to_struct_array(
        earlier=applied_mask, filter_no=filter_no, sizes=case_counts
    )
    return to_list_array(np.arange(len(ranges) + 1) * len(cases), removal_counts)
