"""Test galloping merges against set operations, and the audit against a brute-force run of every filter order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import table
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_into_words
from wearline.llm import postings
from wearline.llm.filter_audit import (
    DuplicateFilter,
    audit_filters,
    build_posting_lists,
)
from wearline.llm.reports import filter_order_report
from wearline.llm.tables import TABLES
from wearline.storage import create_local_dataframe


def get_failed_filters(doc, docs):
    text = doc["text"] or ""
    words = split_into_words(doc["text"])
    matching_ids = [
        other["doc_id"]
        for other in docs
        if (other["text"] or "") == text and other["doc_id"] is not None
    ]
    outcomes = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search("[#$%&*|]", text),
        doc["doc_id"] is not None and min(matching_ids) < doc["doc_id"],
    )
    return {name for name, failed in zip("ABCDE", outcomes) if failed}


def compute_expected_audit(data_dir):
    docs = table(data_dir, "documents")
    labels = table(data_dir, "labels")
    steps = []
    shapley = Counter()
    labeled_id_sets = [
        {label["doc_id"] for label in labels if label[name] == 1} - {None}
        for name in ("quality", "toxic")
    ]
    for lang in {doc["lang"] or "" for doc in docs}:
        doc_failures = [
            (doc["doc_id"], get_failed_filters(doc, docs))
            for doc in docs
            if (doc["lang"] or "") == lang
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_failures
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                n_redundant = sum(
                    name in failed and bool(failed & set(order[: step - 1]))
                    for _, failed in doc_failures
                )
                n_unique = sum(failed == {name} for _, failed in doc_failures)
                removed_per_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in labeled_id_sets
                )
                steps.append(
                    (
                        lang,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_per_label,
                    )
                )
                shapley[lang, name] += len(removed)
    return sorted(
        (lang, order, step, *counts, shapley[lang, order[step - 1]])
        for lang, order, step, *counts in steps
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sets(st.integers(0, 200) | st.integers(-(2**63), 2**63 - 1), max_size=80),
        min_size=1,
        max_size=5,
    )
)
def test_posting_list_merges_match_set_operations(id_sets):
    first, *others = posting_lists = [
        np.array(sorted(ids), np.int64) for ids in id_sets
    ]
    assert (
        postings.galloping_search(first, posting_lists[-1]).tolist()
        == np.searchsorted(first, posting_lists[-1]).tolist()
    )
    assert postings.union(*posting_lists).tolist() == sorted(set().union(*id_sets))
    assert postings.difference(first, *others).tolist() == sorted(
        id_sets[0].difference(*id_sets[1:])
    )


def test_report_matches_brute_force(spark, tiny_dir):
    assert sorted(
        filter_order_report(spark, tiny_dir).collect()
    ) == compute_expected_audit(tiny_dir)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_handles_edge_case_rows_across_many_ranges(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("wearline.llm.filter_audit._RANGE_BITS", 3)
    monkeypatch.setattr("wearline.llm.frames._BROADCAST_ROWS", broadcast_rows)
    # Synthetic texts on both sides of each filter threshold.
    distinct = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(distinct[:n]) for n in (99, 100)),
        "Aéééééééé",
        "Aééééééééé",
        generate_text(0, 200_000),
    ]
    texts += [" ".join(distinct[:n] + ["w0"] * (100 - n)) for n in (79, 80)]
    texts += [
        generate_text(1, 150).upper(),
        generate_text(2, 150) + "|",
        *(generate_text(n, 150) for n in range(3, 30)),
    ]
    rng = random.Random(0)
    ids = [*range(-20, 60), None, None, 5, 2**62]
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]), None, None)
        for doc_id, text in zip(ids, texts * 2)
    ]
    labels = [
        (rng.choice(ids), rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(90)
    ]
    for name, table_rows in (
        ("documents", rows + rows[:3]),
        ("labels", [*labels, (999, 1, 1)]),
    ):
        create_local_dataframe(spark, table_rows, TABLES[name]).repartition(
            3
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(
        filter_order_report(spark, str(tmp_path)).collect()
    ) == compute_expected_audit(tmp_path)


def test_splits_large_partition_into_sorted_bounded_posting_lists(spark):
    docs = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "id * 1000003 AS doc_id", "'same' AS text"
    )
    rows = build_posting_lists(
        docs, {"O": F.col("doc_id") % 2 == 1, "E": DuplicateFilter()}, F.lit("en"), {}
    ).collect()
    assert max(row.n_documents for row in rows) == 2**14
    assert [sum(len(row.lists[i]) for row in rows) for i in (0, 1)] == [50_000, 99_999]
    assert all(ids == sorted(ids) for row in rows for ids in row.lists)


def test_handles_conflicting_columns_null_conditions_and_empty_input(spark):
    texts = corpus.documents(spark, [(1, "a"), (2, "a"), (3, None)])
    docs = corpus.with_conflicting_columns(texts, "id", "part", "outcome_0", "lists")
    filters = {"S": F.col("text") == "a", "E": DuplicateFilter()}
    assert sorted(audit_filters(docs, filters, part="part").collect()) == [
        ("mine", "ES", 1, 2, 1, 0, 0, 1),
        ("mine", "ES", 2, 1, 1, 1, 1, 3),
        ("mine", "SE", 1, 1, 2, 0, 1, 3),
        ("mine", "SE", 2, 1, 0, 1, 0, 1),
    ]
    assert audit_filters(docs.limit(0), filters, part="part").collect() == []
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(docs, {"short": F.lit(True)})
