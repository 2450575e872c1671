"""Scalability tests for the corpus operators: query plans, small batches, skewed keys and task retries."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpus import documents, get_executed_plan, generate_text
from wearline.llm.batches import slice_by_bytes
from wearline.llm.frames import with_group_index
from wearline.llm.line_dedup import drop_common_lines
from wearline.llm.packing import tokenize_and_split, pack_sequences
from wearline.llm.sharding import assign_shards
from wearline.llm.simhash import drop_near_duplicates
from wearline.llm.substring_dedup import remove_repeated_passages
from wearline.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE disabled, and a small Arrow batch size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="module")
def skewed_path(spark, tmp_path_factory):
    """Write a skewed corpus in which a third of the documents are identical and another third share a line."""
    texts = [
        (
            generate_text(0, 90),
            f"{generate_text(1, 40)}\n{generate_text(n + 9, 60)}",
            generate_text(n + 9, 70),
        )[n % 3]
        for n in range(600)
    ]
    path = str(tmp_path_factory.mktemp("skewed") / "documents.parquet")
    documents(spark, enumerate(texts)).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "name", ["lines", "passages", "bytes", "near duplicates", "packing", "shards"]
)
def test_results_are_unaffected_by_task_retries_and_small_batches(
    spark, cluster, skewed_path, vocabulary, name
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed by the test")

    operator = {
        "lines": drop_common_lines,
        "passages": remove_repeated_passages,
        "bytes": remove_repeated_bytes,
        "near duplicates": drop_near_duplicates,
        "packing": lambda docs: pack_sequences(
            tokenize_and_split(docs, vocabulary, 0), group_pieces=100
        ),
        "shards": lambda docs: assign_shards(docs, 3),
    }[name]
    input_df = cluster.read.parquet(skewed_path)
    result_df = operator(
        input_df.coalesce(2).mapInArrow(fail_first_attempt, input_df.schema)
    )
    assert sorted(result_df.collect()) == sorted(
        operator(spark.read.parquet(skewed_path)).collect()
    )
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(result_df)
    )


def test_passage_removal_shuffles_text_once_and_scans_twice(cluster, skewed_path):
    docs = cluster.read.parquet(skewed_path).selectExpr(
        "*", "map(doc_id, 1.5) AS unused"
    )
    cleaned_df = remove_repeated_passages(docs).select("text", "n_removed")
    assert sum(row.n_removed >= 40 for row in cleaned_df.collect()) == 400
    plan = get_executed_plan(cleaned_df)
    assert (
        plan.count("FileScan") == 2
        and len(re.findall(r"ReusedExchange \[row#", plan)) == 2
    )


def test_byte_removal_shuffles_text_once(cluster, skewed_path):
    docs = cluster.read.parquet(skewed_path).selectExpr("*", "1 AS unused")
    cleaned_df = remove_repeated_bytes(docs).select("n_removed")
    assert sum(row.n_removed >= 200 for row in cleaned_df.collect()) == 400
    assert len(re.findall(r"ReusedExchange \[row#", get_executed_plan(cleaned_df))) == 1


def test_group_index_spreads_hot_key_across_partitions(cluster):
    indexed_df = with_group_index(
        cluster.range(0, 8_000, 1, 16).selectExpr("7 AS key"), "place", ["key"]
    )
    indexes, partition_ids = zip(
        *indexed_df.selectExpr("place", "spark_partition_id()").collect()
    )
    assert (
        sorted(indexes) == list(range(8_000))
        and max(Counter(partition_ids).values()) <= 2_000
    )


@settings(max_examples=200, deadline=None, database=None)
@given(lengths=st.lists(st.integers(0, 30), max_size=20), limit=st.integers(1, 40))
def test_slices_cover_all_rows_and_respect_byte_limit(lengths, limit):
    slices = slice_by_bytes(
        pa.array(["x" * length for length in lengths], pa.string()), limit
    )
    assert [
        row for row_slice in slices for row in np.arange(len(lengths))[row_slice]
    ] == list(range(len(lengths)))
    assert all(
        sum(np.trim_zeros(lengths[row_slice], "b")[:-1]) <= limit
        for row_slice in slices
    )
