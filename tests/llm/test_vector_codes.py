"""Test product quantisation against a pure-Python Lloyd's algorithm, and check what each iteration shuffles."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import table
from tests.llm import corpus
from wearline.llm import vector_codes
from wearline.llm.reports import vector_codes_report
from wearline.llm.tables import TABLES, load
from wearline.llm.vector_codes import (
    PARTITION_KEY,
    decode,
    encode,
    fit_codebooks,
    persist_bucketed,
)
from wearline.storage import create_local_dataframe


def nearest(codebook, subvector):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def compute_expected_vector_codes(data_dir):
    rows = [
        row for row in table(data_dir, "embeddings") if row["embedding"] is not None
    ]
    rows = [
        row
        for row in rows
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    rows.sort(key=lambda row: row["vec_id"])
    subvector_dim, assignments, components = len(rows[0]["embedding"]) // 16, [], []
    for start in range(0, 16 * subvector_dim, subvector_dim):
        subvectors = [
            [
                math.floor(256 * x)
                for x in row["embedding"][start : start + subvector_dim]
            ]
            for row in rows
        ]
        codebook = subvectors[:64]
        for _ in range(2):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[nearest(codebook, subvector)[1]].append(subvector)
            for index, members in clusters.items():
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        assignments.append([nearest(codebook, subvector) for subvector in subvectors])
        components += [str(value) for centroid in codebook for value in centroid]

    encoded_rows, error_by_label = [], Counter()
    for row, row_assignments in zip(rows, zip(*assignments)):
        errors, indexes = zip(*row_assignments)
        encoded_rows.append(
            (row["vec_id"], bytes(indexes).hex(), sum(errors), row["label"])
        )
        error_by_label[row["label"]] += sum(errors)
    return [
        (*fields, error_by_label[label], corpus.sha256(",".join(components)))
        for *fields, label in encoded_rows
    ]


def make_vectors_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def test_report_matches_reference_lloyd(spark, tiny_dir):
    assert sorted(
        vector_codes_report(spark, tiny_dir).collect()
    ) == compute_expected_vector_codes(tiny_dir)


@pytest.mark.parametrize(
    ("n_rows", "unit"), [(5, 0.004), (200, 0.004), (100, 30_000.0)]
)
def test_handles_ties_duplicates_large_values_and_invalid_vectors(
    spark, tmp_path, monkeypatch, n_rows, unit
):
    monkeypatch.setattr("wearline.llm.frames._BROADCAST_ROWS", 0)
    rng = random.Random(n_rows)
    valid_vectors = [
        [rng.randint(-3, 3) * unit for _ in range(32)] if n % 3 else [-unit] * 32
        for n in range(n_rows)
    ]
    invalid_vectors = [
        None,
        *([0.0] * 31 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        (n - 3, vector, rng.choice([1, 2, None]))
        for n, vector in enumerate(invalid_vectors + valid_vectors)
    ]
    create_local_dataframe(spark, rows, TABLES["embeddings"]).repartition(
        3
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(
        vector_codes_report(spark, str(tmp_path)).collect()
    ) == compute_expected_vector_codes(tmp_path)


def test_only_reassigned_subvectors_are_shuffled(spark, tiny_dir):
    embeddings_df = load(spark, tiny_dir, "embeddings")
    initial_codebooks = fit_codebooks(embeddings_df, rounds=0)
    before_df = persist_bucketed(
        vector_codes.partition_by_centroid(
            embeddings_df.selectExpr("vec_id AS key", "embedding AS vector"),
            initial_codebooks,
        )
    )
    after_df = vector_codes.reassign_members(
        before_df, vector_codes.update_codebooks(initial_codebooks, before_df)
    )
    old_counts, new_counts = (
        df.groupBy(*PARTITION_KEY, F.col("part").cast("string"))
        .count()
        .withColumn("home", F.spark_partition_id())
        for df in (before_df, persist_bucketed(after_df))
    )
    partition_ids = {}
    assert all(
        partition_ids.setdefault(row[:3], row.home) == row.home
        for row in old_counts.collect() + new_counts.collect()
    )
    assert "Exchange" not in corpus.get_executed_plan(new_counts)
    old_counts, new_counts = (
        Counter({row[:4]: row["count"] for row in df.collect()})
        for df in (old_counts, new_counts)
    )
    assert (
        old_counts.total() == new_counts.total()
        and 0 < (new_counts - old_counts).total() < old_counts.total() / 3
    )

    unshuffled_plan, shuffled_plan = corpus.get_executed_plan(after_df).split(
        "Exchange"
    )
    assert (
        "(nearest" in unshuffled_plan
        and "NOT (nearest" not in unshuffled_plan
        and "NOT (nearest" in shuffled_plan
    )


def test_duplicate_vectors_are_spread_across_partition_keys(spark):
    duplicates_df = spark.range(4_000).selectExpr(
        "id AS key", "array(float(1), float(2)) AS vector"
    )
    members_df = vector_codes.partition_by_centroid(
        duplicates_df,
        fit_codebooks(duplicates_df, 1, rounds=0, key="key", column="vector"),
    )
    assert (
        members_df.groupBy(*PARTITION_KEY).count().agg(F.max("count")).first()[0]
        < 4_000 / 6
    )


def test_reconstruction_error_matches_decoded_vectors_and_decreases_with_iterations(
    spark, tiny_dir
):
    embeddings_df = load(spark, tiny_dir, "embeddings")
    errors = []
    for n_iterations in (0, 4):
        codebooks = fit_codebooks(embeddings_df, rounds=n_iterations)
        rows = decode(encode(embeddings_df, codebooks), codebooks).collect()
        for row in rows:
            assert (
                np.square(
                    np.floor(256 * np.array([row.embedding, row.decoded])).T @ [1, -1]
                ).sum()
                == row.error
            )
        errors.append(sum(row.error for row in rows))
    assert errors[1] < 0.8 * errors[0]


def test_handles_ragged_vectors_extreme_values_and_null_ids(spark):
    rows = [
        (None, [9.0]),
        (1, [1.0, 2.0, 3.0]),
        (1, []),
        (2, [1e38, -1e38, -1e38]),
        (None, [9.0]),
    ]
    codebooks = fit_codebooks(
        make_vectors_df(spark, rows), n_parts=2, n_entries=2, rounds=0, scale=1
    )
    assert codebooks.entries.tolist() == [[[0, 0], [1, 2]], [[0, 0], [3, 0]]]
    encoded_df = encode(
        corpus.with_conflicting_columns(make_vectors_df(spark, rows), "coded", "code"),
        codebooks,
    )
    corpus.assert_input_columns_preserved(encoded_df, "coded")
    assert Counter(encoded_df.select("vec_id", "code", "error").collect()) == {
        (None, b"\1\0", 68): 2,
        (1, b"\1\1", 0): 1,
        (1, b"\0\0", 0): 1,
        (2, b"\0\0", None): 1,
    }
    assert (
        decode(create_local_dataframe(spark, [(None,)], "code binary"), codebooks)
        .first()
        .decoded
        is None
    )


def test_handles_input_with_no_valid_vectors(spark):
    invalid_df = make_vectors_df(spark, [(1, None)])
    codebooks = fit_codebooks(invalid_df)
    assert (
        codebooks.sha256() == hashlib.sha256().hexdigest()
        and encode(invalid_df, codebooks).collect() == []
    )
