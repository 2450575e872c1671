"""Test jump consistent hashing against the published algorithm and its balance and monotonicity guarantees."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wearline.llm import reports
from wearline.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 2, 16, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference(n_shards):
    keys = np.append(
        np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64),
        np.uint64([0, 2**64 - 1]),
    )
    assert jump_hash(keys, n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys.tolist()
    ]


def test_shards_are_balanced_and_independent_of_partitioning(spark):
    first, second = (
        sorted(assign_shards(spark.range(0, 16_000, 1, n), 16, "id").collect())
        for n in (1, 5)
    )
    assert first == second
    assert_contiguous_slots(first)
    assert np.bincount([row.shard for row in first]) == pytest.approx(1_000, rel=0.12)


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_rows_to_reshard(spark.range(17_000), 16, 17, "id").collect()
    assert {row.new_shard for row in moved_rows} == {16} and len(
        moved_rows
    ) == pytest.approx(1_000, rel=0.12)


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id"), (50, "again")] * 20,
        (51, generate_text(0, 300_000)),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, rows), "key_hash", "_serial", "shard", "slot"
    )
    write_shards(docs, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    corpus.assert_input_columns_preserved(written_df, "key_hash", "_serial")
    assert_contiguous_slots(written_df.collect())
    assert written_df.count() == len(rows) and written_df.select(
        "doc_id", "shard"
    ).distinct().count() == len(dict(rows))
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_report_covers_every_document(spark, sample_dir):
    rows = reports.sharding_report(spark, sample_dir).collect()
    texts = corpus.read_document_texts(sample_dir)
    assert_contiguous_slots(rows)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(row.grown_shard in (row.shard, 16) for row in rows) and {
        row.shard for row in rows
    } == set(range(16))
    for row in rows:
        key = xxhash.xxh64_intdigest(
            row.doc_id.to_bytes(8, "little", signed=True), seed=42
        )
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(key, 16),
            reference_jump_hash(key, 17),
        )
