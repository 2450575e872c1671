"""Test that documents with null IDs are distinguished by their text, even when their 32-bit hashes collide."""

import pytest

from tests.llm.corpus import documents, generate_text
from wearline.llm.line_dedup import drop_common_lines
from wearline.llm.simhash import drop_near_duplicates
from wearline.llm.substring_dedup import remove_repeated_passages


@pytest.fixture(scope="module")
def colliding(spark):
    """Two synthetic texts with the same 32-bit hash and no words in common."""
    template = " ".join(f"#_{position}" for position in range(40))
    texts = spark.range(200_000).selectExpr(
        f"replace('{template}', '#', string(id)) AS text"
    )
    collisions = (
        texts.selectExpr("hash(text) AS narrow")
        .groupBy("narrow")
        .count()
        .filter("count = 2")
    )
    return [
        text
        for (text,) in texts.filter(
            f"hash(text) = {collisions.first().narrow}"
        ).collect()
    ]


def test_line_dedup_handles_hash_collisions(spark, colliding):
    common, other = colliding
    docs = documents(
        spark,
        [(None, common), (None, other), *((doc_id, common) for doc_id in range(5))],
    )
    assert sorted(
        row.text for row in drop_common_lines(docs).filter("doc_id IS NULL").collect()
    ) == ["", other]


def test_near_dedup_handles_hash_collisions(spark, colliding):
    assert (
        drop_near_duplicates(
            documents(spark, [(None, text) for text in colliding])
        ).count()
        == 2
    )


def test_substring_dedup_handles_hash_collisions(spark, colliding):
    repeated, other = colliding
    docs = documents(
        spark,
        [(None, repeated), (None, other), (1, f"{generate_text(0, 9)} {repeated}")],
    )
    assert sorted(
        row.text
        for row in remove_repeated_passages(docs).filter("doc_id IS NULL").collect()
    ) == ["", other]
