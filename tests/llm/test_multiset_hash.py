"""Test the multiset hash against a reference implementation and check its algebraic properties."""

import hashlib

import numpy as np
from pytest import approx

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from wearline.llm.multiset_hash import (
    combine_fingerprints,
    delete,
    fingerprint,
    add_to_fingerprint,
    estimate_similarity,
    to_hex,
    with_fingerprints,
)
from wearline.storage import create_local_dataframe


def compute_expected_fingerprint(text):
    total = np.zeros(128, np.int64)
    for paragraph in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
        first_hash = hashlib.sha512(paragraph)
        lanes = np.frombuffer(
            first_hash.digest()
            + hashlib.sha512(f"\n{first_hash.hexdigest()}".encode()).digest(),
            ">u2",
        )
        total += np.r_[lanes, np.where(lanes < 2**15, 1, -1)]
    return (total % 2**30).astype(">u4").tobytes().hex()


def make_paragraphs(*numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_fingerprints_match_reference_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_paragraphs(*range(20_000))]
    hashed = with_fingerprints(
        documents(spark, [(None, text) for text in texts]).selectExpr(
            "*", "1 AS fingerprint"
        )
    )
    rows = hashed.select("text", to_hex("fingerprint")).collect()
    assert len(rows) == len(texts) and all(
        hex_digest == compute_expected_fingerprint(text) for text, hex_digest in rows
    )
    assert (
        "Python" not in corpus.get_executed_plan(hashed)
        and with_fingerprints(documents(spark, [])).collect() == []
    )


def test_line_repeated_65536_times_does_not_collide_with_empty_text(spark):
    (hex_digest,) = (
        documents(spark, [(1, "x\n" * 2**16)])
        .select(to_hex(fingerprint("text")))
        .first()
    )
    assert (
        hex_digest
        == compute_expected_fingerprint("x\n" * 2**16)
        != compute_expected_fingerprint("")
    )


def test_incremental_updates_match_full_recompute_in_any_order(spark):
    row = make_paragraphs(1, 2), make_paragraphs(2, 3), make_paragraphs(3, 2, 1, 2)
    texts = create_local_dataframe(spark, [row], "a string, b string, c string")
    a, b, c = (f"{name}_lanes" for name in "abc")
    hashed = texts.withColumns({f"{name}_lanes": fingerprint(name) for name in "abc"})
    row = hashed.select(
        c,
        add_to_fingerprint(a, "b"),
        combine_fingerprints(b, a),
        a,
        delete(c, "b"),
        delete(a, "a"),
    ).first()
    assert row[0] == row[1] == row[2] != row[3] == row[4] and row[5] == [0] * 128


def test_similarity_approximates_paragraph_jaccard_index(spark):
    pairs = [
        (make_paragraphs(*range(n)), make_paragraphs(*range(shift, n + shift)))
        for n, shift in [(6, 2), (900, 100), (9, 9)]
    ]
    pairs += [
        (make_paragraphs(1, 2), make_paragraphs(2, 1)),
        ("", None),
        ("", "x"),
        (make_paragraphs(1, 1, 2), make_paragraphs(1, 2, 2)),
    ]
    hashed = create_local_dataframe(spark, pairs, "a string, b string").withColumns(
        {name: fingerprint(name) for name in "ab"}
    )
    similarities = [
        value for (value,) in hashed.select(estimate_similarity("a", "b")).collect()
    ]
    assert similarities[:3] == approx([4 / 8, 800 / 1_000, 0], abs=0.2)
    assert similarities[3:6] == [1, 1, 0] and 0 < similarities[6] < 1
