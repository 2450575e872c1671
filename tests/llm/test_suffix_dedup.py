"""Test the run-length index and byte-level deduplication against brute-force references. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wearline.llm import suffix_dedup
from wearline.llm.anchors import AnchorScheme, build_balanced_anchor_scheme
from wearline.llm.batches import flatten_bytes, rebatch_by_key
from wearline.llm.reports import repeated_bytes_report
from wearline.llm.run_length_index import RunLengthIndex
from wearline.llm.suffix_dedup import remove_repeated_bytes

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([0, 97, 255]), min_size=1, max_size=40
).map(bytes)


def brute_force_dedup(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        removed = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_repeated_bytes(documents(spark, rows), window, **options).collect()
    expected = [
        (
            str(doc_id),
            spans,
            kept_bytes,
            len((text or "").encode()),
            sum(stop - start for start, stop in spans),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force_dedup([text for _, text in rows], window)
        )
    ]
    assert sorted(expected) == sorted(
        (
            str(row.doc_id),
            [*map(tuple, row.removed_spans)],
            row.kept_bytes,
            row.n_bytes,
            row.n_removed,
        )
        for row in actual
    )


def build_index(strings, counts):
    return RunLengthIndex(
        *flatten_bytes(pa.array(strings, pa.binary())), np.array(counts)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(SHORT_BYTE_STRINGS, st.integers(1, 3)), min_size=1, max_size=6)
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(string_counts):
    strings, counts = zip(*string_counts)
    suffixes = [
        string[start:]
        for string, n in string_counts
        for start in range(len(string))
        for _ in range(n)
    ]
    expected = [
        max(
            n
            for n in range(len(query) + 1)
            if not n or sum(suffix.startswith(query[:n]) for suffix in suffixes) > 1
        )
        for query in (
            string[start:] for string in strings for start in range(len(string))
        )
    ]
    positions, lengths = map(
        np.concatenate, zip(*build_index(strings, counts).matching_statistics())
    )
    assert sorted(zip(positions.tolist(), lengths.tolist())) == list(
        enumerate(expected)
    )


def test_runs_and_samples_match_known_values():
    # The Burrows-Wheeler transform of "banana" is "annb$aa", and its suffix array is 6, 5, 3, 1, 0, 4, 2.
    index = build_index([b"banana"], [1])
    assert index.starts.tolist() == [0, 1, 3, 4, 5, 7]
    assert index.symbols.tolist() == [byte and byte + 1 for byte in b"anb\0a"]
    assert [samples.tolist() for samples in index.samples] == [
        [6, 5, 1, 0, 4],
        [6, 3, 1, 0, 2],
    ]


def test_near_duplicates_add_few_runs():
    text = generate_text(0, 400).encode()
    variants = [text[:offset] + b"!" + text[offset:] for offset in range(0, 2_000, 40)]
    assert len(build_index(variants, [2] * len(variants)).symbols) < 1.3 * len(
        build_index([text], [1]).symbols
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        SHORT_BYTE_STRINGS
        | st.just(b"")
        | SHORT_BYTE_STRINGS.map(lambda text: text * 5),
        max_size=5,
    ),
    st.integers(1, 30),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(texts, window):
    text_array = pa.array(texts, pa.binary())
    scheme = AnchorScheme(window)
    for _ in range(3):
        segments, anchor_by_content, starts = scheme.segments(text_array), {}, []
        for row, first, stop, anchor, may_repeat in zip(*segments):
            windows = {
                (row, start): texts[row][start : start + window]
                for start in range(first, stop - window + 1)
            }
            assert 1 <= len(windows) <= window and (
                may_repeat or len(set(windows.values())) == len(windows)
            )
            assert all(
                anchor_by_content.setdefault(content, anchor) == anchor
                for content in windows.values()
            )
            starts += windows
        assert sorted(starts) == [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(len(text) - window + 1)
        ]
        scheme = AnchorScheme(
            window, (*scheme.crowded, np.unique([0, *segments.anchor[::2]]))
        )


def test_rebatching_never_splits_a_key_group():
    keys = np.repeat(np.arange(8), [1, 9, 1, 1, 1, 4, 1, 2])
    batches = (pa.record_batch({"key": chunk}) for chunk in np.array_split(keys, 5))
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"], 3)
    ]
    assert rebatched_keys == [[0] + [1] * 9, [2, 3, 4], [5] * 4, [6, 7, 7]]


def test_repeats_at_and_just_below_window_size(spark):
    exact = generate_text(1, 99)[:200]
    short = generate_text(2, 99)[:199]
    intra_doc = generate_text(3, 60)
    texts = [
        f"a{exact}b{short}c",
        f"d{exact}e{short}f",
        f"{intra_doc}|{generate_text(4, 50)}|{intra_doc}",
        "z" * 200,
        "y" * 201,
    ]
    # The first two texts below would match the third if matches could cross document boundaries.
    texts += [
        generate_text(5, 60)[:150],
        generate_text(5, 60)[150:300],
        generate_text(5, 60),
        generate_text(6, 300),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)


@pytest.mark.parametrize("window", [1, 5, 40])
def test_handles_edge_case_and_duplicate_rows(spark, window):
    duplicate_row = (7, generate_text(1, 30))
    long_text = generate_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (7, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, "ab" * 300),
    ]
    assert_matches_brute_force(
        spark, [*rows, (20, long_text), (21, long_text[5_000:5_100])], window
    )


def test_text_drops_partial_utf8_characters(spark):
    # On each side of the repeat, the two rows' multibyte characters share the byte adjacent to it.
    rows = [(1, "xé-same-éx"), (2, "yũ-same-èy")]
    cleaned_rows = sorted(remove_repeated_bytes(documents(spark, rows), 6).collect())
    assert [(row.text, row.kept_bytes) for row in cleaned_rows] == [
        ("xx", b"x\xc3\xa9x"),
        ("yy", b"y\xc5\xa8y"),
    ]


def test_hash_collisions_do_not_mix_matches_between_texts(spark, monkeypatch):
    monkeypatch.setattr(
        suffix_dedup.F, "xxhash64", lambda *_: suffix_dedup.F.lit(0).cast("bigint")
    )
    assert_matches_brute_force(
        spark,
        [
            (1, generate_text(1, 40)),
            (2, generate_text(1, 40) + generate_text(2, 40)),
            (3, generate_text(3, 90)),
        ],
        30,
    )


def test_skew_from_boilerplate_and_duplicates_is_balanced_without_changing_results(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 20_000)
    rng = random.Random(0)
    line = generate_text(1, 6)
    passage = generate_text(2, 14)
    texts = [
        f"{generate_text(2 * n, 8, 30)} {rng.choice([line, passage])} {generate_text(2 * n + 1, 8, 30)}"
        for n in range(3_000)
    ]
    rows = list(enumerate(texts + [generate_text(3, 30)] * 1_500))

    def get_max_segments_per_anchor(scheme):
        segments = scheme.segments(pa.array(texts))
        distinct_segments = set(
            zip(
                segments.anchor.tolist(), segments.contents(pa.array(texts)).to_pylist()
            )
        )
        return max(Counter(anchor for anchor, _ in distinct_segments).values())

    balanced_scheme = build_balanced_anchor_scheme(
        documents(spark, rows).selectExpr("text", "doc_id AS lot"),
        60,
        crowd_segments=100,
    )
    assert (
        get_max_segments_per_anchor(AnchorScheme(60)) > 1_000
        and get_max_segments_per_anchor(balanced_scheme) < 400
    )
    assert_matches_brute_force(spark, rows, 60, crowd_segments=100)


def test_only_one_copy_of_a_segment_is_routed_to_its_anchor_partition():
    anchors = np.repeat([11, 12], [1_000, 1])
    first_keys, second_keys = (
        suffix_dedup._compute_partition_keys(anchors, anchors, salt) for salt in (1, 2)
    )
    assert (
        set(first_keys["route"]) & set(second_keys["route"]) == {11, 12}
        and (first_keys["route"] == 11).sum() == 1
    )
    assert first_keys["has_twin"].tolist() == [True] * 1_000 + [False]


def test_handles_conflicting_columns_and_empty_input(spark):
    conflicting_columns = (
        "owner",
        "shared",
        "matches",
        "text_digest",
        "cut",
        "kept",
        "lot",
    )
    docs = corpus.with_conflicting_columns(
        documents(spark, [(1, "a" * 300), (2, None)]), *conflicting_columns, "n_bytes"
    )
    cleaned_df = remove_repeated_bytes(docs)
    corpus.assert_input_columns_preserved(cleaned_df, *conflicting_columns)
    assert sorted(cleaned_df.select("doc_id", "text", "n_bytes").collect()) == [
        (1, "", 300),
        (2, "", 0),
    ]
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_report_matches_brute_force(spark, tiny_dir):
    texts = corpus.read_document_texts(tiny_dir)
    expected = {
        (
            doc_id,
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in zip(
            texts, brute_force_dedup(texts.values(), 200)
        )
    }
    report_df = repeated_bytes_report(spark, tiny_dir).drop("n_bytes")
    assert set(report_df.collect()) == expected and any(
        n_removed for _, n_removed, *_ in expected
    )
