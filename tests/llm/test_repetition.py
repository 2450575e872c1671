"""Test the quality rules against brute-force n-gram counts of every length."""

from collections import Counter
from itertools import count

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_rows_by_key
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_into_words
from wearline.llm import reports
from wearline.llm.batches import lengths_to_offsets
from wearline.llm.repetition import (
    filter_by_quality,
    evaluate_quality,
    compute_repeat_lengths,
)


def find_repeated_window_starts(words, length):
    windows = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(windows)
    return [start for start, window in enumerate(windows) if counts[window] > 1]


def find_repeated_word_positions(words, length):
    return {
        start + offset
        for start in find_repeated_window_starts(words, length)
        for offset in range(length)
    }


def assert_quality_metrics(row, text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert (row.n_repeat_words, row.n_covered_words) == (
        len(find_repeated_word_positions(words, 5)),
        len(find_repeated_word_positions(words, 3)),
    )
    assert row.base_failed == (
        len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words)
    )
    is_repetitive = len(find_repeated_word_positions(words, 3)) > 0.75 * len(
        words
    ) or find_repeated_window_starts(words, 201)
    assert row.kept == (not row.base_failed and not is_repetitive)


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4))
def test_finds_longest_repeat_at_each_position(texts):
    expected = []
    for words in texts:
        repeat_lengths = Counter(
            start
            for length in range(1, len(words))
            for start in find_repeated_window_starts(words, length)
        )
        expected += [repeat_lengths[start] for start in range(len(words))]
    word_ids = np.int32([word for words in texts for word in words])
    assert (
        compute_repeat_lengths(
            word_ids, lengths_to_offsets([len(words) for words in texts])
        ).tolist()
        == expected
    )


def test_evaluates_edge_case_and_duplicate_rows_independently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60, 4) for seed in range(20)),
    ]
    rows = evaluate_quality(
        documents(spark, [(None, text) for text in texts])
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split_into_words(row.text)
        assert_quality_metrics(row, row.text)
        assert row.longest_repeat == next(
            length
            for length in count()
            if not find_repeated_window_starts(words, length + 1)
        )
        assert {
            position for span in row.repeat_spans for position in range(*span)
        } == find_repeated_word_positions(words, 3)


def test_rejects_repetition_missed_by_base_rules(spark):
    texts = {
        "clean": generate_text(1, 400_000, 10**6),
        "stutter": " ".join(f"w{word} " * 4 for word in range(30)),
        "pasted twice": f"{generate_text(2, 201)} {generate_text(3, 3_000)} {generate_text(2, 201)}",
        "one word": "spam " * 300_000,
    }
    rows = collect_rows_by_key(
        evaluate_quality(documents(spark, enumerate(texts.values()))).drop("text"),
        "doc_id",
    )
    assert [rows[doc_id].kept for doc_id in range(4)] == [True, False, False, False]
    assert [rows[doc_id].base_failed for doc_id in range(4)] == [
        False,
        False,
        False,
        True,
    ]
    assert (rows[2].longest_repeat, rows[3].longest_repeat) == (201, 299_999)


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, [(1, generate_text(1, 50)), (2, None)]), "measures", "kept"
    )
    corpus.assert_input_columns_preserved(filter_by_quality(docs), "measures", "kept")
    assert dict(evaluate_quality(docs).select("doc_id", "kept").collect()) == {
        1: True,
        2: False,
    }
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_report_computes_metrics_for_every_document(spark, tiny_dir):
    rows = collect_rows_by_key(reports.quality_report(spark, tiny_dir), "doc_id")
    texts = corpus.read_document_texts(tiny_dir)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert_quality_metrics(rows[doc_id], text)
