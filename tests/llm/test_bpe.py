"""Test byte-pair encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_rows_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    sha256,
    read_document_texts,
)
from wearline.llm import bpe, reports
from wearline.llm.word_splitting import PLAIN_RANGES, WordSplitter
from wearline.storage import create_local_dataframe

FRAGMENTS = [
    *"aAsSt'. \n\t1²é\u0301İΣß\xa0\x85\x1c\u2003\u3000\uffff’漢🙂",
    "  ",
    "'re",
    "aaaa",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    ids = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        max_size=5,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_encoding_matches_reference_for_low_code_points(both):
    assert_matches_reference_tokenizer(
        both, [f"A{c}b {c}{c} 1{c}.{c}'s  {c}" for c in map(chr, range(0x3100))]
    )


@pytest.mark.parametrize("script", PLAIN_RANGES)
def test_common_scripts_match_reference_without_per_chunk_fallback(
    both, script, monkeypatch
):
    characters = [
        chr(code)
        for first, last in PLAIN_RANGES[script]
        for code in range(first, last + 1)
    ]
    random_text = "".join(
        random.Random(0).choices(characters + [" "] * (len(characters) // 5), k=20_000)
    )
    monkeypatch.delattr(WordSplitter, "_split_any")
    assert_matches_reference_tokenizer(
        both, [random_text, *(f"A{c}b {c}.{c}1" for c in characters)]
    )


def test_long_words_and_texts_are_not_truncated(both):
    letters = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    assert_matches_reference_tokenizer(
        both,
        [
            "a" * 50_001,
            " " * 9_999,
            "ab" * 7_000 + "." * 333,
            letters,
            generate_text(0, 50_000),
        ],
    )


def test_merges_in_long_words_are_batched(both, monkeypatch):
    rng, rounds = random.Random(1), []
    runs = [
        "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 2, 3, 301, 500])
            for _ in range(300)
        )
        for alphabet in ("ael", "-=*")
    ]
    monkeypatch.setattr(
        bpe,
        "_without_overlaps",
        lambda candidates, original=bpe._without_overlaps: rounds.append(1)
        or original(candidates),
    )
    assert_matches_reference_tokenizer(
        both, ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)), *runs]
    )
    assert len(rounds) < 600


def test_edge_case_rows_match_reference_and_preserve_other_columns(
    spark, vocabulary, library_tokenizer
):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).selectExpr(
        "*", "1 AS ids", "2 AS decoded", "3 n"
    )
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row[2:] == (
            ids,
            library_tokenizer.decode(ids, skip_special_tokens=False),
            3,
        )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    vocabulary = bpe.Vocabulary.named("byte_bpe_50k.json")
    ids = create_local_dataframe(
        spark,
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127, 64],)],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids, vocabulary).collect()] == [
        "",
        "",
        "ab",
        "\ufffda",
    ]


def test_rejects_unsupported_tokenizer_file(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        bpe.Vocabulary.named("other.json", str(tmp_path))


def test_report_hashes_match_reference_tokenizer(spark, sample_dir, library_tokenizer):
    report = reports.tokenization_report(spark, sample_dir)
    rows = collect_rows_by_key(report, "doc_id")
    texts = read_document_texts(sample_dir)
    assert (
        rows.keys() == texts.keys()
        and get_executed_plan(report).count("coalesce(text") == 1
    )
    for doc_id, text in texts.items():
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        assert rows[doc_id][1:] == (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decoded),
        )
