"""Test the corpus pipeline on synthetic documents designed to exercise each stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.comparing import read_report
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wearline.llm.tables import TABLES
from wearline.storage import create_local_dataframe

BOILERPLATE_LINE = "Subscribe to our newsletter to hear about every update."


def test_pipeline_chains_stages_end_to_end(spark, tmp_path, library_tokenizer):
    clean = {
        doc_id: f"{generate_text(doc_id, 80)}\n\n {generate_text(-doc_id - 99, 900)}\n"
        for doc_id in range(10)
    }
    texts = clean | {
        doc_id: f"{BOILERPLATE_LINE}\n{clean[doc_id]}" for doc_id in range(5)
    }
    texts |= {doc_id: f"{generate_text(50, 60)} {clean[doc_id]}" for doc_id in (5, 6)}
    texts |= {20: "buy now " * 50, 21: None, 22: clean[7], 23: clean[7].upper()}
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    create_local_dataframe(spark, rows, TABLES["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    pieces = sorted(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    )
    expected = clean | {4: texts[4]}
    deduplicated_docs = read_report(
        tmp_path / "out", "substring_dedup.parquet"
    ).sort_values("doc_id")
    assert deduplicated_docs.values.tolist() == [
        [i, text, "en", None, len(text)] for i, text in expected.items()
    ]
    ids = [
        token
        for text in expected.values()
        for token in (*library_tokenizer.encode(text).ids, 0)
    ]
    assert (
        np.frombuffer(b"".join(piece.tokens for piece in pieces), "<u4").tolist() == ids
    )

    output_paths = sorted((tmp_path / "out").rglob("*"))
    assert (
        sorted(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
        )
        == pieces
    )
    assert sorted((tmp_path / "out").rglob("*")) == output_paths

    create_local_dataframe(spark, rows[:1], TABLES["documents"]).write.mode(
        "append"
    ).parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="made from other documents"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, library_tokenizer, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50)),
        (30, generate_text(2, 50)),
        (30, generate_text(2, 50)),
    ]
    rows.append((32, generate_text(3, 100_000)))
    conflicting_cols = "others", "kept", "n_lines", "n_words", "fingerprint"
    # The last text is deliberately invalid UTF-8.
    texts = documents(spark, rows).union(spark.sql("SELECT 31, string(X'41FF20C3')"))
    docs = corpus.with_conflicting_columns(texts, *conflicting_cols).selectExpr(
        "*", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, docs, "")
    if name == "best_fit_packing":
        assert (
            result.count()
            == len(rows) + 1 + len(library_tokenizer.encode(rows[-1][1]).ids) // 2_048
        )
    else:
        expected = {
            "quality_rules": rows[len(EDGE_CASE_TEXTS) :],
            "line_dedup": [(doc_id, text or "") for doc_id, text in rows],
            # The first three texts have no words, so they share a fingerprint.
            "simhash_near_dedup": set(rows) - set(rows[1:3]),
            "substring_dedup": [
                (doc_id, text if text and doc_id != 30 else "") for doc_id, text in rows
            ],
        }[name]
        actual = (
            result.filter("doc_id IS DISTINCT FROM 31")
            .select("doc_id", "text")
            .collect()
        )
        assert Counter(actual) == Counter(expected) and result.count() - len(
            actual
        ) == (name != "quality_rules")
        assert result.dtypes == docs.dtypes
        corpus.assert_input_columns_preserved(result, *conflicting_cols)
    assert stage(spark, docs.limit(0), "").collect() == []
