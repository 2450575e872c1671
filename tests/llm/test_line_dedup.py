"""Test line deduplication on synthetic boilerplate and against Python and SQL reference implementations."""

from collections import Counter, defaultdict

from tests.comparing import assert_same_rows, collect_rows_by_key
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from wearline.llm import reports, reports_sql
from wearline.llm.line_dedup import drop_common_lines

BOILERPLATE_LINE = "Écrit: all rights reserved by the author"


def test_keeps_common_line_only_in_last_document(spark):
    variants = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE}\r",
        BOILERPLATE_LINE.upper(),
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        BOILERPLATE_LINE.lower(),
    ]
    docs = documents(
        spark,
        [(doc_id, f"head\n{line}\n\ntail") for doc_id, line in enumerate(variants)],
    )
    rows = collect_rows_by_key(drop_common_lines(docs), "doc_id")
    assert len(BOILERPLATE_LINE) == 40
    assert [rows[doc_id][1:] for doc_id in range(4)] == [("head\n\ntail", 4, 1)] * 4
    assert [rows[doc_id][2:] for doc_id in (4, 5)] == [(5, 0), (4, 0)]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(doc_id, BOILERPLATE_LINE[1:]) for doc_id in range(9)] + [
        (doc_id, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}") for doc_id in range(10, 14)
    ]
    assert (
        drop_common_lines(documents(spark, rows * 2)).filter("n_dropped > 0").count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([BOILERPLATE_LINE, "own"] * 50_000)
    rows = [(doc_id, BOILERPLATE_LINE) for doc_id in (1, 1, 2, 3, 9, None)] + [
        (1, f"own\n{BOILERPLATE_LINE}"),
        (4, long_text),
    ]
    cleaned = drop_common_lines(
        documents(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS])
    ).collect()
    expected = [(doc_id, "", 1, 1) for doc_id in (1, 1, 2, 3, None)] + [
        (9, BOILERPLATE_LINE, 1, 0),
        (1, "own", 2, 1),
    ]
    expected += [(4, "\n".join(["own"] * 50_000), 100_000, 50_000)]
    expected += [
        (None, text or "", (text or "").count("\n") + 1, 0) for text in EDGE_CASE_TEXTS
    ]
    assert Counter(cleaned) == Counter(expected)


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = corpus.with_conflicting_columns(
        documents(spark, [(1, BOILERPLATE_LINE)]), "dropped", "lines", "N_LINES"
    )
    corpus.assert_input_columns_preserved(
        drop_common_lines(docs).filter("n_lines = 1"), "dropped", "lines"
    )
    assert drop_common_lines(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    lines_by_doc = {
        doc_id: (text or "").split("\n")
        for doc_id, text in corpus.read_document_texts(sample_dir).items()
    }
    key_by_line = {
        line: corpus.ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
        for lines in lines_by_doc.values()
        for line in lines
    }
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_key[key_by_line[line]].add(doc_id)
    last_doc_by_key = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 40 and len(ids) >= 5
    }

    rows = collect_rows_by_key(reports.common_lines_report(spark, sample_dir), "doc_id")
    assert rows.keys() == lines_by_doc.keys() and last_doc_by_key
    for doc_id, lines in lines_by_doc.items():
        expected_lines = [
            line
            for line in lines
            if last_doc_by_key.get(key_by_line[line], doc_id) == doc_id
        ]
        assert rows[doc_id][1:] == (
            len(lines),
            len(lines) - len(expected_lines),
            corpus.sha256("\n".join(expected_lines)),
        )


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    report = reports.common_lines_report(spark, sample_dir)
    assert_same_rows(report, corpus.run_sql(reports_sql.COMMON_LINES, sample_dir))
    assert report.filter(
        "n_dropped > 0"
    ).count() and "Python" not in corpus.get_executed_plan(report)
