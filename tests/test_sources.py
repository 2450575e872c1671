"""Tests for text file sources, report writing, keyed tables and folder storage."""

import gzip

import pytest

from tests import made_up
from tests.comparing import assert_same_rows, read_report, run_sql
from wearline.plans import ingestion, ingestion_sql, preparation
from wearline.sources.keyed_table import KeyedTable
from wearline.sources.reports import ReportWriter
from wearline.sources.tables import load
from wearline.storage import Folder, create_local_dataframe


@pytest.fixture
def text_dir(tmp_path):
    """Write synthetic delivery files, including one gzipped file and one with CRLF line endings."""
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    files = {
        "train_001.txt": [
            made_up.line(1, 1),
            made_up.line(1, 2),
            "engine cycle",
            made_up.line(2, 7),
            "",
        ],
        "patch_003.txt": [made_up.line(1, 2, t24="99")],
        "test_001.txt": [made_up.line(9, 1) + "\r", made_up.line(4, 3) + "\r"],
        "RUL_001.txt": ["140 ", "7 ", ""],
        "readme.txt": [made_up.line(5, 5)],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines))
    (input_dir / "train_002.txt.gz").write_bytes(
        gzip.compress(made_up.line(3, 30).encode())
    )
    return str(input_dir)


def test_loads_tables_from_text_files(spark, text_dir):
    labels = preparation.label_rul(spark, text_dir).collect()
    assert sorted(labels) == [(1, 1, 2, 1), (1, 2, 2, 0), (2, 7, 7, 0), (3, 30, 30, 0)]
    assert sorted(load(spark, text_dir, "engine_truth").collect()) == [(4, 140), (9, 7)]
    restated_df = (
        load(spark, text_dir, "train_cycles")
        .filter("engine_id = 1 AND cycle_no = 2")
        .orderBy("reading_id")
    )
    assert [row.t24 for row in restated_df.collect()] == [4.5, 99]


def test_glob_selects_single_delivery(spark, text_dir):
    assert preparation.label_rul(spark, f"{text_dir}/*002*").collect() == [
        (3, 30, 30, 0)
    ]


def test_line_ids_are_independent_of_split_size(spark, tmp_path):
    """Input split size depends on cluster size, which can change between actions."""
    for delivery in (2, 10):
        (tmp_path / f"train_{delivery}.txt").write_text(
            "".join(f"{delivery} {n}\n" for n in range(3_000))
        )
    session, loaded_dfs = spark.newSession(), []
    expected = list(
        enumerate(
            (f"{delivery} {n}" for delivery in (2, 10) for n in range(3_000)), start=1
        )
    )
    for split_size in ("128m", "4k"):
        session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
        loaded_dfs.append(load(session, str(tmp_path), "telemetry_lines"))
        for lines_df in loaded_dfs:
            assert sorted(lines_df.select("line_id", "raw_line").collect()) == expected


@pytest.mark.parametrize("table", ["train_cycles", "test_cycles", "engine_truth"])
def test_rejects_duplicate_engine_ids_across_deliveries(spark, tmp_path, table):
    for delivery in (1, 2):
        for file_kind, text in (
            ("train", made_up.line(7, 1)),
            ("test", made_up.line(7, 1)),
            ("RUL", "10"),
        ):
            (tmp_path / f"{file_kind}_{delivery}.txt").write_text(text)
    with pytest.raises(ValueError, match="Deliveries 1 and 2 both bring an engine 7"):
        load(spark, str(tmp_path), table)


def test_rejects_truth_file_with_count_mismatch(spark, tmp_path):
    (tmp_path / "test_3.txt").write_text(made_up.line(1, 1))
    (tmp_path / "RUL_3.txt").write_text("1\n2\n")
    with pytest.raises(ValueError, match="delivery 3 is refused: count_mismatch"):
        load(spark, str(tmp_path), "engine_truth")


def test_reports_missing_truth_file(spark, tmp_path):
    (tmp_path / "test_3.txt").write_text(made_up.line(1, 1))
    assert ingestion.load_rul_truth(spark, str(tmp_path)).collect() == [
        (3, 1, 1, "missing_file", None, None)
    ]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_cycles"):
        load(spark, str(tmp_path), "train_cycles")


def test_parsing_corrupted_lines_matches_reference_sql(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, {"telemetry_lines": made_up.make_corrupted_lines(10_000)}
    )
    parsed_df = ingestion.ingest_telemetry_files(spark, data_dir)
    issues_df = ingestion.quarantine_bad_lines(spark, data_dir)
    assert_same_rows(
        parsed_df,
        run_sql(ingestion_sql.INGEST_TELEMETRY_FILES, data_dir),
        rtol=0,
        atol=0,
    )
    assert_same_rows(issues_df, run_sql(ingestion_sql.QUARANTINE_BAD_LINES, data_dir))


def test_ingestion_is_idempotent(spark, text_dir, tmp_path):
    for _ in range(2):
        ingestion.ingest_telemetry_files(spark, text_dir, str(tmp_path))
    counts_by_kind = (
        read_report(tmp_path, "telemetry.parquet").file_kind.value_counts().to_dict()
    )
    assert counts_by_kind == {"train": 4, "test": 2, "patch": 1}
    assert read_report(tmp_path, "quarantine.parquet").raw_line.tolist() == [
        "engine cycle"
    ]


def test_csv_report_round_trip(spark, tmp_path):
    names = [None, "", " padded ", 'a, "b"', "größer\n\\", "#hash", '""', "\r\n"]
    rows = [(i, name, i / 3 if i else None) for i, name in enumerate(names)]
    df = create_local_dataframe(spark, rows, "n int, name string, x double")
    assert (
        sorted(ReportWriter(spark, str(tmp_path), "test").csv("names", df).collect())
        == rows
    )


def test_telemetry_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    ingestion.upsert_telemetry(spark, awkward_dir, str(tmp_path))
    merged_df = ingestion.upsert_telemetry(spark, awkward_dir, str(tmp_path))
    assert_same_rows(merged_df, run_sql(ingestion_sql.UPSERT_TELEMETRY, awkward_dir))


@pytest.mark.parametrize("bucket_by", [None, "key"])
def test_keyed_table_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, bucket_by
):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], bucket_by, compact_every=2
    )
    expected = {}
    assert table.read().collect() == []
    for version in range(6):
        changes = {version: version, version // 2: None, 99: -version}
        table.upsert(
            create_local_dataframe(spark, changes.items(), table.schema), version
        )
        table.upsert(create_local_dataframe(spark, [(99, 99)], table.schema), version)
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_single_key_upsert_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], "id", compact_every=1)
    table.upsert(spark.range(200), 0)
    (bucket,), files_before = table.buckets_of(spark.range(1)), set(
        table.read().inputFiles()
    )
    table.upsert(spark.range(1), 1)
    touched_files = files_before.symmetric_difference(table.read().inputFiles()) | set(
        table.read([bucket]).inputFiles()
    )
    assert {path.split("/")[-2] for path in touched_files} == {
        f"bucket={bucket}"
    } and len(files_before) == table.n_buckets > 1
    assert sorted(table.read().collect()) == spark.range(200).collect()


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.upsert(spark.range(4).selectExpr("id", "0L AS value"), 0)
    with pytest.raises(Exception, match="stopped by the test"):
        table.upsert(
            spark.range(4).selectExpr(
                "id", "if(id = 3, raise_error('stopped by the test'), 1L) AS value"
            ),
            1,
        )
    assert [row.value for row in table.read().collect()] == [0] * 4
    table.upsert(spark.range(4).selectExpr("id", "1L AS value"), table.next_version())
    assert [row.value for row in table.read().collect()] == [1] * 4


def test_folder_discard_preserves_preexisting_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("")
    folder = Folder(spark, str(tmp_path))
    for name in ("theirs", "ours"):
        folder.write_bytes(name, b"new")
        folder.discard(name)
    assert folder.names("*") == ["theirs"] and folder.read_bytes("theirs") == b""
