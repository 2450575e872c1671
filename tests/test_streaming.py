"""Streaming tables must be correct after every batch, in any arrival order, and recover from any interruption."""

from dataclasses import replace

import pytest

from tests import made_up
from tests.comparing import assert_same_rows, read_report, run_sql
from wearline.plans import ingestion, live

SOURCE_TABLE_BY_JOB = {
    "stream_ingest_lines": "telemetry_lines",
    "stream_engine_state": "test_cycles",
    "stream_rul_labels": "train_cycles",
    "stream_sensor_statistics": "test_cycles",
    "stream_model_error": "model_scores",
    "stream_sequence_scoring": "test_cycles",
}


def stop_between_commit_and_checkpoint(table):
    def commit_then_fail(changes, batch_id):
        table.commit(changes, batch_id)
        raise InterruptedError("stopped by the test")

    replace(table, commit=commit_then_fail).start().awaitTermination()


def test_ingest_counts_match_written_rows_after_rerun(spark, awkward_dir, tmp_path):
    live.stream_ingest_lines(spark, awkward_dir, str(tmp_path), files_per_batch=2)
    counts_pdf = live.stream_ingest_lines(spark, awkward_dir, str(tmp_path)).toPandas()
    for name, counts in (
        ("telemetry", counts_pdf.n_accepted),
        ("quarantine", counts_pdf.n_rejected),
    ):
        line_ids = read_report(tmp_path, name).line_id
        assert line_ids.is_unique and len(line_ids) == counts.sum()


def test_removes_model_when_all_scores_are_retracted(spark, tmp_path):
    tables = {
        "train_cycles": made_up.make_failure_rows([10]),
        "model_scores": [(1, 5, 1, 4, 9.0)],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    assert live.stream_model_error(
        spark, data_dir, str(tmp_path / "out")
    ).collect() == [(5, 1, 3.0, 3.0, -3.0)]
    made_up.write_part(data_dir, "model_scores", [(2, 5, 1, 4, None)], part=1)
    assert (
        live.stream_model_error(spark, data_dir, str(tmp_path / "out")).collect() == []
    )


def test_retracting_large_error_preserves_precision(spark, tmp_path):
    tables = {
        "train_cycles": made_up.make_failure_rows([10, 10]),
        "model_scores": [(1, 5, 1, 4, 3e38), (2, 5, 2, 4, 5.5)],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    assert live.stream_model_error(spark, data_dir).first().rmse > 1e38
    made_up.write_part(data_dir, "model_scores", [(3, 5, 1, 4, 5.5)], part=1)
    assert live.stream_model_error(spark, data_dir).collect() == [(5, 2, 0.5, 0.5, 0.5)]


@pytest.mark.parametrize(
    "job",
    [live.stream_model_error, live.stream_sequence_scoring, ingestion.upsert_telemetry],
)
def test_appending_to_static_table_invalidates_previous_results(spark, tmp_path, job):
    static_table = "networks" if job is live.stream_sequence_scoring else "train_cycles"
    tables = made_up.awkward_tables()
    output_dir = str(tmp_path / "out")
    initial_rows = {
        "networks": [],
        "train_cycles": [row for row in tables["train_cycles"] if row[2] == 1],
    }[static_table]
    data_dir = made_up.write_tables(
        tmp_path / "data", tables | {static_table: initial_rows}
    )
    rows_before = job(spark, data_dir).collect()
    if job is live.stream_model_error:
        job(spark, data_dir, output_dir)

    made_up.write_part(data_dir, static_table, tables[static_table], part=1)
    updated_df = job(spark, data_dir)
    assert_same_rows(
        updated_df, job(spark, data_dir, str(tmp_path / "fresh")).toArrow()
    )
    assert set(updated_df.collect()) != set(rows_before)
    if job is live.stream_model_error:
        with pytest.raises(ValueError, match="made from other lifetimes"):
            job(spark, data_dir, output_dir)


def test_reprocesses_overwritten_source_table(spark, tmp_path):
    for lifetime in (10, 5):
        data_dir = made_up.write_tables(
            tmp_path, {"train_cycles": made_up.make_failure_rows([lifetime])}
        )
        assert live.stream_rul_labels(spark, data_dir).collect() == [
            (1, lifetime, 1, 0)
        ]


def test_rul_labels_for_edge_case_rows(spark, tmp_path):
    # Synthetic edge cases: null engine, cycle and reading IDs, duplicates, restated cycles and a negative cycle.
    first_batch = [
        (1, 1, None, 900),
        (2, 1, 1, None),
        (None, 1, 1, 1),
        (3, 1, 1, 2),
        (3, 1, 1, 2),
        (5, 1, 1, 200),
    ]
    second_batch = [
        (4, 1, 1, 200),
        (6, 1, 1, 2),
        (7, 1, 1, 203),
        (2**62 + 1, 1, -2, -300),
        (9, 1, -2, 0),
    ]
    data_dir = made_up.write_tables(tmp_path, {"train_cycles": first_batch})
    assert sorted(live.stream_rul_labels(spark, data_dir).collect()) == [
        (1, 1, None, 125),
        (1, 2, 3, 125),
        (1, 200, 5, 0),
    ]
    made_up.write_part(data_dir, "train_cycles", second_batch, part=1)
    made_up.write_part(data_dir, "train_cycles", [], part=2)
    assert sorted(
        live.stream_rul_labels(spark, data_dir, files_per_batch=1).collect()
    ) == [
        (-2, -300, 2**62 + 1, 125),
        (-2, 0, 9, 0),
        (1, 1, None, 125),
        (1, 2, 6, 125),
        (1, 200, 5, 3),
        (1, 203, 7, 0),
    ]
