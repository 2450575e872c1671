"""Tests for the command-line interface."""

import pytest

from tests.comparing import read_report
from wearline import cli


def test_every_job_prints_help(capsys):
    for args in [[], *([name] for name in cli.JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0 and capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_passes_options_to_job_and_saves_result(tiny_dir, tmp_path, capsys):
    cli.main(
        ["lifetime_histogram", tiny_dir, "--bins", "4", "--output-dir", str(tmp_path)]
    )
    assert sorted(read_report(tmp_path, "result.parquet").bin_no) == [0, 1, 2, 3]
    assert "density" in capsys.readouterr().out
