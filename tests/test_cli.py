"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_accepts_options_and_saves_result(spark, data_dir, tmp_path):
    cli.main(["first_rows", data_dir, "--n", "3", "--save", str(tmp_path / "preview")])
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 3


def test_passes_as_of_and_output_dir_to_job(data_dir, warehouse, capsys):
    cli.main(
        [
            "table_freshness",
            data_dir,
            "--as-of",
            "2026-10-15 07:05",
            "--output-dir",
            warehouse.root,
        ]
    )
    assert "t-36" in capsys.readouterr().out
    assert warehouse.tables() == ["table_freshness"]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "daily_monitoring_run" in capsys.readouterr().out
