"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from airside import cli
from tests.tables import list_data_files


def test_runs_job_with_typed_options(spark, odd_dir, tmp_path, output):
    options = [
        "--data-dir",
        odd_dir,
        "--output",
        output,
        "--run-date",
        "2008-03-05",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["weather_monthly_append", *options])
    assert [name.rsplit("/", 1)[0] for name in list_data_files(output)] == [
        "year=2008/month=2"
    ]
    assert spark.read.parquet(f"{tmp_path}/result").first().time == "2008-02-29T01:00"


def test_prints_report_to_stdout(spark, odd_dir, capsys):
    cli.main(
        ["posts_keyword_filter", "--data-dir", odd_dir, "--keywords", "edited", "Bus"]
    )
    assert "edited,Bus" in capsys.readouterr().out


def test_write_job_requires_output_option(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["flights_unified", "--data-dir", odd_dir])
    assert "--output" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())
