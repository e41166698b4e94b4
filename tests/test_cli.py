"""Tests for CLI options, reports and exit codes."""

import json
from datetime import date

import pytest

from hourloom import catalogue, cli
from tests.support import station, collect_tuples, write_tables


def test_every_job_and_query_has_docstring():
    functions = [
        *catalogue.discover_jobs().values(),
        *catalogue.discover_queries().values(),
    ]
    assert all(function.__doc__ for function in functions)
    assert "merge-feeds" in cli.build_parser(catalogue.discover_jobs()).format_help()


def test_option_types_are_inferred_from_job_signature():
    path_args = "--stations s --output o --air-url a --weather-url w"
    typed_args = (
        "--run-at 2025-01-01T07:00+07:00 --first-day 2024-12-01 --connections 2"
    )
    command = f"fetch-payloads {path_args} {typed_args}"
    options = cli.build_parser(catalogue.discover_jobs()).parse_args(command.split())
    assert options.run_at == cli.instant("2025-01-01 00:00")
    assert (options.first_day, options.last_day, options.connections) == (
        date(2024, 12, 1),
        None,
        2,
    )


def test_parses_bounding_box_and_id_list_options():
    path_args = "--pages p --readings r --catalogue c --observations o --output x"
    command = f"build-city-dataset {path_args} --box=-1,2,3,4 --approved 007 A1"
    options = cli.build_parser(catalogue.discover_jobs()).parse_args(command.split())
    assert (options.box, options.approved, options.as_of) == (
        (-1, 2, 3, 4),
        ["007", "A1"],
        None,
    )


def test_rejects_invalid_choice():
    with pytest.raises(SystemExit):
        cli.build_parser(catalogue.discover_jobs()).parse_args(
            "combine-feed --feed soil --landing a --output b".split()
        )


def test_command_prints_report(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "tables", stations=[station(1)])
    output = str(tmp_path / "out")
    options = [
        "--name",
        "pending_downloads",
        "--data-dir",
        data_dir,
        "--output",
        output,
    ]
    assert cli.main(["run-query", *options]) == 0
    assert json.loads(capsys.readouterr().out)["rows_written"] == 2
    assert collect_tuples(spark.read.parquet(output), "feed") == [
        ("air",),
        ("weather",),
    ]


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path, caplog):
    missing_path = str(tmp_path / "absent")
    options = [
        arg
        for name in ("air", "weather", "stations", "output")
        for arg in (f"--{name}", missing_path)
    ]
    assert cli.main(["merge-feeds", *options]) == 1
    assert "missing input: air" in caplog.text
