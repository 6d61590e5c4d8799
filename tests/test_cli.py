"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tests.support import expected_rows, read_report
from touchline import cli
from touchline.plans.outcomes.presets import SEASON_TOTALS


def parse_cli_args(*args: str) -> dict:
    return vars(cli.build_parser().parse_args(args))


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_options_are_parsed_as_job_parameter_types():
    scope_args = parse_cli_args(
        "scoped_training_table", "data", "--leagues", "--seasons", "2015", "2016"
    )
    assert (scope_args["data_dir"], scope_args["leagues"], scope_args["seasons"]) == (
        "data",
        [],
        [2015, 2016],
    )
    assert (
        parse_cli_args("update_then_process", "data", "--no-update")["update"] is False
    )
    training_args = parse_cli_args(
        "process_then_train", "data", "--preset", "season_totals"
    )
    assert training_args["preset"] == SEASON_TOTALS
    holdout_args = parse_cli_args(
        "fit_linear_goals", "data", "--holdout-start", "2020-08-01"
    )
    assert holdout_args["holdout_start"] == datetime(2020, 8, 1)


def test_every_command_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.get_commands().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
    assert "build_match_features" in parser.format_help()


def test_saves_and_prints_result(spark, run, odd_data, tmp_path, capsys):
    run("recent_points", odd_data, "--count", 2, "--save", tmp_path / "points")
    saved_df = spark.read.parquet(str(tmp_path / "points"))
    assert saved_df.count() == len(expected_rows(odd_data, "recent_points"))
    assert saved_df.agg({"n_matches": "max"}).first()[0] == 2
    assert "n_points" in capsys.readouterr().out


def test_save_refuses_to_overwrite_existing_path(run, odd_data):
    with pytest.raises(SystemExit, match="already exists"):
        run("recent_points", odd_data, "--save", odd_data)


def test_builds_raw_folder_from_pages_and_imports_it(spark, run, odd_data, tmp_path):
    run("refresh_folder", tmp_path / "raw", odd_data, "--refreshable", 2020, 2021)
    run("import_folder", tmp_path / "raw", tmp_path / "store")
    stored_df = spark.read.parquet(str(tmp_path / "store/team_matches.parquet"))
    assert stored_df.count() == len(expected_rows(odd_data, "published_matches"))


def test_trains_from_csv_feature_table(run, odd_data, tmp_path):
    features_path = tmp_path / "processed.csv"
    run("build_match_features", odd_data, "--save", features_path, "--csv")
    run("train_from_table", features_path, tmp_path, "--preset", "season_totals")
    last_epoch = read_report(tmp_path, "totals_net_training")["epochs"][-1]
    assert last_epoch["train_rows"] + last_epoch["test_rows"] == len(
        expected_rows(odd_data, "training_table")
    )
