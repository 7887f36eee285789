"""Test the command-line interface."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from sensorlake.cli import JOBS, build_parser, main
from sensorlake.sources.models import load_model
from tests.building import add_parquet_file, make_reading
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("command", [*JOBS, "register", "sql", "query"])
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"usage: sensorlake {command}" in capsys.readouterr().out


def test_bronze_defaults_to_latest_offsets_and_one_minute_trigger():
    options = build_parser().parse_args(
        "bronze --topic t --bronze b --checkpoint c".split()
    )
    assert (options.starting, options.trigger) == ("latest", "60 seconds")


def test_durations_require_a_unit():
    command = "live-sessions --silver s --output o --checkpoint c --gap".split()
    assert build_parser().parse_args([*command, "90m"]).gap == timedelta(minutes=90)
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args([*command, "90"])


def test_missing_input_exits_with_clear_error(spark, at):
    with pytest.raises(SystemExit, match="No data files found"):
        main(
            ["features", "--silver", at("silver"), "--features", at("features")], spark
        )


def test_sql_command_queries_imported_readings(spark, at):
    add_parquet_file(at("export"), [make_reading(0, 20), make_reading(1, 70)])
    main(
        ["import-readings", "--readings", at("export"), "--silver", at("silver")], spark
    )
    spark.sql(f"CREATE DATABASE plant LOCATION '{at('warehouse')}'")
    sql_args = [
        "--save",
        at("out"),
        "sql",
        "--database",
        "plant",
        "--table",
        f"silver={at('silver')}",
    ]
    session = spark.newSession()
    main(
        [
            *sql_args,
            "SELECT value FROM silver WHERE value > :least",
            "--param",
            "least=50",
        ],
        session,
    )
    assert_same_rows(spark.read.parquet(at("out")), [(70.0,)])
    with pytest.raises(AnalysisException):
        main([*sql_args, "SELECT nothing FROM silver"], session)


def test_train_command_applies_forest_hyperparameters(spark, at, capsys):
    add_parquet_file(at("silver"), [make_reading(step, step) for step in range(9)])
    main(
        ["train", "--silver", at("silver"), "--model", at("model"), "--trees", "3"],
        spark,
    )
    assert "Saved model version 1" in capsys.readouterr().out
    model = load_model(spark, at("model"))
    assert (model.trees, model.sample_size) == (3, 9)
