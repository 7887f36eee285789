"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import dataclasses
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.errors import MissingInputError, ArchivedDateError, TooFewRowsError
from sensorlake.functions.times import DAY, HOUR, MINUTE, SECOND
from sensorlake.plans import (
    features,
    gold,
    ledger,
    monitor,
    retention,
    silver,
    summaries,
    training,
)
from sensorlake.plans.late import absorb_late_delivery
from sensorlake.plans.notify import publish_alerts
from sensorlake.queries.index import discover_queries
from sensorlake.session import build_session
from sensorlake.sources import catalog
from sensorlake.streaming import (
    chain,
    dedup,
    matching,
    scoring,
    series_state,
    sessions,
    windows,
)
from sensorlake.streaming.bronze import start_bronze
from sensorlake.streaming.silver import start_silver

JOBS: dict[str, Callable] = {
    "bronze": start_bronze,
    "silver": start_silver,
    "topic-to-gold": chain.run_topic_to_gold,
    "publish": silver.publish_readings,
    "import-readings": silver.import_readings,
    "backfill-silver": silver.backfill_silver,
    "merge-late": silver.merge_late_readings,
    "absorb-late": absorb_late_delivery,
    "recover-rejects": silver.recover_rejects,
    "reflag": silver.reflag_silver,
    "compact-silver": silver.compact_silver,
    "archive-silver": retention.archive_silver,
    "expired-files": retention.expired_files,
    "retained-kpis": retention.retained_kpis,
    "report-load": silver.report_load,
    "import-keys": ledger.import_keys,
    "repair-ledger": ledger.repair_ledger,
    "compact-ledger": ledger.compact_ledger,
    "features": features.build_features,
    "extend-features": features.extend_features,
    "refresh-features": features.refresh_features,
    "gold-aggregates": gold.build_aggregates,
    "refresh-aggregates": gold.refresh_aggregates,
    "gold-anomalies": gold.build_anomalies,
    "summarise-devices": summaries.summarise_devices,
    "summarise-ledger": summaries.summarise_ledger,
    "train": training.train_model,
    "train-on-features": training.train_feature_model,
    "train-per-group": training.train_group_models,
    "retrain-and-compare": training.retrain_and_compare,
    "monitor-rules": monitor.monitor_rules,
    "monitor-model": monitor.monitor_model,
    "backfill-alerts": monitor.backfill_daily_alerts,
    "notify": publish_alerts,
    "live-dedup": dedup.start_dedup,
    "live-bounded-dedup": dedup.start_bounded_dedup,
    "live-kpis": windows.start_window_kpis,
    "live-anomaly-rates": windows.start_anomaly_rates,
    "live-sessions": sessions.start_anomaly_sessions,
    "live-silences": sessions.start_silence_alerts,
    "live-series": series_state.start_series_state,
    "live-heat-vibration": matching.start_heat_vibration_match,
    "live-scoring": scoring.start_record_scoring,
    "live-retraining": scoring.score_and_retrain,
}

_DURATION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, exiting with a non-zero status on any failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sensorlake").setLevel(logging.INFO)
    spark = spark or build_session(f"sensorlake {args.command}")
    try:
        if getattr(args, "table", None):
            catalog.register_tables(spark, args.database, dict(args.table))
        _handle_result(_run_job(spark, args), args)
    except (MissingInputError, ArchivedDateError, TooFewRowsError) as error:
        raise SystemExit(f"sensorlake: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all `JOBS` and the `register`, `sql` and `query` commands."""
    parser = argparse.ArgumentParser(
        prog="sensorlake", description="Sensor telemetry on Spark."
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write a resulting table here as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or print so many"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, **_get_help_kwargs(job))
        for parameter in _get_job_parameters(job):
            _add_option(
                job_parser, parameter.name, parameter.annotation, parameter.default
            )

    register_parser = subparsers.add_parser(
        "register", help="Create the database and its external tables."
    )
    _add_option(register_parser, "database", str)

    sql_parser = subparsers.add_parser(
        "sql", help="Answer SQL with :named parameters on those tables."
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    _add_option(sql_parser, "database", str)

    query_parser = subparsers.add_parser(
        "query", help="Run a named report over a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in discover_queries().items():
        query_subparsers.add_parser(name, **_get_help_kwargs(query_fn)).add_argument(
            "data_dir"
        )
    return parser


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function)
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.command == "register":
        return spark.sql(
            "SHOW TABLES IN IDENTIFIER(:database)", {"database": args.database}
        )
    if args.command == "sql":
        spark.catalog.setCurrentDatabase(args.database)
        return catalog.query_tables(spark, args.statement, dict(args.param))
    if args.command == "query":
        return discover_queries()[args.name](spark, args.data_dir)
    job = JOBS[args.command]
    return job(
        spark,
        *(
            _get_option_value(args, param.name, param.annotation)
            for param in _get_job_parameters(job)
        ),
    )


def _handle_result(result: object, args: argparse.Namespace) -> None:
    """Await termination of a streaming query, or save or print a batch result."""
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if args.save:
            result.write.parquet(args.save)
        case DataFrame():
            result.show(args.show, truncate=False)
        case int():
            print(f"Saved model version {result}")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    param_type: type,
    default=inspect.Parameter.empty,
) -> None:
    if dataclasses.is_dataclass(param_type):
        for field in dataclasses.fields(param_type):
            _add_option(parser, field.name, field.type, field.default)
        return
    param_type, *_ = get_args(param_type) or [param_type]
    converter = {date: date.fromisoformat, timedelta: _parse_duration}.get(
        param_type, param_type
    )
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=converter, required=True)
    else:
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )
    if name == "database":
        parser.add_argument(
            "--table",
            type=_parse_key_value,
            action="append",
            metavar="NAME=PATH",
            help=f"register a folder first; NAME is one of {', '.join(catalog.LAKE_TABLES)}",
        )


def _get_option_value(args: argparse.Namespace, name: str, param_type: type) -> object:
    if dataclasses.is_dataclass(param_type):
        return param_type(
            *(getattr(args, field.name) for field in dataclasses.fields(param_type))
        )
    return getattr(args, name)


def _parse_duration(text: str) -> timedelta:
    if not re.fullmatch(r"\d+[smhd]", text):
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 90s, 30m, 6h or 1d: {text}"
        )
    return int(text[:-1]) * _DURATION_UNITS[text[-1]]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE: {text}")
    return name, value
