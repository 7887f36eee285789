"""Tests for the catalog and the scheduled monitoring jobs that query it."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sensorlake.errors import MissingInputError
from sensorlake.functions.times import utc_today
from sensorlake.plans.monitor import monitor_model, monitor_rules
from sensorlake.queries.reporting import feature_model_pass
from sensorlake.sources import catalog, lake
from tests.building import TODAY, data_files, make_reading, silver, write_capture
from tests.comparing import assert_same_rows


@pytest.fixture
def database(spark, at):
    name = f"lake_{uuid.uuid4().hex}"
    paths = {table: at(f"the lake/{table}") for table in catalog.LAKE_TABLES}
    catalog.register_tables(spark, name, paths, at("warehouse"))
    return name


@pytest.fixture
def add_to_silver(spark, at):
    return lambda *rows: lake.silver_table(spark, at("the lake/silver")).append(
        silver(spark, rows)
    )


def read_alerts(spark, path: str):
    return lake.alerts_table(spark, path).read()


def test_new_partitions_are_queryable_after_discovery(
    spark, database, add_to_silver, at
):
    sql = "SELECT value FROM IDENTIFIER(:table) WHERE site = :site"
    parameters = {
        "table": catalog.table_name(database, "silver"),
        "site": "o'clock 4/east",
    }
    add_to_silver(make_reading(0, 1, site=parameters["site"]), make_reading(0, 2))
    assert catalog.query_tables(spark, sql, parameters).isEmpty()

    files_before = data_files(at("the lake"))
    catalog.register_tables(spark, database, {"silver": at("the lake/silver")})
    assert_same_rows(catalog.query_tables(spark, sql, parameters), [(1.0,)])
    assert data_files(at("the lake")) == files_before


def test_repeated_monitor_runs_upsert_single_daily_alert(
    spark, database, add_to_silver, at
):
    add_to_silver(make_reading(0, 20), make_reading(-1, 99))
    assert_same_rows(
        monitor_rules(spark, database, at("alerts"), TODAY), [(TODAY, 0, None)]
    )
    assert read_alerts(spark, at("alerts")).isEmpty()

    silver_path = at("the lake/silver")
    Path(silver_path, max(data_files(silver_path))).with_name(
        "manifest.csv"
    ).write_text("file,rows")
    for site in ("mill", "new"):
        add_to_silver(make_reading(1, 99, site=site))
        monitor_rules(spark, database, at("alerts"), TODAY)
    alert_texts = "IoT Anomaly Detected", "Detected 2 anomalies in Silver today."
    assert_same_rows(
        read_alerts(spark, at("alerts")), [("daily", "2024-01-30", 2, *alert_texts)]
    )


def test_monitor_defaults_to_current_utc_date(spark, database, at):
    start_date = utc_today()
    assert (
        start_date
        <= monitor_rules(spark, database, at("alerts")).first().as_of
        <= utc_today()
    )


def test_failed_monitor_run_raises_and_writes_no_alert(spark, database, at):
    with pytest.raises(AnalysisException):
        monitor_rules(spark, "no_such_database", at("alerts"), TODAY)
    with pytest.raises(MissingInputError):
        monitor_model(spark, database, at("no model"), at("alerts"), TODAY)
    assert read_alerts(spark, at("alerts")).isEmpty()


def test_feature_model_run_stores_anomalies_and_notifies_once(spark, at):
    rows = [
        make_reading(step - 100, 55 if step == 150 else 20 + step % 5 / 10)
        for step in range(200)
    ]
    rows += [make_reading(1, 20, "too short"), make_reading(1e6, 99)]
    scored_rows = feature_model_pass(
        spark, write_capture(at("in"), silver_readings=rows)
    ).collect()
    anomalies = [row for row in scored_rows if row.score > row.threshold]
    assert len(scored_rows) == 100 and 55 in {anomaly.value for anomaly in anomalies}
    assert all(row.gold_rows == (row in anomalies) for row in scored_rows)
    message = f"The model found {len(anomalies)} anomalies on 2024-01-30."
    assert {(row.notices, row.message) for row in scored_rows} == {(1, message)}
