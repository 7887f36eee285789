"""Tests for physical plan properties that affect query scalability."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sensorlake.operators import gold
from sensorlake.operators.dedup import deduplicate_by_arrival
from sensorlake.operators.ingest import parse_keyed_readings
from sensorlake.queries.capture import Capture
from sensorlake.queries.index import discover_queries
from sensorlake.sources import catalog, lake
from sensorlake.sources.models import load_model
from tests.building import (
    TEMP,
    TODAY,
    YESTERDAY,
    minute,
    make_reading,
    silver,
    write_capture,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "align_vibration_temperature",
        "anomaly_episodes",
        "cusum_shift_alarms",
        "gold_hourly_device_kpis",
        "reporting_gaps",
        "robust_series_outliers",
        "time_out_of_range",
        "trailing_hour_features",
    ],
)
def test_time_series_queries_use_one_scan_and_one_shuffle(
    spark, odd_fleet, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, odd_fleet))
    assert (count(plan, "Scan"), count(plan, "Exchange")) == (1, 1)


def test_scoring_runs_once_and_without_a_shuffle(spark, odd_fleet, plan_of):
    plan = plan_of(
        load_model(spark, odd_fleet).hits(Capture(spark, odd_fleet).silver())
    )
    assert (count(plan, "ArrowEvalPython"), count(plan, "Exchange")) == (1, 0)


def test_filters_on_parsed_fields_do_not_reparse_json(spark, odd_fleet, plan_of):
    readings_df = parse_keyed_readings(Capture(spark, odd_fleet).read("bronze_events"))
    plan = plan_of(readings_df.where("metric = 'temp_c' AND value > 60"))
    assert plan.count("from_json(StructField(device_id") == 1
    assert "Python" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, odd_fleet, plan_of):
    readings_df = parse_keyed_readings(Capture(spark, odd_fleet).read("bronze_events"))
    assert "row_number(), 1, Partial" in plan_of(
        deduplicate_by_arrival(readings_df, "batch_id")
    )


def test_daily_anomaly_count_prunes_partitions_and_columns(spark, at, plan_of):
    lake.silver_table(spark, at("silver")).append(silver(spark, [make_reading(0, 70)]))
    plan = plan_of(
        gold.daily_anomaly_count(lake.read_silver(spark, at("silver")), TODAY)
    )
    assert re.search(r"PartitionFilters: .*= 2024-01-30", plan)
    assert "ReadSchema: struct<is_anomaly:boolean>" in plan


def test_hourly_kpis_repartition_to_bounded_size_before_sorting(
    spark, plan_of, short_tasks
):
    points = [(1, 70), (2, 3), (2, 2)]
    devices = [f"d{n}" for n in range(200)]
    readings = [make_reading(*point, device) for device in devices for point in points]
    hourly_df = gold.hourly_device_kpis(silver(spark, readings))
    plan = plan_of(hourly_df)
    assert re.findall(r"^\(\d+\) (Exchange|Sort)\b", plan, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]
    num_partitions = int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1])
    assert num_partitions * short_tasks >= len(readings)
    expected_kpis = (3, 1, 2.0, 70.0, 25.0, 2.0)
    assert_same_rows(
        hourly_df,
        [(device, TEMP, "mill", minute(0), *expected_kpis) for device in devices],
    )


def test_lake_load_does_not_reshuffle_features(spark, at, shuffled_writes):
    readings = [make_reading(offset, 20) for offset in (-2, -1, 1)]
    capture = write_capture(at("capture"), silver_readings=readings)
    result_df = discover_queries()["lake_tables_register"](spark, capture)
    assert shuffled_writes["features"] == [False, False]
    expected = [("features", YESTERDAY, 2), ("features", TODAY, 1)]
    assert_same_rows(result_df.where("table_name = 'features'"), expected)


def test_lake_load_writes_historical_features_once(spark, at, monkeypatch):
    feature_row_counts = {}
    registered_dates = {}
    original_register = Capture.register

    def make_write_spy(write):
        def write_spy(writer, path, **options):
            write(writer, path, **options)
            for file in Path(path.removeprefix("file:")).rglob("*.parquet"):
                if "ema" in pq.read_schema(file).names:
                    feature_row_counts[file.parent.name, file.name] = pq.read_metadata(
                        file
                    ).num_rows

        return write_spy

    def register_spy(capture, paths):
        database = original_register(capture, paths)
        for name in paths:
            rows = catalog.read_table(spark, database, name).collect()
            registered_dates[name] = {row.event_date for row in rows}
        return database

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, make_write_spy(getattr(DataFrameWriter, method))
        )
    monkeypatch.setattr(Capture, "register", register_spy)
    history = [make_reading(-offset, 90) for offset in range(1, 6)]
    today_rows = [make_reading(1, 90)]
    capture = write_capture(at("capture"), silver_readings=history + today_rows)
    result_df = discover_queries()["lake_tables_register"](spark, capture)

    assert registered_dates == dict.fromkeys(catalog.LAKE_TABLES, {YESTERDAY})
    expected = [(name, TODAY, 1) for name in catalog.LAKE_TABLES]
    assert_same_rows(result_df.where(result_df.event_date == TODAY), expected)
    assert sum(feature_row_counts.values()) == len(history) + 2 * len(today_rows)


def test_silver_table_and_feed_exclude_deferred_partition(spark, at):
    table = lake.silver_table(spark, at("silver"))
    feed = table.open_feed()
    appended_rows = [make_reading(-1, 20), make_reading(None, 21)]
    today_rows = [make_reading(1, 22)]
    with table.append_all_but(
        silver(spark, appended_rows + today_rows), TODAY
    ) as deferred_df:
        assert_same_rows(deferred_df.select("value"), [(22.0,)])
    for target in (table, feed):
        assert_same_rows(target.read().select("value"), [(20.0,), (21.0,)])
