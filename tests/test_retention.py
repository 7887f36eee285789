"""Tests that archiving preserves KPIs across reruns, crashes and deletion of expired files."""

import statistics
from pathlib import Path

import pytest

from sensorlake.errors import ArchivedDateError
from sensorlake.operators.gold import compute_kpis
from sensorlake.operators.hourly_summaries import daily_kpis, summarise_hours
from sensorlake.plans.retention import archive_silver, expired_files, retained_kpis
from sensorlake.plans.silver import compact_silver
from sensorlake.sources import lake
from sensorlake.sources.table import Table
from tests.building import TODAY, YESTERDAY, data_files, make_reading, silver
from tests.comparing import assert_same_rows

SPECIAL_CHARS_SITE = "dock 7/b+50%"
STORED_READINGS = [
    make_reading(-5, 20),
    make_reading(-5, 20),
    make_reading(-6, 70),
    make_reading(-90, None, device=None),
]
STORED_READINGS += [
    make_reading(-5, "nan", site=SPECIAL_CHARS_SITE),
    make_reading(5, 21),
    make_reading(None, 3),
]
LATE_READINGS = [
    make_reading(-7, 26),
    make_reading(-7, 1, device="b"),
    make_reading(6, 23),
]


@pytest.fixture
def places(spark, at):
    lake.silver_table(spark, at("silver")).append(silver(spark, STORED_READINGS))
    return spark, at("silver"), at("archive")


def assert_kpis_match_readings(readings, retention_args, summaries: int):
    actual = retained_kpis(*retention_args).toArrow()
    expected_df = compute_kpis(silver(retention_args[0], readings)).drop("anomaly_rate")
    assert_same_rows(actual.drop_columns(["raw_rows", "summaries"]), expected_df)
    assert sum(actual["summaries"].to_pylist()) == summaries
    for row in actual.to_pylist():
        assert (row["raw_rows"] == 0) == (row["event_date"] == YESTERDAY)


def test_late_readings_merge_into_hourly_summaries_after_crash(
    spark, at, places, monkeypatch
):
    archive_silver(*places, TODAY)
    lake.silver_table(spark, at("silver")).append(silver(spark, LATE_READINGS))
    original_overwrite = Table._overwrite_partitions

    def fail_after_partial_write(table, df):
        original_overwrite(table, df.where("kind = 'summary'"))
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_overwrite_partitions", fail_after_partial_write)
        archive_silver(*places, TODAY)
    assert_kpis_match_readings(STORED_READINGS + LATE_READINGS, places, summaries=4)
    archive_silver(*places, TODAY)
    archive_files = data_files(at("archive"))
    archive_silver(*places, TODAY)
    assert data_files(at("archive")) == archive_files
    assert_kpis_match_readings(STORED_READINGS + LATE_READINGS, places, summaries=4)


def test_expired_files_are_listed_but_not_deleted(at, places):
    files_before = data_files(at("silver"))
    archive_silver(*places, TODAY)
    assert data_files(at("silver")) == files_before
    expired_paths = {row.file for row in expired_files(*places).collect()}
    assert expired_paths == {file for file in files_before if str(YESTERDAY) in file}
    for file in expired_paths:
        Path(at("silver"), file).unlink()
    assert expired_files(*places).isEmpty()
    assert_kpis_match_readings(STORED_READINGS, places, summaries=3)


def test_archived_files_are_never_rewritten_under_new_names(spark, at, places):
    table = lake.silver_table(spark, at("silver"))
    archive_silver(*places, TODAY)
    table.append(silver(spark, LATE_READINGS))
    files_before = data_files(at("silver"))
    compact_silver(spark, at("silver"))
    compacted_files = files_before - data_files(at("silver"))
    assert compacted_files and all(str(TODAY) in file for file in compacted_files)
    with pytest.raises(ArchivedDateError):
        table.rewrite_partitions(table.read())
    with pytest.raises(ArchivedDateError):
        table.replace(silver(spark, [make_reading(5, 1)]))


def test_stddev_is_numerically_stable_with_large_mean(spark):
    values = [1e9 + step / 8 for step in range(12)]
    readings_df = silver(
        spark, [make_reading(20 * index, value) for index, value in enumerate(values)]
    )
    [kpis] = daily_kpis(readings_df.limit(0), summarise_hours(readings_df)).collect()
    assert kpis.summaries == 4
    assert kpis.std_value == pytest.approx(statistics.stdev(values), abs=1e-9)
