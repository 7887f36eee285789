"""Tests that maintenance jobs are idempotent and modify only the affected data."""

import pytest

from sensorlake import schemas
from sensorlake.errors import MissingInputError
from sensorlake.plans import gold, ledger, monitor, silver
from sensorlake.queries import ingestion, upkeep, upkeep_sql
from sensorlake.sources import lake
from sensorlake.sources.bronze import append_bronze
from sensorlake.sources.models import load_model
from sensorlake.streaming.runner import AVAILABLE_NOW
from sensorlake.streaming.silver import start_silver
from sensorlake.streaming.windows import start_window_kpis, window_kpi_table
from tests.building import (
    TEMP,
    TODAY,
    YESTERDAY,
    data_files,
    add_parquet_file,
    frame,
    minute,
    make_payload,
    make_reading,
    write_capture,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

STORED_READINGS = [
    make_reading(-5, 20),
    make_reading(5, 21),
    make_reading(5, 21),
    make_reading(6, 65),
]


@pytest.fixture
def stored(spark, at):
    silver.import_readings(
        spark, add_parquet_file(at("export"), STORED_READINGS), at("silver")
    )
    return lake.silver_table(spark, at("silver"))


@pytest.fixture
def late(at):
    rows = [(*make_reading(5.01, 99), minute(50)), (*make_reading(None, 1), minute(50))]
    rows += [(*make_reading(7, 31), minute(50)), (*make_reading(7, 30), minute(51))]
    return add_parquet_file(at("late"), rows, schemas.LATE_READING)


def test_merge_inserts_new_keys_once_without_rewriting_files(spark, stored, late, at):
    files_before = data_files(stored.path)
    for _ in range(2):
        silver.merge_late_readings(spark, late, stored.path, at("quarantine"))
    assert_same_rows(
        stored.read().select(schemas.READING.names),
        [*STORED_READINGS, make_reading(7, 31)],
    )
    assert files_before < data_files(stored.path)
    rejects_df = lake.late_quarantine_table(spark, at("quarantine")).read()
    assert_same_rows(rejects_df.select("value", "reason"), [(1.0, "bad_time")])


def test_reflagging_updates_the_stored_flags(spark, stored, at):
    rules_path = add_parquet_file(
        at("rules"), [(1, TEMP, None, minute(0), 22.0, 70.0)], schemas.THRESHOLD_RULE
    )
    files_before = data_files(stored.path)
    assert silver.reflag_silver(spark, stored.path, rules_path).count() == 3
    assert silver.reflag_silver(spark, stored.path, rules_path).isEmpty()
    assert_same_rows(
        stored.read().drop("event_date"),
        [(*row, row[3] == 21) for row in STORED_READINGS],
    )
    assert data_files(stored.path) & files_before == {min(files_before)}


def test_backfill_overwrites_silver_and_quarantine(spark, stored, at):
    events = [(2, make_payload(1, 10.0)), (1, make_payload(1, 11.0)), (1, "{}")]
    bronze_df = frame(
        spark, [(*event, minute(1)) for event in events], schemas.BRONZE_EVENT
    )
    append_bronze(bronze_df, at("bronze"))
    for _ in range(2):
        silver.backfill_silver(spark, at("bronze"), stored.path, at("quarantine"))
    assert_same_rows(stored.read(), [(*make_reading(1, 11), False, TODAY)])
    rejects_df = lake.quarantine_table(spark, at("quarantine")).read()
    assert_same_rows(rejects_df.select("json"), [("{}",)])


def test_gold_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, stored, late, at
):
    gold.build_aggregates(spark, stored.path, at("gold"))
    files_before = data_files(at("gold"))
    for _ in range(2):
        gold.refresh_aggregates(spark, stored.path, late, at("gold"))
    daily_counts_df = (
        lake.gold_aggregates_table(spark, at("gold"))
        .read()
        .select("event_date", "readings")
    )
    assert_same_rows(daily_counts_df, [(YESTERDAY, 1), (TODAY, 6), (None, 1)])
    assert data_files(at("gold")) & files_before == {min(files_before)}


def test_counts_accumulate_across_late_batches(spark, stored, at):
    for arrival_minute in (50, 60):
        late_path = add_parquet_file(
            at(f"{arrival_minute}"),
            [(*make_reading(7, 90), minute(arrival_minute))],
            schemas.LATE_READING,
        )
        gold.refresh_aggregates(spark, stored.path, late_path, at("gold"))
        monitor.backfill_daily_alerts(spark, stored.path, at("alerts"), late_path)
    gold_table = lake.gold_aggregates_table(spark, at("gold"))
    assert_same_rows(gold_table.read().select("readings"), [(5,)])
    assert_same_rows(
        lake.alerts_table(spark, at("alerts")).read().select("anomalies"), [(3,)]
    )
    gold.build_aggregates(spark, stored.path, at("gold"))
    assert_same_rows(gold_table.read().select("readings"), [(1,), (5,)])


def test_stream_deduplicates_against_recovered_and_merged_readings(spark, late, at):
    output_paths = [at(name) for name in ("silver", "ledger", "quarantine", "alerts")]

    def ingest_batch(batch_id, *payloads):
        events = [(batch_id, payload, minute(9)) for payload in payloads]
        append_bronze(frame(spark, events, schemas.BRONZE_EVENT), at("bronze"))
        start_silver(
            spark, at("bronze"), *output_paths, at("state"), AVAILABLE_NOW
        ).awaitTermination()

    ingest_batch(1, make_payload(value=1.0, ts=int(minute(1).timestamp())))
    silver.recover_rejects(spark, at("quarantine"), at("silver"), at("ledger"))
    silver.merge_late_readings(
        spark, late, at("silver"), at("late rejects"), at("ledger")
    )
    ingest_batch(2, make_payload(1, 1.0), make_payload(7, 31.0), make_payload(8, 2.0))
    values_df = lake.read_silver(spark, at("silver")).select("value")
    assert_same_rows(values_df, [(1.0,), (99.0,), (31.0,), (2.0,)])


def test_compaction_does_not_affect_streaming_counts(spark, stored, late, at):
    def run_stream_and_count_readings():
        start_window_kpis(
            spark, stored.path, at("kpis"), at("state"), trigger=AVAILABLE_NOW
        ).awaitTermination()
        return sum(
            row.readings for row in window_kpi_table(spark, at("kpis")).read().collect()
        )

    assert run_stream_and_count_readings() == 4
    silver.merge_late_readings(spark, late, stored.path, at("quarantine"))
    files_before = data_files(stored.path)
    silver.compact_silver(spark, stored.path)
    assert data_files(stored.path) != files_before
    assert run_stream_and_count_readings() == 5


def test_read_silver_raises_when_only_non_parquet_files_exist(spark, tmp_path):
    (tmp_path / "metric=temp_c").mkdir()
    (tmp_path / "metric=temp_c" / "manifest.csv").write_text("file,rows")
    with pytest.raises(MissingInputError, match=".parquet"):
        lake.read_silver(spark, str(tmp_path))


def test_rescoring_clears_dates_with_no_remaining_anomalies(spark, stored, at):
    for threshold, since in ((0.0, None), (1.0, TODAY)):
        model_path = write_capture(
            at(f"{threshold}"), model_meta=[(1, 4, 0.05, threshold, ["value"])]
        )
        gold.build_anomalies(spark, stored.path, model_path, at("gold"), since)
    anomalies_df = lake.gold_anomalies_table(spark, at("gold")).read()
    assert_same_rows(anomalies_df.select("event_date"), [(YESTERDAY,)])


def test_ledger_repair_is_idempotent(spark, stored, at):
    keys_path = add_parquet_file(
        at("keys"), [("a#2024-01-30T00:05:00Z",), ("stub",)], schemas.LEDGER_KEY
    )
    for _ in range(2):
        ledger.import_keys(spark, keys_path, at("ledger"))
        report_df = ledger.repair_ledger(spark, stored.path, at("ledger"))
    assert_same_rows(
        report_df, [("2024-01-29", 1, 0, 0), ("2024-01-30", 2, 0, 0), (None, 0, 0, 1)]
    )


def test_compaction_leaves_one_file_per_small_partition(spark, odd_fleet):
    report_df = upkeep.silver_compact(spark, odd_fleet)
    file_count_cols = ["files_before", "files_after"]
    assert_matches_sql(
        report_df.drop(*file_count_cols),
        upkeep_sql.SILVER_PARTITION_CONTENTS,
        odd_fleet,
    )
    counts_before, counts_after = zip(*report_df.select(file_count_cols).collect())
    assert max(counts_before) > 1 and set(counts_after) == {1}


def test_every_reading_is_published(spark, odd_fleet):
    sql = """
        SELECT event_ts, device_id, strftime(event_ts, '%Y-%m-%dT%H:%M:%SZ'), metric, value, site
        FROM silver_readings"""
    published_df = ingestion.publish_readings(spark, odd_fleet)
    assert_same_rows(published_df.drop("payload"), run_sql(sql, odd_fleet))


def test_union_raises_when_an_input_has_no_data_files(spark, late, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").touch()
    with pytest.raises(MissingInputError, match="empty"):
        lake.read_reading_sets(spark, late, str(tmp_path / "empty"))
