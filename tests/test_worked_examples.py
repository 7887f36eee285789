"""Tests for queries on small inputs with hand-computed expected results."""

import math

import pytest

from sensorlake.queries import ingestion, signals, upkeep
from tests.building import (
    TEMP,
    TODAY,
    minute,
    make_payload,
    make_reading,
    write_capture,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def result(spark, at):
    return lambda query, **tables: query(spark, write_capture(at("capture"), **tables))


def expected_path_length(size: int) -> float:
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def test_recovery_parses_epoch_timestamps_and_deduplicates(result):
    epoch_seconds = int(minute(1).timestamp())
    payloads = [
        make_payload(value=70.0, ts=epoch_seconds),
        make_payload(value=5.0, ts=epoch_seconds * 1000 + 250),
    ]
    payloads += [
        make_payload(ts="noon"),
        make_payload(ts=12345),
        make_payload(device=None, ts=epoch_seconds),
        make_payload(2),
    ]
    events = [(1, payload, minute(5 + i)) for i, payload in enumerate(payloads)]
    recovered_df = result(ingestion.quarantine_recovery, bronze_events=events)
    assert_same_rows(recovered_df, [(*make_reading(1, 70), True, TODAY)])


def test_alert_is_resent_only_when_anomaly_count_changes(result):
    late_readings = [
        (*make_reading(2, 80), minute(2_000)),
        (*make_reading(-2, 20), minute(2_000)),
    ]
    stored_readings = [make_reading(-1, 70), make_reading(1, 70)]
    notifications_df = result(
        upkeep.alert_notifications,
        silver_readings=stored_readings,
        late_readings=late_readings,
    )
    expected_counts = [("2024-01-29", 1), ("2024-01-30", 1), ("2024-01-30", 2)]
    assert_same_rows(notifications_df.select("scope", "anomalies"), expected_counts)


def test_median_lag_detects_clock_skew_and_ignores_single_late_reading(result):
    lags = {"ok": [0, 0.5, 900], "ahead": [-3, -2], "behind": [1.5], "edge": [1]}
    events = [
        (1, make_payload(device=device_id), minute(lag))
        for device_id in lags
        for lag in lags[device_id]
    ]
    assert_same_rows(
        result(ingestion.device_clock_offsets, bronze_events=events),
        [
            ("ok", 3, 30.0, "ok"),
            ("ahead", 2, -150.0, "ahead"),
            ("behind", 1, 90.0, "behind"),
            ("edge", 1, 60.0, "ok"),
        ],
    )


def test_offset_gaps_and_out_of_order_timestamps_are_counted_per_partition(result):
    record_metadata = [(0, 5, 0), (0, 6, 2), (0, 9, 1), (0, 11, 3), (1, 0, 0)]
    records = [
        (partition, offset, b"", minute(time))
        for partition, offset, time in record_metadata
    ]
    audit_df = result(ingestion.topic_offset_audit, topic_records=records)
    assert_same_rows(audit_df, [(0, 4, 3, 2, 2, 1, 60.0), (1, 1, 0, 0, 0, 0, 0.0)])


def test_mean_kinetic_temperature_weights_high_temperatures_more(result):
    # The last value is forward-filled for an hour, so the 40 C reading covers 1/8 of the duration.
    readings = [make_reading(0, 20), make_reading(45, 40), make_reading(60, 20)]
    mean_arrhenius_term = 0.875 * math.exp(-10_000 / 293.15) + 0.125 * math.exp(
        -10_000 / 313.15
    )
    assert_same_rows(
        result(signals.mean_kinetic_temperature, silver_readings=readings),
        [("a", "mill", TODAY, 22.5, -10_000 / math.log(mean_arrhenius_term) - 273.15)],
    )


def test_deadband_suppresses_repeat_alarms_near_threshold(result):
    readings = [
        make_reading(*point) for point in enumerate([59, 61, 59, 62, 58, 59, 61])
    ]
    assert_same_rows(
        result(signals.deadband_alarms, silver_readings=readings),
        [
            ("a", TEMP, "mill", minute(1), minute(4), 3, 2),
            ("a", TEMP, "mill", minute(6), None, 1, 1),
        ],
    )


def test_site_history_opens_new_interval_when_device_returns(result):
    sites = ["mill", None, "mill", "kiln", "mill"]
    readings = [make_reading(step, 20, site=site) for step, site in enumerate(sites)]
    assert_same_rows(
        result(signals.device_site_history, silver_readings=readings),
        [
            ("a", "mill", minute(0), minute(2), minute(3)),
            ("a", "kiln", minute(3), minute(3), minute(4)),
            ("a", "mill", minute(4), minute(4), None),
        ],
    )
