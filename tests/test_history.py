"""Test that, with 30 days of history, a trigger neither reads nor lists unaffected partitions."""

import pytest

from sensorlake import schemas
from sensorlake.plans.ledger import import_keys
from sensorlake.sources import lake
from sensorlake.sources.bronze import append_bronze
from sensorlake.streaming import dedup, sessions
from sensorlake.streaming.runner import AVAILABLE_NOW
from sensorlake.streaming.silver import start_silver
from tests.building import (
    data_files,
    add_parquet_file,
    frame,
    minute,
    out_of_bounds,
    make_payload,
    make_reading,
    silver,
)
from tests.comparing import assert_same_rows

MINUTES_PER_DAY = 24 * 60
MIDNIGHT_OFFSETS = [-day * MINUTES_PER_DAY for day in range(30)]


def is_old(file: str) -> bool:
    return file.partition("=")[2] < "2024-01-28"


@pytest.fixture
def run(spark, at):
    """Return a function that appends input rows and runs a streaming job to completion."""

    def run_stream(start_query, rows, schema=schemas.READING, **options):
        source = add_parquet_file(at("input.parquet"), rows, schema)
        paths = {"output": at("output"), "checkpoint": at("state")}
        start_query(
            spark, source, **paths, trigger=AVAILABLE_NOW, **options
        ).awaitTermination()

    return run_stream


def make_events(*offsets: float) -> list[tuple]:
    return [(1, make_payload(offset), minute(offset)) for offset in offsets]


def test_key_lookups_read_only_matching_hour_partitions(spark, at):
    def write_keys(name, *offsets):
        rows = [(f"a#{minute(offset):%Y-%m-%dT%H:%M:%SZ}",) for offset in offsets]
        return add_parquet_file(at(name), rows, schemas.LEDGER_KEY)

    import_keys(spark, write_keys("old", *MIDNIGHT_OFFSETS, 600), at("ledger"))
    append_bronze(
        frame(spark, make_events(600, 601), schemas.BRONZE_EVENT), at("bronze")
    )
    outputs = [at(name) for name in ("silver", "ledger", "quarantine", "alerts")]
    with out_of_bounds(at("ledger"), lambda file: "2024-01-30T10" not in file):
        start_silver(
            spark, at("bronze"), *outputs, at("state"), AVAILABLE_NOW
        ).awaitTermination()
        import_keys(spark, write_keys("new", 601, 602), at("ledger"))
    assert_same_rows(
        lake.read_silver(spark, at("silver")).select("event_ts"), [(minute(601),)]
    )
    assert lake.ledger_table(spark, at("ledger")).read().count() == 33


def test_bounded_dedup_ignores_expired_keys(spark, run, at):
    options = {"schema": schemas.BRONZE_EVENT, "untimely": at("untimely")}
    run(dedup.start_bounded_dedup, make_events(*MIDNIGHT_OFFSETS, 600), **options)
    with out_of_bounds(at("output"), lambda file: "2024-01-30T10" not in file):
        run(
            dedup.start_bounded_dedup,
            [*make_events(600, 601), (1, make_payload(0), minute(601))],
            **options,
        )
    assert dedup.timely_table(spark, at("output")).read().count() == 32
    assert dedup.untimely_table(spark, at("untimely")).read().count() == 1


def test_sessions_extend_regardless_of_start_time(spark, run, at):
    long_session_rows = [make_reading(-30 * step, 70, "b") for step in range(29 * 48)]
    run(
        sessions.start_anomaly_sessions,
        [*(make_reading(start, 70) for start in MIDNIGHT_OFFSETS), *long_session_rows],
    )
    new_rows = [
        make_reading(10, 70),
        make_reading(30, 70, "b"),
        make_reading(-19_000 * MINUTES_PER_DAY, 70),
    ]
    with out_of_bounds(at("output"), lambda file: is_old(file) and "_1d" in file):
        run(sessions.start_anomaly_sessions, new_rows)
    actual_df = (
        sessions.session_table(spark, at("output"))
        .read()
        .select("device_id", "anomalies")
    )
    assert_same_rows(
        actual_df, [*[("a", 1)] * 30, ("a", 2), ("b", len(long_session_rows) + 1)]
    )


def test_late_event_splits_only_enclosing_silence_interval(spark, run, at):
    run(
        sessions.start_silence_alerts,
        make_events(*MIDNIGHT_OFFSETS),
        schemas.BRONZE_EVENT,
    )
    with out_of_bounds(at("output"), is_old):
        run(sessions.start_silence_alerts, make_events(-700, 400), schemas.BRONZE_EVENT)
    event_times = sorted(map(minute, [*MIDNIGHT_OFFSETS, -700, 400]))
    actual_df = (
        sessions.silence_table(spark, at("output"))
        .read()
        .select("last_heard", "resumed_at")
    )
    assert_same_rows(actual_df, zip(event_times, event_times[1:]))
