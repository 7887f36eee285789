"""Tests for the topic-to-Silver and topic-to-Gold streams across restarts, replays and crashes."""

import pytest
from pyspark.errors import StreamingQueryException

from sensorlake import schemas
from sensorlake.operators.alerts import decode_alerts
from sensorlake.plans.silver import backfill_silver, compact_silver
from sensorlake.queries.ingestion import RecoveryDrill, stream_alert_delivery
from sensorlake.sources import lake
from sensorlake.sources.bronze import append_bronze, read_bronze, stream_bronze
from sensorlake.sources.topic import EARLIEST, open_topic
from sensorlake.streaming.bronze import start_bronze
from sensorlake.streaming.chain import run_topic_to_gold
from sensorlake.streaming.runner import AVAILABLE_NOW, NO_DELAY
from sensorlake.streaming.silver import SilverJob, start_silver
from sensorlake.streaming.windows import start_window_kpis, window_kpi_table
from tests.building import (
    TODAY,
    YESTERDAY,
    add_parquet_file,
    delete_last_commit,
    frame,
    minute,
    make_payload,
    write_capture,
)
from tests.comparing import assert_same_rows

FIRST_BATCH = [
    make_payload(0, 70.0),
    make_payload(0, 70.0),
    make_payload(1, 20.0),
    "{}",
]
SECOND_BATCH = [
    make_payload(0, 99.0),
    make_payload(-90_000, 80.0),
    make_payload(2, 21.0),
    "{}",
    "{}",
]


@pytest.fixture
def outputs(at):
    return [at(name) for name in ("silver", "ledger", "quarantine", "alerts")]


def send(topic: str, *records: tuple[int, str, float]) -> None:
    """Append (offset, payload, arrival minute) records to a captured topic."""
    rows = [
        (0, offset, payload.encode(), minute(arrival))
        for offset, payload, arrival in records
    ]
    add_parquet_file(topic, rows, schemas.TOPIC_RECORD)


def write_bronze_batch(
    spark, bronze_path: str, batch_id: int, payloads: list[str]
) -> None:
    events = [(batch_id, payload, minute(5)) for payload in payloads]
    append_bronze(frame(spark, events, schemas.BRONZE_EVENT), bronze_path)


def assert_both_batches_stored_once(job: SilverJob) -> None:
    assert sorted(row.value for row in job.silver.read().collect()) == [
        20,
        21,
        70,
        70,
        80,
    ]
    assert job.ledger.read().count() == 4
    assert_same_rows(job.quarantine.read().select("batch_id"), [(1,), (2,), (2,)])
    assert_same_rows(
        job.alerts.read().select("message"),
        [
            ("[IoT Silver] Detected 2 anomalies in batch 1.",),
            ("[IoT Silver] Detected 1 anomalies in batch 2.",),
        ],
    )


def test_bronze_skips_initial_backlog_then_resumes_from_checkpoint(spark, at):
    def run_stream():
        query = start_bronze(
            spark, at("topic"), at("bronze"), at("state"), trigger=AVAILABLE_NOW
        )
        query.awaitTermination()

    for offset in (1, 5, 6):
        send(at("topic"), (offset, f"line\n{offset}", 60 * offset))
        run_stream()
    delete_last_commit(at("state"))
    run_stream()
    bronze_df = read_bronze(spark, at("bronze")).select("json", "hour")
    assert_same_rows(bronze_df, [("line\n5", "05"), ("line\n6", "06")])


def test_silver_is_idempotent_across_restarts_replays_and_empty_batches(
    spark, outputs, at
):
    def run_stream():
        start_silver(
            spark, at("bronze"), *outputs, at("state"), AVAILABLE_NOW
        ).awaitTermination()

    for batch_id, payloads in enumerate([[], FIRST_BATCH, SECOND_BATCH]):
        write_bronze_batch(spark, at("bronze"), batch_id, payloads)
        run_stream()
    delete_last_commit(at("state"))
    run_stream()
    assert_both_batches_stored_once(SilverJob(spark, *outputs))


def test_rate_limiting_keeps_multi_file_batches_complete_and_ordered(
    spark, outputs, at
):
    for part in (slice(1, None), slice(1)):
        write_bronze_batch(spark, at("bronze"), 2, SECOND_BATCH[part])
        write_bronze_batch(spark, at("bronze"), 1, FIRST_BATCH[part])
    # The replay uses a different rate limit, which must not change the replayed micro-batch.
    for max_batches in (1, 64):
        options = {
            "max_files": 1,
            "max_batches": max_batches,
            "alert_topic": at("topic"),
        }
        query = start_silver(
            spark, at("bronze"), *outputs, at("state"), AVAILABLE_NOW, **options
        )
        query.awaitTermination()
        delete_last_commit(at("state"))
    assert_both_batches_stored_once(SilverJob(spark, *outputs))
    alerts_df = decode_alerts(
        open_topic(at("topic")).messages(spark), schemas.BATCH_NOTIFICATION
    )
    assert_same_rows(alerts_df.select("scope", "taken_batch_id"), [("1", 1), ("2", 2)])


def test_stream_fails_on_late_rows_for_processed_batch(spark, outputs, at):
    def ingest_batch():
        write_bronze_batch(spark, at("bronze"), 1, FIRST_BATCH)
        start_silver(
            spark, at("bronze"), *outputs, at("state"), AVAILABLE_NOW
        ).awaitTermination()

    ingest_batch()
    with pytest.raises(StreamingQueryException, match="batch 1 arrived after batch 1"):
        ingest_batch()


def test_alerts_are_published_once_and_in_order_while_processing_backlog(spark, at):
    values = {batch: 70.0 if batch in (9, 10, 66) else 20.0 for batch in range(70)}
    events = [
        (batch, make_payload(batch, value), minute(batch))
        for batch, value in values.items()
    ]
    alerts_df = stream_alert_delivery(
        spark, write_capture(at("in"), bronze_events=events)
    )
    delivery_order_df = alerts_df.select("batch_id", "message_no", "taken_batch_id")
    assert_same_rows(delivery_order_df, [(9, 1, 63), (10, 2, 63), (66, 3, 69)])


def test_path_unsafe_partition_values_round_trip(spark, outputs, at):
    names = [
        ("m" * 280, "ß/" * 140),
        ("temp_c", "a\0b"),
        ("temp_c", "__HIVE_DEFAULT_PARTITION__"),
    ]
    names += [("temp_c", "mill"), ("~~", None)]
    payloads = [
        make_payload(step, metric=metric, site=site)
        for step, (metric, site) in enumerate(names)
    ]
    write_bronze_batch(spark, at("bronze"), 1, payloads)
    start_silver(
        spark, at("bronze"), *outputs, at("state"), AVAILABLE_NOW
    ).awaitTermination()
    backfill_silver(spark, at("bronze"), at("rebuilt"), at("rejects"))
    send(
        at("topic"), *((offset, payload, 9) for offset, payload in enumerate(payloads))
    )
    run_topic_to_gold(spark, at("topic"), at("lake"))
    for silver_path in (at("silver"), at("rebuilt"), at("lake/silver")):
        assert_same_rows(
            lake.read_silver(spark, silver_path).select("metric", "site"), names
        )

    lake.silver_table(spark, at("silver")).append(
        lake.read_silver(spark, at("rebuilt"))
    )
    assert_same_rows(
        compact_silver(spark, at("silver")).select("metric", "site"), names
    )
    assert_same_rows(
        lake.read_silver(spark, at("silver")).select("metric", "site"), names * 2
    )


def test_silver_recovers_from_crash_before_each_write(spark, outputs, at):
    write_bronze_batch(spark, at("bronze"), 1, FIRST_BATCH)
    write_bronze_batch(spark, at("bronze"), 2, SECOND_BATCH)
    for failing_path in (at("silver"), at("ledger"), at("alerts"), None):
        job = RecoveryDrill(spark, *outputs, failing_at=failing_path)
        job.run(stream_bronze(spark, at("bronze")), at("state"))
        assert job.has_failed == (failing_path is not None)
    assert_both_batches_stored_once(job)


def test_silver_recovers_from_partial_writes(spark, outputs, at):
    class PartialWriteJob(RecoveryDrill):
        def write(self, table, df, all_new=False):
            if table.path == self.failing_at:
                table.append(df.limit(1))
            super().write(table, df, all_new)

    write_bronze_batch(spark, at("bronze"), 1, FIRST_BATCH)
    write_bronze_batch(spark, at("bronze"), 2, SECOND_BATCH)
    for failing_path in (at("silver"), at("ledger"), at("alerts"), None):
        job = PartialWriteJob(spark, *outputs, failing_at=failing_path)
        job.run(stream_bronze(spark, at("bronze")), at("state"))
    assert_both_batches_stored_once(job)


def test_dedup_ledger_persists_across_checkpoint_reset(spark, outputs, at):
    write_bronze_batch(spark, at("old"), 1, FIRST_BATCH)
    start_silver(
        spark, at("old"), *outputs, at("old state"), AVAILABLE_NOW
    ).awaitTermination()
    write_bronze_batch(spark, at("new"), 2, SECOND_BATCH)
    for failing_path in (at("alerts"), None):
        job = RecoveryDrill(spark, *outputs, failing_at=failing_path)
        job.run(stream_bronze(spark, at("new")), at("new state"))
    assert_both_batches_stored_once(job)


def test_chained_streams_propagate_records_after_starting_empty(spark, outputs, at):
    send(at("topic"))
    downstream_queries = [
        start_silver(spark, at("bronze"), *outputs, at("two")),
        start_window_kpis(
            spark, at("silver"), at("kpis"), at("three"), trigger=NO_DELAY
        ),
    ]
    bronze_query = start_bronze(
        spark, at("topic"), at("bronze"), at("one"), EARLIEST, NO_DELAY
    )
    queries = [bronze_query, *downstream_queries]
    try:
        send(at("topic"), (1, make_payload(1, 70.0), 1), (2, make_payload(2, 20.0), 2))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    kpis_df = window_kpi_table(spark, at("kpis")).read()
    assert_same_rows(
        kpis_df.select("site", "metric", "readings"), [("mill", "temp_c", 2)]
    )
    assert lake.alerts_table(spark, at("alerts")).read().first().anomalies == 1


def test_topic_to_gold_keeps_earliest_record_when_delivered_out_of_order(spark, at):
    send(
        at("topic"),
        (1, make_payload(1, 70.0), 9),
        (2, make_payload(-1, 80.0), 9),
        (3, "{}", 9),
    )
    run_topic_to_gold(spark, at("topic"), at("lake"))
    send(
        at("topic"),
        (4, make_payload(1, 20.0, site="kiln"), 2),
        (5, make_payload(-1, 21.0), 10),
    )
    run_topic_to_gold(spark, at("topic"), at("lake"))
    delete_last_commit(at("lake/checkpoints"))
    run_topic_to_gold(spark, at("topic"), at("lake"))

    gold_df = lake.gold_aggregates_table(spark, at("lake/gold_aggregates")).read()
    assert_same_rows(
        gold_df.select("event_date", "site", "readings", "max_value"),
        [(YESTERDAY, "mill", 1, 80.0), (TODAY, "kiln", 1, 20.0)],
    )
    alerts_df = lake.alerts_table(spark, at("lake/alerts")).read()
    assert_same_rows(alerts_df.select("scope", "anomalies"), [("2024-01-29", 1)])
    assert lake.quarantine_table(spark, at("lake/quarantine")).read().count() == 1
