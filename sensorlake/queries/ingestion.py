"""Ingestion queries from the topic to Silver: raw ingestion, parsing, deduplication and audits."""

from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.payloads import decode_text, parse_payload
from sensorlake.functions.times import start_of_day
from sensorlake.operators import alerts, audits, dedup, ingest
from sensorlake.plans import ledger as ledger_jobs
from sensorlake.plans import silver as silver_jobs
from sensorlake.primitives.scratch import materialize
from sensorlake.queries.capture import Capture
from sensorlake.schemas import BATCH_NOTIFICATION, MESSAGE
from sensorlake.sources import lake
from sensorlake.sources.bronze import append_bronze, read_bronze, stream_bronze
from sensorlake.sources.table import Table
from sensorlake.sources.topic import EARLIEST, LATEST, open_topic
from sensorlake.streaming.bronze import start_bronze
from sensorlake.streaming.chain import run_topic_to_gold
from sensorlake.streaming.runner import AVAILABLE_NOW
from sensorlake.streaming.silver import SilverJob, start_silver

FIRST_SUBSCRIPTION = date(2024, 1, 26)


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings as topic messages to replay historical data through the pipeline.

    Returns one row per reading with the stored `payload` and `timestamp` and the five parsed
    fields. Messages match device precision: whole seconds and two decimal places.
    """
    capture = Capture(spark, data_dir)
    silver_jobs.publish_readings(
        spark, capture.path("silver_readings"), capture.output("topic")
    )
    messages = spark.read.schema(MESSAGE).parquet(capture.output("topic"))
    decoded = messages.select(decode_text(F.col("value")).alias("payload"), "timestamp")
    return decoded.select("*", F.inline(F.array(parse_payload(F.col("payload")))))


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic into Bronze unparsed, so that malformed payloads are preserved.

    Returns one row per record, including duplicate and malformed records, with its ingestion
    timestamp, date and hour.
    """
    capture = Capture(spark, data_dir)
    _run_bronze_ingest(capture, capture.path("topic_records"), EARLIEST)
    bronze_events = read_bronze(spark, capture.output("bronze"))
    return bronze_events.select(
        "json", "timestamp", "ingestion_ts", "ingestion_date", "hour"
    )


def topic_subscribe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe at the latest offsets, skipping the backlog but losing no records on restart.

    The stream first runs against the topic as of `FIRST_SUBSCRIPTION`, then restarts from its
    checkpoint once the remaining records are written. Returns one row per partition with the
    skipped and ingested record counts.
    """
    capture = Capture(spark, data_dir)
    records = capture.read("topic_records")
    topic = capture.output("topic")
    offset = F.col("record_offset")
    backlog_offset = F.when(
        F.col("timestamp") < start_of_day(FIRST_SUBSCRIPTION), offset
    )
    backlog_ends = materialize(
        records.groupBy("partition_id").agg(F.max(backlog_offset).alias("end"))
    )
    joined = records.join(backlog_ends, "partition_id")
    is_backlog = F.coalesce(offset <= F.col("end"), F.lit(False))
    for batch_filter in (is_backlog, ~is_backlog):
        joined.where(batch_filter).select(records.columns).write.mode("append").parquet(
            topic
        )
        _run_bronze_ingest(capture, topic, LATEST)

    ingested_stats = (
        read_bronze(spark, capture.output("bronze"))
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("landed"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )
    )
    skipped_counts = joined.groupBy("partition_id").agg(
        F.count_if(is_backlog).alias("skipped")
    )
    return skipped_counts.join(ingested_stats, "partition_id", "left").fillna(
        {"landed": 0}
    )


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every Bronze event into a typed reading with its deduplication key.

    Returns one row per event. Unparseable fields become null, so a malformed payload cannot fail
    the job.
    """
    parsed = ingest.parse_readings(Capture(spark, data_dir).bronze())
    return parsed.select("batch_id", *ingest.READING_COLUMNS, "pk")


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid Bronze events to the quarantine table for inspection.

    Returns one row per event without a device ID or valid timestamp, with its raw payload and the
    `reason`: `empty_payload`, `not_an_object`, `no_device_id` or `bad_time`.
    """
    capture = Capture(spark, data_dir)
    quarantine = lake.quarantine_table(spark, capture.output("quarantine"))
    quarantine.append_missing(
        ingest.select_rejects(ingest.parse_readings(capture.bronze()))
    )
    return quarantine.read().drop("ingestion_date")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantined events that were rejected only for having an epoch timestamp.

    Returns the rows added to an empty Silver table, one per device, second and metric.
    """
    capture = Capture(spark, data_dir)
    quarantine = lake.quarantine_table(spark, capture.output("quarantine"))
    quarantine.append(ingest.select_rejects(ingest.parse_readings(capture.bronze())))
    silver_path = capture.output("silver")
    ledger_path = capture.output("ledger")
    silver_jobs.recover_rejects(spark, quarantine.path, silver_path, ledger_path)
    return lake.silver_table(spark, silver_path).read()


def ledger_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new Bronze keys into the deduplication ledger, so that later duplicates are detected.

    Returns one row per key in the final ledger. Its `status` is `added` for a new key, `seen` for
    an existing key that is also in Bronze and `untouched` for one that is not.
    """
    capture = Capture(spark, data_dir)
    ledger_jobs.import_keys(
        spark, capture.path("dedup_ledger"), capture.output("ledger")
    )
    ledger = lake.ledger_table(spark, capture.output("ledger"))
    keys = dedup.distinct_keys(ingest.parse_keyed_readings(capture.bronze()))
    lookup_results = ledger_jobs.record_keys(ledger, keys)
    was_recorded = F.col("was_recorded")
    status = (
        F.when(was_recorded, "seen").when(~was_recorded, "added").otherwise("untouched")
    )
    entries = ledger.read().join(lookup_results, "pk", "left")
    return entries.select(
        "pk", status.alias("status"), F.col("batch_id").alias("first_batch_id")
    )


def silver_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one alert for each Bronze batch that contains new rule-based anomalies.

    A row is new unless its key is in the ledger or in an earlier batch, so a redelivery never
    raises a duplicate alert.
    """
    capture = Capture(spark, data_dir)
    readings = ingest.with_anomaly_flag_and_date(
        ingest.parse_keyed_readings(capture.bronze())
    )
    keys = dedup.keys_with_anomalies(readings)
    counts = alerts.batch_anomaly_counts(keys, capture.read("dedup_ledger"))
    table = lake.alerts_table(spark, capture.output("alerts"), alerts.BATCH)
    table.upsert(alerts.batch_alerts(counts), alerts.ALERT_KEY)
    batch_id = F.col("scope").cast("long").alias("batch_id")
    return table.read().select(batch_id, "anomalies", "message")


def silver_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver: parse, flag anomalies, deduplicate, record new keys and alert.

    Starts from an empty Silver table and the captured ledger, and processes 64 complete batches
    per trigger. Returns Silver, which keeps all of a key's rows from the first batch containing it.
    """
    capture = Capture(spark, data_dir)
    bronze_path, outputs = _prepare_silver_stream(capture)
    checkpoint = capture.output("checkpoint")
    start_silver(
        spark, bronze_path, *outputs, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    return lake.silver_table(spark, capture.output("silver")).read()


def silver_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Silver stream recovery by injecting failures before the ledger and alert writes.

    Returns one row per event date. The counts are read from the tables after the last restart and
    match those of a run without failures.
    """
    capture = Capture(spark, data_dir)
    bronze_path, outputs = _prepare_silver_stream(capture)
    for failure_path in (capture.output("ledger"), capture.output("alerts"), None):
        job = RecoveryDrill(spark, *outputs, failing_at=failure_path)
        job.run(stream_bronze(spark, bronze_path), capture.output("checkpoint"))

    new_key_counts = (
        dedup.drop_seen(job.ledger.read(), capture.read("dedup_ledger"))
        .groupBy(F.col("key_date").try_cast("date").alias("event_date"))
        .agg(F.count("*").alias("new_keys"))
    )
    alert_count, alerted_anomalies = (
        job.alerts.read().agg(F.count("*"), F.sum("anomalies")).first()
    )
    return (
        job.silver.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if("is_anomaly").alias("anomalies"),
        )
        .join(new_key_counts, "event_date", "left")
        .fillna({"new_keys": 0})
        .withColumn("alerts", F.lit(alert_count).cast("long"))
        .withColumn("alerted_anomalies", F.lit(alerted_anomalies or 0).cast("long"))
    )


def stream_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch's alert from the Silver stream exactly once, despite a failed send.

    Alerts are published as they are raised. Returns one row per topic message, with its position
    in the topic and the highest batch ID the stream had consumed when it was sent.
    """
    capture = Capture(spark, data_dir)
    (bronze_path, outputs), topic = _prepare_silver_stream(capture), capture.output(
        "topic"
    )
    for failure_path in (topic, None):
        job = RecoveryDrill(spark, *outputs, failing_at=failure_path, alert_topic=topic)
        job.run(stream_bronze(spark, bronze_path), capture.output("checkpoint"))
    return alerts.decode_alerts(
        open_topic(topic).messages(spark), BATCH_NOTIFICATION
    ).select(
        F.col("scope").cast("long").alias("batch_id"),
        "anomalies",
        "subject",
        "message",
        F.row_number().over(Window.orderBy("place")).cast("long").alias("message_no"),
        "taken_batch_id",
    )


def topic_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the topic through Bronze and Silver to Gold and daily alerts.

    Returns the Gold aggregates, computed from the earliest record per device, second and metric.
    """
    capture = Capture(spark, data_dir)
    run_topic_to_gold(spark, capture.path("topic_records"), capture.output("lake"))
    return lake.gold_aggregates_table(
        spark, capture.output("lake/gold_aggregates")
    ).read()


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts from Bronze to Silver to verify that no records are lost.

    Returns one row per ingestion hour, counting records as `rejected`, `known` (already in the
    ledger), `repeated` (seen in an earlier batch) or `kept`.
    """
    capture = Capture(spark, data_dir)
    return audits.reconcile(capture.bronze(), capture.read("dedup_ledger"))


def dedup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys for which deduplication loses data.

    Returns one row per key with conflicting values for a metric, or with a metric that only
    arrived after the key's first batch. Identical redeliveries are excluded.
    """
    return audits.key_audit(Capture(spark, data_dir).bronze())


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag to choose lateness thresholds and quantify what monitoring misses.

    Returns one row per ingestion date and site, with the exact median and 99th percentile lag in
    seconds and the number of anomalies that arrived after their event date.
    """
    return audits.arrival_lateness(Capture(spark, data_dir).bronze())


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect device clock skew.

    Returns one row per device with its median lag in seconds. A median of more than a minute in
    either direction counts as skew.
    """
    return audits.clock_offsets(Capture(spark, data_dir).bronze())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for missing offsets and out-of-order timestamps.

    Returns one row per partition with the count and size of offset gaps and timestamp regressions.
    """
    return audits.offset_audit(Capture(spark, data_dir).read("topic_records"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in device payloads to detect schema drift.

    Returns one row per top-level field and type, with its count, when it was first and last seen,
    and whether it matches the payload schema (`expected`).
    """
    return audits.payload_field_profile(Capture(spark, data_dir).bronze())


class RecoveryDrill(SilverJob):
    """A Silver job that injects a failure just before it writes to `failing_at`."""

    def __init__(
        self, spark: SparkSession, *outputs: str, failing_at: str | None, **options
    ):
        super().__init__(spark, *outputs, **options)
        self.failing_at = failing_at
        self.has_failed = False

    def write(self, table: Table, rows: DataFrame, all_new: bool = False) -> None:
        self._fail_if_planned(table.path)
        super().write(table, rows, all_new)

    def send(self, raised_alerts: DataFrame) -> None:
        self._fail_if_planned(self.alert_topic)
        super().send(raised_alerts)

    def _fail_if_planned(self, location: str) -> None:
        if location == self.failing_at:
            self.has_failed = True
            raise InterruptedError(
                f"Recovery drill: stopping before {location} is written"
            )

    def run(self, bronze_stream: DataFrame, checkpoint: str) -> None:
        """Process `bronze_stream` until it ends or hits the injected failure. Re-raise other errors."""
        try:
            self.start(bronze_stream, checkpoint, AVAILABLE_NOW).awaitTermination()
        except StreamingQueryException:
            if not self.has_failed:
                raise


def _run_bronze_ingest(capture: Capture, topic: str, starting: str) -> None:
    bronze_path = capture.output("bronze")
    checkpoint = capture.output("checkpoint")
    query = start_bronze(
        capture.spark, topic, bronze_path, checkpoint, starting, AVAILABLE_NOW
    )
    query.awaitTermination()


def _prepare_silver_stream(capture: Capture) -> tuple[str, list[str]]:
    """Stage the captured Bronze events and ledger; return the stream's input and output paths."""
    append_bronze(capture.read("bronze_events"), capture.output("bronze"))
    ledger_jobs.import_keys(
        capture.spark, capture.path("dedup_ledger"), capture.output("ledger")
    )
    outputs = [
        capture.output(name) for name in ("silver", "ledger", "quarantine", "alerts")
    ]
    return capture.output("bronze"), outputs
