"""Table maintenance queries: backfills, late data, threshold updates, compaction and retention."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_hour
from sensorlake.functions.values import finite
from sensorlake.operators import audits
from sensorlake.operators.alerts import decode_alerts
from sensorlake.operators.ingest import to_silver_rows
from sensorlake.plans import features, gold, ledger, monitor, retention
from sensorlake.plans import silver as silver_jobs
from sensorlake.plans.late import absorb_late_delivery
from sensorlake.plans.notify import publish_alerts
from sensorlake.primitives.relational import null_safe_join, partition_filter
from sensorlake.queries.capture import AS_OF, Capture
from sensorlake.schemas import LATE_READING
from sensorlake.sources import lake
from sensorlake.sources.bronze import append_bronze
from sensorlake.sources.topic import open_topic

# The first and last UTC hour of each of the three daily work shifts.
SHIFTS = (("00", "07"), ("08", "15"), ("16", "23"))


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze in one batch run, for example after a parsing fix.

    Returns Silver, deduplicated to the first arrival per device, second and metric. The
    deduplication ledger is not used.
    """
    capture = Capture(spark, data_dir)
    bronze_path = capture.output("bronze")
    silver_path = capture.output("silver")
    append_bronze(capture.read("bronze_events"), bronze_path)
    silver_jobs.backfill_silver(
        spark, bronze_path, silver_path, capture.output("quarantine")
    )
    return lake.silver_table(spark, silver_path).read()


def silver_merge_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of late-arriving readings into Silver.

    Returns the full Silver table. Existing rows are unchanged, and one row is inserted per new
    (device, second, metric) key.
    """
    capture = Capture(spark, data_dir)
    late_path = capture.path("late_readings")
    silver_path = capture.output("silver")
    silver_jobs.import_readings(spark, capture.path("silver_readings"), silver_path)
    silver_jobs.merge_late_readings(
        spark, late_path, silver_path, capture.output("quarantine")
    )
    return lake.silver_table(spark, silver_path).read()


def silver_reflag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updated thresholds to Silver and return the readings whose anomaly flag changed.

    Each row has the old and new flags and the matching `rule_id`, which is null if no rule applies.
    """
    capture = Capture(spark, data_dir)
    silver_path = capture.output("silver")
    silver_jobs.import_readings(spark, capture.path("silver_readings"), silver_path)
    return silver_jobs.reflag_silver(
        spark, silver_path, capture.path("threshold_rules")
    )


def silver_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files created by appends to Silver, which slow down reads.

    The readings are first appended in one batch per shift. Returns one row per partition with
    summary statistics and file counts before and after compaction.
    """
    capture = Capture(spark, data_dir)
    table = lake.silver_table(spark, capture.output("silver"))
    readings_df = to_silver_rows(capture.read("silver_readings"))
    hour = F.coalesce(utc_hour("event_ts"), F.lit("00"))
    for first_hour, last_hour in SHIFTS:
        table.append(readings_df.where(hour.between(first_hour, last_hour)))
    partitions_before_df = silver_jobs.compact_silver(spark, table.path)

    partition_cols = table.partition_by
    report_df = (
        table.read()
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
            F.sum(finite()).alias("value_sum"),
        )
    )
    for name, partitions_df in (
        ("files_before", partitions_before_df),
        ("files_after", table.partitions()),
    ):
        report_df = null_safe_join(
            report_df,
            partitions_df.select(*partition_cols, F.col("files").alias(name)),
            partition_cols,
        )
    return report_df


def silver_retention_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired readings as hourly summaries in two daily runs, with late data in between.

    Returns the daily KPIs per site and metric, which are unaffected by archiving. `raw_rows` and
    `summaries` show their source. Expired files are no longer counted but are not deleted.
    """
    capture = Capture(spark, data_dir)
    silver_path = capture.output("silver")
    archive_path = capture.output("archive")
    silver_jobs.import_readings(spark, capture.path("silver_readings"), silver_path)
    retention.archive_silver(
        spark, silver_path, archive_path, keep_from=AS_OF - timedelta(days=1)
    )
    lake.silver_table(spark, silver_path).append(
        to_silver_rows(capture.read("late_readings"))
    )
    retention.archive_silver(spark, silver_path, archive_path, keep_from=AS_OF)
    return retention.retained_kpis(spark, silver_path, archive_path)


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver keys that are missing from the deduplication ledger after a crash.

    Returns one row per key date with `matched`, `added` and `ledger_only` counts.
    """
    capture = Capture(spark, data_dir)
    ledger.import_keys(spark, capture.path("dedup_ledger"), capture.output("ledger"))
    return ledger.repair_ledger(
        spark, capture.path("silver_readings"), capture.output("ledger")
    )


def gold_refresh_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the Gold aggregates with all late-arriving rows.

    Returns the full table. Only the affected dates are recomputed and marked as `refreshed`.
    """
    capture = Capture(spark, data_dir)
    silver_path = capture.path("silver_readings")
    gold_path = capture.output("gold")
    gold.build_aggregates(spark, silver_path, gold_path)
    gold.refresh_aggregates(
        spark, silver_path, capture.path("late_readings"), gold_path
    )
    is_refreshed = partition_filter(
        lake.read_late(spark, capture.path("late_readings")), "event_date"
    )
    aggregates_df = lake.gold_aggregates_table(spark, gold_path).read()
    return aggregates_df.withColumn("refreshed", F.coalesce(is_refreshed, F.lit(False)))


def feature_refresh_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving readings into the feature table and recompute subsequent points.

    Returns the full table, which matches a rebuild from the existing and late readings combined.
    """
    capture = Capture(spark, data_dir)
    features_path = capture.output("features")
    features.build_features(spark, capture.path("silver_readings"), features_path)
    features.refresh_features(spark, capture.path("late_readings"), features_path)
    return lake.feature_table(spark, features_path).read()


def daily_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily alerts for dates that received readings after their last monitoring run.

    Returns the alerts table, with one row per date that has an existing or late anomalous reading.
    """
    capture = Capture(spark, data_dir)
    silver_path = capture.path("silver_readings")
    alerts_path = capture.output("alerts")
    monitor.backfill_daily_alerts(spark, silver_path, alerts_path)
    monitor.backfill_daily_alerts(
        spark, silver_path, alerts_path, capture.path("late_readings")
    )
    return lake.alerts_table(spark, alerts_path).read().drop("subject")


def late_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving readings into Silver and propagate the changes to Gold and the alerts.

    Returns the Gold aggregates. Unlike in `gold_refresh_late`, late rows that duplicate existing
    readings are not double-counted.
    """
    capture = Capture(spark, data_dir)
    output_names = ("silver", "quarantine", "gold", "alerts", "ledger")
    silver_path, quarantine_path, gold_path, alerts_path, ledger_path = map(
        capture.output, output_names
    )
    silver_jobs.import_readings(spark, capture.path("silver_readings"), silver_path)
    gold.build_aggregates(spark, silver_path, gold_path)
    late_path = capture.path("late_readings")
    absorb_late_delivery(
        spark,
        late_path,
        silver_path,
        quarantine_path,
        gold_path,
        alerts_path,
        ledger=ledger_path,
    )
    return lake.gold_aggregates_table(spark, gold_path).read()


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily alerts to subscribers before and after processing late-arriving readings.

    Returns one decoded row per message. A date's alert is republished only if its count changed.
    """
    capture = Capture(spark, data_dir)
    alerts_path = capture.output("alerts")
    topic_path = capture.output("topic")
    for late_path in (None, capture.path("late_readings")):
        monitor.backfill_daily_alerts(
            spark, capture.path("silver_readings"), alerts_path, late_path
        )
        publish_alerts(spark, alerts_path, topic_path, capture.output("sent"))
    return decode_alerts(open_topic(topic_path).messages(spark)).drop("place")


def union_reading_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing and late-arriving readings, which have different schemas.

    All rows are preserved. Columns are matched by name, and missing columns are filled with null.
    """
    capture = Capture(spark, data_dir)
    paths = capture.path("silver_readings"), capture.path("late_readings")
    return lake.read_reading_sets(spark, *paths).select(LATE_READING.fieldNames())


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Silver data quality to detect faulty devices or jobs.

    Returns one row per event date with counts of null fields, non-finite values, exact duplicate
    rows and duplicate (device, second, metric) keys.
    """
    return audits.quality_profile(Capture(spark, data_dir).read("silver_readings"))
