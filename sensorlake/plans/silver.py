"""Jobs that build and maintain the Silver table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.keys import dedup_key, has_key
from sensorlake.functions.times import utc_date
from sensorlake.functions.values import finite
from sensorlake.operators import dedup, ingest
from sensorlake.operators.rules import apply_rules
from sensorlake.plans.ledger import record_keys
from sensorlake.primitives import files
from sensorlake.primitives.relational import null_safe_join, repartition_if_few_splits
from sensorlake.primitives.scratch import materialize
from sensorlake.sources import lake
from sensorlake.sources.bronze import read_bronze
from sensorlake.sources.topic import open_topic


def import_readings(spark: SparkSession, readings: str, silver: str) -> None:
    """Overwrite Silver with a flat export of readings, keeping every row."""
    lake.silver_table(spark, silver).replace(
        ingest.to_silver_rows(lake.read_silver(spark, readings))
    )


def publish_readings(spark: SparkSession, silver: str, topic: str) -> None:
    """Publish stored readings as device messages to replay history through the pipeline."""
    readings = repartition_if_few_splits(lake.read_silver(spark, silver))
    open_topic(topic).publish(ingest.encode_messages(readings))


def backfill_silver(
    spark: SparkSession, bronze: str, silver: str, quarantine: str
) -> None:
    """Rebuild Silver from all of Bronze, keeping the first arrival per device, second and metric."""
    files.require_data(spark, bronze)
    parsed = materialize(ingest.parse_for_storage(read_bronze(spark, bronze)))
    lake.quarantine_table(spark, quarantine).replace(ingest.select_rejects(parsed))
    # Records ingested directly from the topic have no batch ID, so order them by record timestamp.
    arrival = F.coalesce("batch_id", F.unix_micros("timestamp")).alias("arrival")
    readings = ingest.to_silver_rows(
        parsed.where(has_key()).select("*", arrival), "arrival"
    )
    lake.silver_table(spark, silver).replace(
        dedup.deduplicate_by_arrival(readings, "arrival")
    )


def merge_late_readings(
    spark: SparkSession,
    late: str,
    silver: str,
    quarantine: str,
    ledger: str | None = None,
) -> None:
    """Insert late readings missing from Silver, reading only the delivery's date partitions.

    Pass the `ledger` of the stream that writes to Silver to prevent it from inserting them again.
    """
    delivery = ingest.to_silver_rows(lake.read_late(spark, late), "arrived_at")
    rejects = delivery.where(~has_key()).withColumns(
        {
            "reason": ingest.missing_key_reason(),
            "ingestion_date": utc_date("arrived_at"),
        }
    )
    lake.late_quarantine_table(spark, quarantine).append_missing(rejects)
    _insert_missing(delivery.where(has_key()), "arrived_at", silver, ledger)


def recover_rejects(
    spark: SparkSession, quarantine: str, silver: str, ledger: str | None = None
) -> None:
    """Recover quarantined readings with epoch timestamps and insert those missing from Silver.

    Pass the `ledger` of the stream that writes to Silver to prevent it from inserting them again.
    """
    recovered = ingest.recover_epoch_readings(
        lake.quarantine_table(spark, quarantine).read()
    )
    _insert_missing(
        ingest.to_silver_rows(recovered, "timestamp"), "timestamp", silver, ledger
    )


def reflag_silver(spark: SparkSession, silver: str, rules: str) -> DataFrame:
    """Recompute `is_anomaly` from revised threshold rules and return readings whose flag changed.

    Archived dates are left unchanged.
    """
    table = lake.silver_table(spark, silver)
    thresholds = lake.read_parquet(spark, rules, schemas.THRESHOLD_RULE)
    existing = table.read_for_update().where(table.is_open())
    existing = existing.withColumnRenamed("is_anomaly", "was_anomaly")
    changes = materialize(
        apply_rules(existing, thresholds).where(
            F.col("is_anomaly") != F.col("was_anomaly")
        )
    )
    if not changes.isEmpty():
        table.rewrite_partitions(
            apply_rules(table.read_partitions(changes), thresholds)
        )
    return changes.select(
        *ingest.READING_COLUMNS, "rule_id", "was_anomaly", "is_anomaly"
    )


def compact_silver(
    spark: SparkSession, silver: str, since: date | None = None
) -> DataFrame:
    """Compact small files left by appends and return the pre-compaction partition statistics."""
    date_filter = F.col("event_date") >= since if since else None
    return lake.silver_table(spark, silver).compact(date_filter).drop("file")


def report_load(spark: SparkSession, silver: str) -> DataFrame:
    """Load Silver as training does; report row stats, data files and skipped files by partition."""
    table = lake.silver_table(spark, silver)
    partition_cols = table.partition_by
    report = (
        lake.read_silver(spark, silver)
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("loaded"),
            F.count(finite()).alias("usable"),
            F.min(finite()).alias("min_value"),
            F.max(finite()).alias("max_value"),
        )
    )
    data_files = table.partitions().select(
        *partition_cols, F.col("files").alias("data_files")
    )
    all_files = table.partitions(suffix="").select(*partition_cols, "files")
    report = null_safe_join(
        null_safe_join(report, data_files, partition_cols), all_files, partition_cols
    )
    return report.withColumn(
        "skipped_files", F.col("files") - F.col("data_files")
    ).drop("files")


def _insert_missing(
    readings: DataFrame, arrival_col: str, silver: str, ledger: str | None
) -> None:
    """Append the first arrival per device, second and metric, unless it is already in Silver."""
    table = lake.silver_table(readings.sparkSession, silver)
    candidates = materialize(dedup.deduplicate_by_arrival(readings, arrival_col))
    table.append_new(
        dedup.drop_already_stored(candidates, table.read_for_update(candidates))
    )
    if ledger:
        keys = candidates.select(dedup_key().alias("pk")).distinct()
        record_keys(lake.ledger_table(table.spark, ledger), keys)
