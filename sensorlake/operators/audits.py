"""Ingestion audits for missing, duplicate, late and malformed records."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import payloads
from sensorlake.functions.keys import has_key
from sensorlake.functions.limits import is_flagged
from sensorlake.functions.times import HOUR, MINUTE, elapsed, utc_date, utc_hour
from sensorlake.functions.values import is_finite
from sensorlake.operators.dedup import METRIC_KEY, with_event_second
from sensorlake.operators.ingest import (
    READING_COLUMNS,
    parse_keyed_readings,
    parse_readings,
)
from sensorlake.primitives.groups import Groups, apply_per_group
from sensorlake.primitives.quantiles import (
    WEIGHT,
    exact_quantiles,
    histogram,
    weighted_count_if,
)
from sensorlake.primitives.relational import alias_columns


def reconcile(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count Bronze records by outcome for each ingestion hour.

    A record is `rejected` (no valid key), `known` (already in the ledger), `repeated` (key seen
    in an earlier batch) or `kept`.
    """
    hour_key = [
        utc_date("timestamp").alias("ingestion_date"),
        utc_hour("timestamp").alias("hour"),
    ]
    # Pre-aggregate so that even a heavily duplicated key has only one row per batch and hour.
    key_counts = (
        parse_readings(bronze)
        .groupBy(F.when(has_key(), F.col("pk")).alias("pk"), "batch_id", *hour_key)
        .agg(F.count("*").alias(WEIGHT))
        .withColumn("first_batch", F.min("batch_id").over(Window.partitionBy("pk")))
        .join(ledger.select("pk", F.lit(True).alias("in_ledger")), "pk", "left")
    )
    outcome = (
        F.when(F.col("pk").isNull(), "rejected")
        .when(F.col("in_ledger"), "known")
        .when(F.col("batch_id") > F.col("first_batch"), "repeated")
        .otherwise("kept")
    )
    counts = {
        name: weighted_count_if(outcome == name)
        for name in ("rejected", "known", "repeated", "kept")
    }
    return key_counts.groupBy("ingestion_date", "hour").agg(
        F.sum(WEIGHT).alias("line_count"), *alias_columns(counts)
    )


def key_audit(bronze: DataFrame) -> DataFrame:
    """Find keys with conflicting values or with metrics lost to deduplication.

    A metric is lost if it only arrives after the first batch that contains its key.
    """
    low = F.min("value").alias("low")
    high = F.max("value").alias("high")
    per_batch = (
        parse_keyed_readings(bronze)
        .groupBy("pk", "metric", "batch_id")
        .agg(F.count("*").alias("copies"), low, high)
        .withColumn(
            "turn", F.dense_rank().over(Window.partitionBy("pk").orderBy("batch_id"))
        )
    )
    per_metric = per_batch.groupBy("pk", "metric").agg(
        F.sum("copies").alias("copies"),
        F.max("turn").alias("last_turn"),
        (F.min("low") != F.max("high")).alias("conflicts"),
        (F.min("turn") > 1).alias("lost"),
    )
    per_key = per_metric.groupBy("pk").agg(
        F.sum("copies").alias("copies"),
        F.max("last_turn").cast("long").alias("batches"),
        F.count("*").alias("metrics"),
        F.count_if("conflicts").alias("conflicting_metrics"),
        F.count_if("lost").alias("lost_metrics"),
    )
    return per_key.where(
        (F.col("conflicting_metrics") > 0) | (F.col("lost_metrics") > 0)
    )


def arrival_lateness(bronze: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Summarise ingestion lag in seconds per ingestion date and site.

    `missed_anomalies` counts anomalies ingested after their event date, too late for that day's
    monitoring.
    """
    is_missed = is_flagged() & (utc_date("event_ts") < utc_date("timestamp"))
    lags = histogram(
        parse_keyed_readings(bronze),
        utc_date("timestamp").alias("ingestion_date"),
        "site",
        elapsed("event_ts", "timestamp").alias("lag"),
        missed=F.count_if(is_missed),
    )
    keys = ["ingestion_date", "site"]
    report = exact_quantiles(
        lags,
        keys,
        "lag",
        {"median_lag": 0.5, "p99_lag": 0.99},
        readings=F.sum(WEIGHT),
        ahead=weighted_count_if(F.col("lag") < 0),
        late=weighted_count_if(F.col("lag") > late_after.total_seconds()),
        missed_anomalies=F.sum("missed"),
    )
    return report.select(
        *keys, "readings", "ahead", "late", "median_lag", "p99_lag", "missed_anomalies"
    )


def clock_offsets(bronze: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Classify each device's clock as `ahead`, `behind` or `ok` from its median lag in seconds.

    The median is robust to occasional late arrivals but shifts with clock skew.
    """
    lag = elapsed("event_ts", "timestamp").alias("lag")
    lags = histogram(parse_keyed_readings(bronze), "device_id", lag)
    medians = exact_quantiles(
        lags, ["device_id"], "lag", {"median_lag": 0.5}, readings=F.sum(WEIGHT)
    )
    median = F.col("median_lag")
    max_skew = tolerance.total_seconds()
    status = (
        F.when(median < -max_skew, "ahead")
        .when(median > max_skew, "behind")
        .otherwise("ok")
    )
    return medians.select("device_id", "readings", median, status.alias("clock"))


def offset_audit(records: DataFrame) -> DataFrame:
    """Report offset gaps and out-of-order timestamps for each topic partition.

    Also accepts Bronze records, where missing offsets indicate data lost during ingestion.
    """

    def compute_gaps(partitions: Groups) -> DataFrame:
        offset = F.col("record_offset")
        window = partitions.order
        deltas = partitions.with_neighbours(
            before=1,
            skipped=F.zeroifnull(offset - F.lag(offset).over(window) - 1),
            back=F.zeroifnull(elapsed("timestamp", F.lag("timestamp").over(window))),
        )
        return deltas.rows.groupBy("partition_id").agg(
            F.count("*").alias("records"),
            F.sum("skipped").alias("missing_offsets"),
            F.count_if(F.col("skipped") > 0).alias("gaps"),
            F.max("skipped").alias("longest_gap"),
            F.count_if(F.col("back") > 0).alias("steps_back"),
            F.max("back").alias("max_seconds_back"),
        )

    merge_aggs = {"timestamp": F.min("timestamp")}
    with_offset = records.dropna(subset=["record_offset"])
    return apply_per_group(
        with_offset, ["partition_id"], "record_offset", compute_gaps, merge_aggs
    )


def payload_field_profile(bronze: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type.

    Reports each pair's count, first and last seen times, and whether it matches the schema.
    """
    fields = F.explode(payloads.top_level_fields(F.col("json"))).alias(
        "field", "content"
    )
    expected_fields = [
        F.struct(
            F.lit(field.name).alias("field"),
            F.lit("number" if field.dataType == schemas.DOUBLE else "string").alias(
                "json_type"
            ),
        )
        for field in schemas.PAYLOAD
    ]
    return (
        bronze.select("timestamp", fields)
        .groupBy("field", payloads.json_type(F.col("content")).alias("json_type"))
        .agg(
            F.count("*").alias("payloads"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("expected", F.struct("field", "json_type").isin(expected_fields))
    )


def quality_profile(readings: DataFrame) -> DataFrame:
    """Count null fields, non-finite values and duplicates per event date."""
    checks = {
        "null_device": F.col("device_id").isNull(),
        "null_metric": F.col("metric").isNull(),
        "null_site": F.col("site").isNull(),
        "null_value": F.col("value").isNull(),
        "non_finite": ~is_finite(),
    }
    distinct_rows = readings.groupBy(READING_COLUMNS).agg(F.count("*").alias(WEIGHT))
    per_key = (
        with_event_second(distinct_rows)
        .groupBy(utc_date("event_ts").alias("event_date"), *METRIC_KEY)
        .agg(
            F.sum(WEIGHT).alias("copies"),
            F.count("*").alias("variants"),
            *alias_columns(
                {name: weighted_count_if(check) for name, check in checks.items()}
            ),
        )
    )
    return per_key.groupBy("event_date").agg(
        F.sum("copies").alias("readings"),
        *alias_columns({name: F.sum(name) for name in checks}),
        (F.sum("copies") - F.sum("variants")).alias("surplus_rows"),
        (F.sum("copies") - F.count("*")).alias("surplus_keys"),
    )
