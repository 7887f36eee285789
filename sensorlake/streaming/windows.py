"""Streaming KPIs over event-time windows.

There is no watermark, so a late reading always updates its window; the state holds one small
row per window and group. Each micro-batch emits cumulative totals, so writes are idempotent.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import (
    HOUR,
    MINUTE,
    to_interval_string,
    period_start,
    utc_date,
)
from sensorlake.operators import gold
from sensorlake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, struct
from sensorlake.sources.lake import DATE_PARTITION_COLUMNS, stream_silver
from sensorlake.sources.table import Table
from sensorlake.streaming.runner import EVERY_MINUTE, start_foreach_batch

QUARTER_HOUR = 15 * MINUTE

WINDOW_KPIS_SCHEMA = struct(
    window_start=TIMESTAMP,
    site=STRING,
    metric=STRING,
    readings=LONG,
    anomalies=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    avg_value=DOUBLE,
    event_date=DATE,
)
ANOMALY_RATES_SCHEMA = struct(
    site=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    readings=LONG,
    anomalies=LONG,
    anomaly_rate=DOUBLE,
    event_date=DATE,
)


def window_kpi_table(spark: SparkSession, path: str) -> Table:
    """Return the table of KPIs per window, site and metric."""
    return Table(spark, path, WINDOW_KPIS_SCHEMA, DATE_PARTITION_COLUMNS)


def anomaly_rate_table(spark: SparkSession, path: str) -> Table:
    """Return the table of anomaly rates per sliding window and site."""
    return Table(spark, path, ANOMALY_RATES_SCHEMA, DATE_PARTITION_COLUMNS)


def start_window_kpis(
    spark: SparkSession,
    silver: str,
    output: str,
    checkpoint: str,
    length: timedelta = QUARTER_HOUR,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Start a streaming query that upserts KPIs per tumbling window, site and metric."""
    kpis_df = (
        _stream_timestamped_readings(spark, silver)
        .groupBy(
            period_start("event_ts", length).alias("window_start"), "site", "metric"
        )
        .agg(*gold.counts(), *gold.value_stats())
    )
    table = window_kpi_table(spark, output)
    return _start_upserting(
        kpis_df, table, ["window_start", "site", "metric"], checkpoint, trigger
    )


def start_anomaly_rates(
    spark: SparkSession,
    silver: str,
    output: str,
    checkpoint: str,
    length: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Start a streaming query that upserts anomaly rates per sliding window and site."""
    rates_df = (
        _stream_timestamped_readings(spark, silver)
        .groupBy(
            "site",
            F.window("event_ts", to_interval_string(length), to_interval_string(slide)),
        )
        .agg(*gold.counts())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select("*", gold.anomaly_rate())
    )
    table = anomaly_rate_table(spark, output)
    return _start_upserting(
        rates_df, table, ["window_start", "site"], checkpoint, trigger
    )


def filter_high_anomaly_rates(
    rates_df: DataFrame, min_anomalies: int = 3, min_rate: float = 0.1
) -> DataFrame:
    """Return the windows that meet both the anomaly count and rate thresholds.

    Late normal readings can push a window back below the rate threshold.
    """
    return rates_df.where(
        (F.col("anomalies") >= min_anomalies) & (F.col("anomaly_rate") >= min_rate)
    )


def _stream_timestamped_readings(spark: SparkSession, silver: str) -> DataFrame:
    return stream_silver(spark, silver).where(F.col("event_ts").isNotNull())


def _start_upserting(
    windows_df: DataFrame, table: Table, keys: list[str], checkpoint: str, trigger: str
) -> StreamingQuery:
    output_df = windows_df.withColumn("event_date", utc_date("window_start"))
    return start_foreach_batch(
        output_df,
        lambda batch_df, _: table.upsert(batch_df, keys),
        checkpoint,
        trigger,
        "update",
    )
