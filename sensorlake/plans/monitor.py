"""Monitoring jobs that any scheduler can run, for example every 15 minutes.

Alerting is the last step, so a failed run raises without writing an alert. Alerts are keyed by
kind and date, so later runs upsert rather than duplicate them. If `topic` is given, a run also
publishes its alert, unless the topic already contains an identical message.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import utc_today
from sensorlake.operators import gold
from sensorlake.operators.alerts import (
    ALERT_KEY,
    DAILY,
    MODEL,
    daily_alerts,
    daily_message,
    model_alerts,
    model_message,
)
from sensorlake.operators.ingest import with_anomaly_flag_and_date
from sensorlake.plans.gold import read_with_late_deliveries
from sensorlake.plans.notify import send_unsent_alerts
from sensorlake.primitives.scratch import materialize
from sensorlake.sources import catalog, lake
from sensorlake.sources.models import load_model


def monitor_rules(
    spark: SparkSession,
    database: str,
    alerts: str,
    as_of: date | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Discover new Silver partitions, count the day's flagged rows and alert if there are any."""
    catalog.recover_partitions(spark, database, "silver")
    silver = catalog.read_table(spark, database, "silver")
    daily_count = materialize(gold.daily_anomaly_count(silver, as_of or utc_today()))
    _store_daily_alerts(daily_count, alerts)
    if topic:
        send_unsent_alerts(daily_alerts(daily_count), topic)
    return daily_count.select(
        F.col("event_date").alias("as_of"),
        "anomalies",
        daily_message().alias("message"),
    )


def monitor_model(
    spark: SparkSession,
    database: str,
    model: str,
    alerts: str,
    as_of: date | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Score the latest day of features, write anomalies to Gold and alert if there are any.

    The model may have been trained on the readings or on the rolling features.
    """
    catalog.recover_partitions(spark, database, "features", "gold_anomalies")
    detector = load_model(spark, model)
    features = catalog.latest_features(spark, database, as_of or utc_today())
    scored_count = F.count_if(detector.can_score()).alias("scored")
    daily_count = materialize(features.groupBy("event_date").agg(scored_count))

    anomalies = catalog.registered_table(spark, database, "gold_anomalies")
    anomalies.replace_partitions(
        with_anomaly_flag_and_date(detector.hits(features)), covering=daily_count
    )
    catalog.recover_partitions(spark, database, "gold_anomalies")

    anomaly_stats = gold.summarise_hits(anomalies.read_for_update(daily_count))
    summary = daily_count.join(anomaly_stats, "event_date", "left").fillna(
        0, ["hits", "devices"]
    )
    summary = materialize(summary.withColumn("message", model_message()))
    _replace_alerts(alerts, MODEL, summary, model_alerts(summary))
    if topic:
        send_unsent_alerts(model_alerts(summary), topic)
    return summary


def backfill_daily_alerts(
    spark: SparkSession, silver: str, alerts: str, late: str | None = None
) -> None:
    """Upsert daily alerts for all dates in Silver, or for those affected by a late delivery."""
    readings = read_with_late_deliveries(spark, silver, alerts, late)
    _store_daily_alerts(
        materialize(gold.anomaly_counts(readings, ["event_date"])), alerts
    )


def refresh_daily_reports(
    silver: DataFrame, date_filter: Column, aggregates: str, alerts: str
) -> None:
    """Recompute the Gold KPIs for dates matching `date_filter`, then derive alerts from them."""
    table = lake.gold_aggregates_table(silver.sparkSession, aggregates)
    table.replace_partitions(gold.compute_kpis(silver.where(date_filter)))
    by_date = table.read().where(date_filter).groupBy("event_date")
    _store_daily_alerts(by_date.agg(F.sum("anomalies").alias("anomalies")), alerts)


def _store_daily_alerts(counts: DataFrame, alerts: str) -> None:
    """For each `event_date` in `counts`, upsert its alert if it has `anomalies`, else delete it."""
    _replace_alerts(alerts, DAILY, counts, daily_alerts(counts))


def _replace_alerts(
    path: str, kind: str, checked_dates: DataFrame, new_alerts: DataFrame
) -> None:
    scopes = checked_dates.select(
        F.lit(kind).alias("kind"), F.col("event_date").cast("string").alias("scope")
    )
    lake.alerts_table(checked_dates.sparkSession, path, kind).upsert(
        new_alerts, ALERT_KEY, dropping=scopes
    )
