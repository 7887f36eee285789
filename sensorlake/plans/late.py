"""Job that propagates late-arriving data to every affected table."""

from pyspark.sql import SparkSession

from sensorlake.operators.dedup import filter_matching_keys
from sensorlake.operators.ingest import to_silver_rows
from sensorlake.plans.features import work_into_features
from sensorlake.plans.monitor import refresh_daily_reports
from sensorlake.plans.silver import merge_late_readings
from sensorlake.primitives.relational import partition_filter
from sensorlake.primitives.scratch import materialize
from sensorlake.sources import lake


def absorb_late_delivery(
    spark: SparkSession,
    late: str,
    silver: str,
    quarantine: str,
    gold: str,
    alerts: str,
    features: str | None = None,
    ledger: str | None = None,
) -> None:
    """Merge a late delivery into Silver, then update Gold, daily alerts and, optionally, features.

    Downstream steps read the merged Silver table rather than the delivery, so they stay consistent
    with it after any number of deliveries, and a partially completed run is safe to retry.
    """
    merge_late_readings(spark, late, silver, quarantine, ledger)
    delivery = to_silver_rows(lake.read_late(spark, late))
    date_filter = partition_filter(delivery, "event_date")
    merged = lake.silver_table(spark, silver).read()
    refresh_daily_reports(merged, date_filter, gold, alerts)
    if features:
        accepted = materialize(
            filter_matching_keys(merged.where(date_filter), delivery)
        )
        work_into_features(accepted, features)
