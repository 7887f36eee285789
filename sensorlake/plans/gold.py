"""Jobs that maintain the Gold tables. Dates are recomputed in full to avoid double counting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.gold import compute_kpis
from sensorlake.primitives.relational import partition_filter, union_all
from sensorlake.sources import lake
from sensorlake.sources.models import load_model


def build_aggregates(
    spark: SparkSession, silver: str, gold: str, since: date | None = None
) -> None:
    """Overwrite the daily KPIs for all dates in Silver, or for dates from `since` onwards."""
    readings = read_with_late_deliveries(spark, silver, gold)
    recent = readings.where(F.col("event_date") >= since) if since else readings
    lake.gold_aggregates_table(spark, gold).replace_partitions(compute_kpis(recent))


def refresh_aggregates(spark: SparkSession, silver: str, late: str, gold: str) -> None:
    """Recompute the KPIs for a late delivery's dates, including all of its rows.

    Use this for deliveries that will not be merged into Silver.
    """
    table = lake.gold_aggregates_table(spark, gold)
    table.replace_partitions(
        compute_kpis(read_with_late_deliveries(spark, silver, gold, late))
    )


def build_anomalies(
    spark: SparkSession, silver: str, model: str, gold: str, since: date | None = None
) -> None:
    """Overwrite the saved model's anomalies for all dates in Silver, or from `since` onwards."""
    readings = lake.read_silver(spark, silver, since)
    anomalies = load_model(spark, model).hits(readings)
    lake.gold_anomalies_table(spark, gold).replace_partitions(
        anomalies, covering=readings
    )


def read_with_late_deliveries(
    spark: SparkSession, silver: str, report_path: str, late: str | None = None
) -> DataFrame:
    """Return the union of Silver and all late deliveries stored with a report.

    If `late` is given, store that delivery with the report and return only its dates. Deliveries
    are identified by arrival time, so replaying one is a no-op and a later delivery never
    overwrites an earlier one.
    """
    readings = lake.read_silver(spark, silver)
    late_table = lake.late_deliveries_table(spark, report_path)
    if late is None:
        return (
            union_all([readings, late_table.read()])
            if late_table.has_data()
            else readings
        )
    delivery = lake.read_late(spark, late)
    late_table.append_missing(delivery)
    affected_readings = readings.where(partition_filter(delivery, "event_date"))
    return union_all([affected_readings, late_table.read_for_update(delivery)])
