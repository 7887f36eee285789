"""End-to-end topic to Gold pipeline. Each stage reads the previous stage's persisted output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.keys import has_key
from sensorlake.operators import dedup, ingest
from sensorlake.plans.monitor import refresh_daily_reports
from sensorlake.primitives import files
from sensorlake.primitives.relational import null_safe_join, partition_filter, union_all
from sensorlake.primitives.scratch import materialize
from sensorlake.sources import lake
from sensorlake.sources.bronze import stream_bronze
from sensorlake.sources.topic import EARLIEST
from sensorlake.streaming.bronze import start_bronze
from sensorlake.streaming.runner import AVAILABLE_NOW, start_foreach_batch

_CHANGED_DATE_SCHEMA = schemas.struct(event_date=schemas.DATE)


def run_topic_to_gold(
    spark: SparkSession, topic: str, root: str, starting: str = EARLIEST
) -> None:
    """Process a topic's new records through Bronze and Silver into Gold KPIs and daily alerts.

    Creates the `bronze`, `quarantine`, `silver`, `gold_aggregates` and `alerts` directories under
    `root`. Each stage has its own checkpoint, so the next run resumes where this one stopped.
    Silver keeps the earliest record per device, second and metric.
    """
    checkpoint_root = f"{root}/checkpoints"
    start_bronze(
        spark,
        topic,
        f"{root}/bronze",
        f"{checkpoint_root}/bronze",
        starting,
        AVAILABLE_NOW,
    ).awaitTermination()

    lines = stream_bronze(spark, f"{root}/bronze")
    start_foreach_batch(
        lines, partial(_update_silver, root), f"{checkpoint_root}/silver", AVAILABLE_NOW
    ).awaitTermination()

    files.make_folder(spark, f"{root}/changed_dates")
    changed_dates = lake.stream_parquet(
        spark, f"{root}/changed_dates", _CHANGED_DATE_SCHEMA
    )
    start_foreach_batch(
        changed_dates,
        partial(_update_gold, root),
        f"{checkpoint_root}/gold",
        AVAILABLE_NOW,
    ).awaitTermination()


def _silver_table(spark: SparkSession, root: str) -> lake.SilverTable:
    return lake.silver_table(spark, f"{root}/silver", schemas.SILVER_WITH_ARRIVAL)


def _update_silver(root: str, lines: DataFrame, trigger_id: int) -> None:
    spark = lines.sparkSession
    parsed = materialize(
        ingest.parse_for_storage(lines.fillna({"batch_id": trigger_id}))
    )
    lake.quarantine_table(spark, f"{root}/quarantine").append_missing(
        ingest.select_rejects(parsed)
    )

    keyed = parsed.where(has_key()).withColumnRenamed("timestamp", "arrived_at")
    readings = ingest.to_silver_rows(keyed, "arrived_at")
    _upsert_earliest(
        _silver_table(spark, root), dedup.deduplicate_by_arrival(readings, "arrived_at")
    )
    readings.select("event_date").distinct().write.mode("append").parquet(
        f"{root}/changed_dates"
    )


def _upsert_earliest(silver: lake.SilverTable, incoming: DataFrame) -> None:
    """Append new keys, rewriting partitions only when an earlier record arrives out of order."""
    silver.recover()
    if not silver.has_data():
        silver.append_new(incoming)
        return
    incoming = materialize(incoming)
    existing = materialize(
        dedup.filter_matching_keys(silver.read_for_update(incoming), incoming)
    )
    # Break ties in favor of the existing row so that replays are idempotent.
    tagged_dfs = existing.withColumn("is_new", F.lit(False)), incoming.withColumn(
        "is_new", F.lit(True)
    )
    earliest = materialize(
        dedup.deduplicate_by_arrival(
            union_all(tagged_dfs), "arrived_at", then_by=["is_new"]
        )
    )
    silver.append_new(earliest.where("is_new"))

    superseded = null_safe_join(existing, earliest, silver.columns, "left_anti")
    if not superseded.isEmpty():
        retained = null_safe_join(
            silver.read_partitions(superseded), superseded, silver.columns, "left_anti"
        )
        silver.rewrite_partitions(retained, covering=superseded)


def _update_gold(root: str, dates: DataFrame, _: int) -> None:
    silver = _silver_table(dates.sparkSession, root).read()
    is_changed = partition_filter(dates, "event_date")
    refresh_daily_reports(
        silver, is_changed, f"{root}/gold_aggregates", f"{root}/alerts"
    )
