"""Jobs that maintain the append-only ledger of unique deduplication keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.keys import dedup_key, has_key
from sensorlake.functions.times import SECOND, period_start
from sensorlake.operators.dedup import to_ledger_entries, seen_keys
from sensorlake.primitives.scratch import materialize
from sensorlake.sources import lake
from sensorlake.sources.table import Table


def import_keys(spark: SparkSession, keys: str, ledger: str) -> None:
    """Load an export of distinct keys, such as one from a legacy system, into the ledger."""
    table = lake.ledger_table(spark, ledger)
    exported_keys = lake.read_parquet(spark, keys, schemas.LEDGER_KEY)
    if table.has_data():
        record_keys(table, exported_keys)
    else:
        table.append(to_ledger_entries(exported_keys))


def record_keys(ledger: Table, keys: DataFrame) -> DataFrame:
    """Insert missing keys and return all `keys` with `was_recorded`. Keys must be distinct."""
    keys = materialize(keys)
    existing_keys = seen_keys(keys, ledger.read_for_update(to_ledger_entries(keys)))
    existing_keys = existing_keys.select("pk", F.lit(True).alias("was_recorded"))
    key_status = materialize(
        keys.join(existing_keys, "pk", "left").fillna({"was_recorded": False})
    )
    ledger.append(to_ledger_entries(key_status.where(~F.col("was_recorded"))))
    return key_status


def repair_ledger(spark: SparkSession, silver: str, ledger: str) -> DataFrame:
    """Backfill missing keys from Silver and return reconciliation counts per `key_date`."""
    device_seconds = (
        lake.read_silver(spark, silver)
        .where(has_key())
        .select("device_id", period_start("event_ts", SECOND).alias("event_ts"))
    )
    table = lake.ledger_table(spark, ledger)
    key_status = record_keys(
        table, device_seconds.distinct().select(dedup_key().alias("pk"))
    )
    was_recorded = F.col("was_recorded")
    return (
        table.read()
        .join(key_status, "pk", "left")
        .groupBy("key_date")
        .agg(
            F.count_if(was_recorded).alias("matched"),
            F.count_if(~was_recorded).alias("added"),
            F.count_if(was_recorded.isNull()).alias("ledger_only"),
        )
    )


def compact_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Compact the ledger's small files and return the pre-compaction partition statistics."""
    return lake.ledger_table(spark, ledger).compact().drop("file")
