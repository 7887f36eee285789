"""Deduplication by device and second. Keys are joined, never collected to the driver.

There are two policies. `filter_to_first_batch` keeps every row from the first batch containing a
key, as the live Silver stream does. `deduplicate_by_arrival` keeps exactly one row per key and
metric, so a device's other metrics are retained even if they arrive in a later batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.keys import key_hour
from sensorlake.primitives.relational import first_per_key, null_safe_join

METRIC_KEY = ["event_second", "device_id", "metric"]
TIE_BREAKERS = ["event_ts", "value", "site"]


def distinct_keys(readings: DataFrame) -> DataFrame:
    """Return each distinct `pk` with its minimum `batch_id`."""
    return readings.groupBy("pk").agg(F.min("batch_id").alias("batch_id"))


def keys_with_anomalies(readings: DataFrame) -> DataFrame:
    """Return each distinct `pk` with its first `batch_id` and its `anomalies` count in that batch."""
    batch_counts = readings.groupBy("pk", "batch_id").agg(
        F.count_if("is_anomaly").alias("flagged")
    )
    return batch_counts.groupBy("pk").agg(
        F.min("batch_id").alias("batch_id"),
        F.min_by("flagged", "batch_id").alias("anomalies"),
    )


def to_ledger_entries(keys: DataFrame, trigger: str | None = None) -> DataFrame:
    """Convert keys to the ledger schema, tagged with the stream trigger that records them, if any."""
    recorded_by = F.lit(trigger).cast("string").alias("recorded_by")
    entries = keys.select("pk", recorded_by, key_hour().alias("key_hour"))
    return entries.withColumn("key_date", F.substring_index("key_hour", "T", 1))


def seen_keys(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the ledger entries that match the distinct `keys`.

    The ledger is the probe side of the join: when `keys` is small, it is scanned but not shuffled.
    """
    return ledger.join(keys.select("pk"), "pk", "left_semi")


def drop_seen(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop rows whose `pk` is already in the ledger."""
    return df.join(ledger.select("pk"), "pk", "left_anti")


def filter_to_first_batch(
    readings: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Keep all rows from each key's first batch, optionally restricted to `keys`."""
    keys = distinct_keys(readings) if keys is None else keys
    return readings.join(keys.select("pk", "batch_id"), ["pk", "batch_id"], "left_semi")


def with_event_second(readings: DataFrame) -> DataFrame:
    """Add the `event_second` column used in `METRIC_KEY`. It is cheaper to compare than `pk`."""
    return readings.withColumn("event_second", F.unix_seconds("event_ts"))


def deduplicate_by_arrival(
    readings: DataFrame, arrival_col: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per device, second and metric by `arrival_col`, then by the tie-breakers."""
    sort_order = [
        F.asc_nulls_last(name) for name in (arrival_col, *TIE_BREAKERS, *then_by)
    ]
    return first_per_key(with_event_second(readings), METRIC_KEY, sort_order).drop(
        "event_second"
    )


def filter_matching_keys(stored_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the stored rows that match a reading on device, second and metric."""
    return _join_on_metric_key(stored_df, readings, "left_semi")


def drop_already_stored(readings: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop readings that match a stored row on device, second and metric.

    The stored rows are filtered first, so for a small delivery they are scanned but not shuffled.
    """
    existing_keys = (
        filter_matching_keys(stored_df, readings)
        .select("device_id", "event_ts", "metric")
        .distinct()
    )
    return _join_on_metric_key(readings, existing_keys, "left_anti")


def _join_on_metric_key(left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    keys = with_event_second(right_df).select(METRIC_KEY)
    return null_safe_join(with_event_second(left_df), keys, METRIC_KEY, how).drop(
        "event_second"
    )
