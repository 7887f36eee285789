"""Per-device alerts with a cooldown period after each alert.

Every alert depends on the previous one. For a typical device, alerts are computed with a short fold
over its anomalies. For a skewed device with too many anomalies for one task, each anomaly gets a
pointer to the one that would alert next, and the chain is traversed by pointer doubling.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import has_key
from sensorlake.functions.times import HOUR, to_micros
from sensorlake.operators.gold import filter_anomalies
from sensorlake.primitives.groups import SlicedGroups, dispatch_by_group_size
from sensorlake.primitives.scratch import materialize

DEVICE_KEY = ("device_id",)


def cooldown_alerts(silver_df: DataFrame, quiet: timedelta = HOUR) -> DataFrame:
    """Return one row per alert, numbered per device, with the anomaly count in its cooldown."""
    anomalies = (
        filter_anomalies(silver_df).where(has_key()).select("device_id", "event_ts")
    )
    alerts = dispatch_by_group_size(
        anomalies,
        DEVICE_KEY,
        small=partial(_alerts_by_folding, quiet=to_micros(quiet)),
        large=partial(_alerts_by_pointer_doubling, quiet=to_micros(quiet)),
    )
    # A device has at most one alert per cooldown period, which bounds the window partition size.
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("at")
    count_before_next_alert = F.coalesce(
        F.lead("earlier").over(device_window), F.col("total")
    )
    return alerts.select(
        "device_id",
        F.timestamp_micros("at").alias("alert_ts"),
        F.row_number().over(device_window).cast("long").alias("alert_no"),
        (count_before_next_alert - F.col("earlier")).cast("long").alias("anomalies"),
    )


def _alerts_by_folding(anomalies: DataFrame, quiet: int) -> DataFrame:
    """Return each alert's time (`at`) with the device's `earlier` and `total` anomaly counts."""
    times = F.col("times")

    def append_if_due(acc: Column, index: Column) -> Column:
        is_due = times[index] >= times[F.element_at(acc, -1)] + quiet
        return F.when(is_due, F.array_append(acc, index)).otherwise(acc)

    alert_indices = F.aggregate(
        F.sequence(F.lit(0), F.size(times) - 1), F.array(F.lit(0)), append_if_due
    )
    alerts = F.transform(
        alert_indices, lambda i: F.struct(times[i].alias("at"), i.alias("earlier"))
    )
    return (
        anomalies.groupBy(*DEVICE_KEY)
        .agg(F.sort_array(F.collect_list(F.unix_micros("event_ts"))).alias("times"))
        .select("device_id", F.size(times).alias("total"), alerts.alias("alerts"))
        .select("device_id", "total", F.inline("alerts"))
    )


def _alerts_by_pointer_doubling(anomalies: DataFrame, quiet: int) -> DataFrame:
    """Compute the result of `_alerts_by_folding` in about log2(alerts per device) parallel steps."""
    event_micros = F.unix_micros("event_ts")
    anomaly_count = F.col("copies")
    # Add the end of each candidate cooldown to the timeline to look up the next anomaly.
    cooldown_ends = anomalies.withColumn(
        "event_ts", F.timestamp_micros(event_micros + quiet)
    )
    timeline = anomalies.withColumn("copies", F.lit(1)).union(
        cooldown_ends.withColumn("copies", F.lit(0))
    )
    timeline = materialize(
        SlicedGroups.of(
            timeline, DEVICE_KEY, "event_ts", {"copies": F.sum(anomaly_count)}
        )
        .with_totals(total=F.sum(anomaly_count))
        .with_running(through=(F.sum, anomaly_count))
        .with_running(
            backwards=True, to=(F.min, F.when(anomaly_count > 0, event_micros))
        )
        .rows
    )
    candidates = timeline.where(anomaly_count > 0).select(
        "device_id",
        "total",
        event_micros.alias("at"),
        (F.col("through") - anomaly_count).alias("earlier"),
    )
    join_keys = ["device_id", "at"]
    pointers = timeline.select(
        "device_id", (event_micros - quiet).alias("at"), "to"
    ).dropna()
    pointers = materialize(pointers.join(candidates, join_keys, "left_semi"))

    alerts = candidates.where(F.col("earlier") == 0).select(join_keys)
    while True:
        new_alerts = pointers.join(alerts, join_keys, "left_semi")
        new_alerts = materialize(
            new_alerts.select("device_id", F.col("to").alias("at"))
        )
        if new_alerts.isEmpty():
            return candidates.join(alerts, join_keys, "left_semi")
        alerts = materialize(alerts.union(new_alerts))
        first_hops = pointers.withColumnRenamed("to", "via")
        second_hops = pointers.withColumnRenamed("at", "via")
        pointers = materialize(
            first_hops.join(second_hops, ["device_id", "via"]).drop("via")
        )
