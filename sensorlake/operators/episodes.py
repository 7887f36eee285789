"""Gaps-and-islands detection of anomaly episodes, stuck values and site incidents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import has_key
from sensorlake.functions.limits import (
    DEFAULT_LIMITS,
    Limits,
    is_out_of_range,
    is_flagged,
    lower_limit,
    upper_limit,
)
from sensorlake.functions.times import HOUR, to_micros, period_index
from sensorlake.operators.series import SERIES_KEYS, apply_per_series
from sensorlake.primitives.groups import Groups, apply_per_group
from sensorlake.primitives.runs import find_runs

_RUN_COLUMN_NAMES = {"start": "start_ts", "end": "end_ts", "length": "points"}


def anomaly_episodes(
    readings: DataFrame, limits: Mapping[str, Limits] = DEFAULT_LIMITS
) -> DataFrame:
    """Find runs of anomalous points, with their min and max and the next normal point's timestamp."""

    def find_episodes(series: Groups) -> DataFrame:
        anomaly_flag = F.when(is_flagged(limits), True)
        runs = find_runs(
            series, anomaly_flag, min_value=F.min("value"), max_value=F.max("value")
        )
        return runs.withColumnsRenamed(
            {**_RUN_COLUMN_NAMES, "following": "recovered_ts"}
        )

    return apply_per_series(
        readings.where(F.col("metric").isin(list(limits))), find_episodes
    )


def deadband_alarms(
    readings: DataFrame,
    deadband: float = 2.0,
    limits: Mapping[str, Limits] = DEFAULT_LIMITS,
) -> DataFrame:
    """Find alarms that are raised on a breach and clear once the value is `deadband` inside the limits.

    With this hysteresis, a value oscillating around a limit gives one alarm instead of many episodes.
    """
    is_outside_clear_range = is_out_of_range(
        F.col("value"), lower_limit(limits) + deadband, upper_limit(limits) - deadband
    )

    def find_alarms(series: Groups) -> DataFrame:
        alarm_state = series.with_running(
            last_breach=(F.max, F.when(is_flagged(limits), F.col("event_ts"))),
            last_calm=(F.max, F.when(~is_outside_clear_range, F.col("event_ts"))),
        )
        is_raised = F.col("last_breach") == F.greatest("last_breach", "last_calm")
        alarms = find_runs(
            alarm_state,
            F.when(is_raised, True),
            breaches=F.count_if(is_flagged(limits)),
        )
        return alarms.select(
            *SERIES_KEYS,
            F.col("start").alias("raised_ts"),
            F.col("following").alias("cleared_ts"),
            F.col("length").alias("points"),
            "breaches",
        )

    return apply_per_series(
        readings.where(F.col("metric").isin(list(limits))), find_alarms
    )


def stuck_runs(readings: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs of identical values. A run is `ongoing` if the series has no later point."""

    def find_constant_runs(series: Groups) -> DataFrame:
        runs = find_runs(series, F.col("value"), min_points, value=F.min("value"))
        is_ongoing = F.col("following").isNull().alias("ongoing")
        return runs.withColumnsRenamed(_RUN_COLUMN_NAMES).select(
            *SERIES_KEYS, "start_ts", "end_ts", "value", "points", is_ongoing
        )

    return apply_per_series(readings, find_constant_runs)


def site_stays(readings: DataFrame) -> DataFrame:
    """Return each device's site history as intervals. `left_at` is null for the latest interval.

    Readings without a site are ignored. If several sites share a timestamp, the minimum is used.
    """

    def build_site_history(devices: Groups) -> DataFrame:
        return find_runs(devices, F.col("site"), site=F.min("site")).select(
            "device_id",
            "site",
            F.col("start").alias("first_seen"),
            F.col("end").alias("last_seen"),
            F.col("following").alias("left_at"),
        )

    valid_df = readings.where(has_key() & (F.col("site") != ""))
    return apply_per_group(
        valid_df,
        ["device_id"],
        "event_ts",
        build_site_history,
        merge={"site": F.min("site")},
    )


def site_incidents(
    silver_df: DataFrame, min_devices: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Find runs of clock hours in which a large share of a site's reporting devices have anomalies."""
    device_hours = (
        silver_df.where(has_key() & F.col("site").isNotNull())
        .groupBy("site", period_index("event_ts", HOUR).alias("hour"), "device_id")
        .agg(F.max("is_anomaly").alias("flagged"))
    )
    flagged_count = F.count_if("flagged")
    # Consecutive hours share the same (hour - row_number). The window has at most one row per hour.
    incident_id = F.col("hour") - F.row_number().over(
        Window.partitionBy("site").orderBy("hour")
    )
    incident_hours = (
        device_hours.groupBy("site", "hour")
        .agg(
            flagged_count.alias("affected"),
            (flagged_count / F.count("*")).alias("share"),
        )
        .where((F.col("affected") >= min_devices) & (F.col("share") >= min_share))
        .withColumn("incident", incident_id)
    )
    return (
        device_hours.join(incident_hours, ["site", "hour"])
        .where("flagged")
        .groupBy("site", "incident")
        .agg(
            F.timestamp_micros(F.min("hour") * to_micros(HOUR)).alias("start_ts"),
            F.timestamp_micros((F.max("hour") + 1) * to_micros(HOUR)).alias("end_ts"),
            F.count_distinct("device_id").alias("devices"),
            F.max("share").alias("peak_share"),
        )
        .drop("incident")
    )
