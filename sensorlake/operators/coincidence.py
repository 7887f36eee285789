"""Detect devices that exceed their temperature and vibration limits at about the same time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.limits import TEMPERATURE, VIBRATION, upper_limit
from sensorlake.functions.times import MICROSECOND, MINUTE, to_micros
from sensorlake.operators.series import filter_valid_readings
from sensorlake.primitives.frames import with_trailing_window
from sensorlake.primitives.groups import Groups, apply_per_group
from sensorlake.primitives.relational import alias_columns

TOLERANCE = 5 * MINUTE
_METRICS = {"temperature": TEMPERATURE, "vibration": VIBRATION}


def limit_exceedances(readings: DataFrame) -> DataFrame:
    """Return the maximum above-limit `temperature` and `vibration` per device and timestamp."""
    peaks = {
        name: F.max(F.when(F.col("metric") == metric, F.col("value")))
        for name, metric in _METRICS.items()
    }
    above_limit = filter_valid_readings(readings).where(F.col("value") > upper_limit())
    return above_limit.groupBy("device_id", "event_ts").agg(*alias_columns(peaks))


def find_coincident_exceedances(
    exceedances: DataFrame, tolerance: timedelta = TOLERANCE
) -> DataFrame:
    """Find temperature exceedances that have a vibration exceedance within `tolerance`.

    Takes the output of `limit_exceedances` and reports the peak vibration for each match.

    A range join would pair every temperature row with every nearby vibration row. Instead,
    temperature rows are shifted to the end of their interval, where a trailing window maximum
    covers exactly that interval.
    """

    def shift_ts(duration: timedelta) -> Column:
        return F.timestamp_micros(
            F.unix_micros("event_ts") + to_micros(duration)
        ).alias("event_ts")

    def find_matches(devices: Groups) -> DataFrame:
        length = 2 * tolerance + MICROSECOND
        peaks = with_trailing_window(
            devices, length, peak_vibration=(F.max, F.col("vibration"))
        )
        matches = peaks.select(
            "device_id", shift_ts(-tolerance), "temperature", "peak_vibration"
        )
        return matches.dropna()

    temperature_events = exceedances.select(
        "device_id", shift_ts(tolerance), "temperature"
    ).dropna()
    vibration_events = exceedances.select("device_id", "event_ts", "vibration").dropna()
    events = temperature_events.unionByName(vibration_events, allowMissingColumns=True)
    merge_aggs = {name: F.max(name) for name in _METRICS}
    return apply_per_group(events, ["device_id"], "event_ts", find_matches, merge_aggs)
