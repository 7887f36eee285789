"""Time-series operators for gap detection, time weighting, resampling and as-of joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.keys import has_key
from sensorlake.functions.limits import TEMPERATURE, VIBRATION, is_flagged
from sensorlake.functions.times import DAY, HOUR, MINUTE, SECOND, floor_div, to_micros
from sensorlake.operators.series import (
    SERIES_KEYS,
    apply_per_series,
    filter_valid_readings,
)
from sensorlake.primitives.groups import Groups, apply_per_group
from sensorlake.primitives.quantiles import with_median

ABSOLUTE_ZERO = -273.15


def reporting_gaps(
    readings: DataFrame,
    gap_threshold: timedelta = 10 * MINUTE,
    median_factor: float = 5.0,
) -> DataFrame:
    """Find gaps exceeding both `gap_threshold` and a multiple of the device's median interval."""

    def compute(devices: Groups) -> DataFrame:
        # Use integer microseconds to avoid floating-point error when comparing with the median.
        gap = F.unix_micros("event_ts") - F.unix_micros("gap_start")
        lagged = devices.with_neighbours(
            before=1, gap_start=F.lag("event_ts").over(devices.order)
        )
        intervals = with_median(lagged, "usual", gap).rows
        is_outage = (gap > to_micros(gap_threshold)) & (
            gap > median_factor * F.col("usual")
        )
        return intervals.where(is_outage).select(
            "device_id",
            "gap_start",
            F.col("event_ts").alias("gap_end"),
            (gap / to_micros(SECOND)).alias("gap_seconds"),
            (F.col("usual") / to_micros(SECOND)).alias("usual_seconds"),
        )

    event_times = readings.where(has_key()).select("device_id", "event_ts")
    return apply_per_group(event_times, ["device_id"], "event_ts", compute, merge={})


def with_hold_durations(readings: DataFrame, max_hold: timedelta = HOUR) -> DataFrame:
    """Compute each point's hold duration (`held`, in microseconds) per `event_date`.

    A value is held until the next point, capped at `max_hold`. Durations are split at midnight.
    """
    day_micros = to_micros(DAY)

    def compute(series: Groups) -> DataFrame:
        start = F.unix_micros("event_ts")
        end = F.col("end")
        day = F.col("day")
        hold_end = F.least(
            F.lead(start).over(series.order), start + to_micros(max_hold)
        )
        days = F.sequence(floor_div(start, day_micros), floor_div(end - 1, day_micros))
        duration = F.least(end, (day + 1) * day_micros) - F.greatest(
            start, day * day_micros
        )
        event_date = F.date_from_unix_date(day.cast("int")).alias("event_date")
        return (
            series.with_neighbours(after=1, end=hold_end)
            .rows.withColumn("day", F.explode(days))
            .select(*SERIES_KEYS, event_date, "value", duration.alias("held"))
        )

    return apply_per_series(readings, compute)


def time_out_of_range(readings: DataFrame, max_hold: timedelta = HOUR) -> DataFrame:
    """Compute covered time, out-of-range time and the time-weighted mean per series and date."""
    flagged_micros = F.sum(F.when(is_flagged(), F.col("held")).otherwise(0))
    return (
        with_hold_durations(readings, max_hold)
        .groupBy(*SERIES_KEYS, "event_date")
        .agg(
            (F.sum("held") / to_micros(SECOND)).alias("covered_seconds"),
            (flagged_micros / to_micros(SECOND)).alias("out_seconds"),
            _time_weighted_mean(F.col("value")).alias("weighted_mean"),
        )
    )


def mean_kinetic_temperature(
    readings: DataFrame, activation_temp: float = 10_000.0, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute the mean kinetic temperature (MKT) per sensor and date.

    MKT is the constant temperature that would degrade stored goods by the same amount. Degradation
    accelerates exponentially with heat, so a short excursion has far more weight than in the
    arithmetic mean. `activation_temp` is the activation energy divided by the gas constant, in
    kelvin; the default is the standard value for pharmaceuticals (Haynes, 1971).
    """
    temperatures = readings.where(F.col("metric") == TEMPERATURE)
    kelvin = F.col("value") - ABSOLUTE_ZERO
    mean_rate = _time_weighted_mean(F.exp(-activation_temp / kelvin))
    return (
        with_hold_durations(temperatures, max_hold)
        .where(kelvin > 0)
        .groupBy("device_id", "site", "event_date")
        .agg(
            _time_weighted_mean(F.col("value")).alias("weighted_mean"),
            (
                F.try_divide(F.lit(-activation_temp), F.log(mean_rate)) + ABSOLUTE_ZERO
            ).alias("kinetic_mean"),
        )
    )


def resample(
    readings: DataFrame,
    interval: timedelta = 15 * MINUTE,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Resample each series to a regular grid, interpolating linearly over gaps up to `max_gap`."""
    step = to_micros(interval)

    def compute(series: Groups) -> DataFrame:
        ts = F.unix_micros("event_ts")
        prev_ts = F.col("before")
        grid_ts = F.col("tick") * step
        lagged = series.with_neighbours(
            before=1,
            before_value=F.lag("value").over(series.order),
            before_ts=F.lag("event_ts").over(series.order),
        ).rows.withColumn("before", F.unix_micros("before_ts"))
        # Each point emits the grid timestamps in (prev_ts, ts]. After a long gap, it emits only
        # its own timestamp, if that falls on the grid.
        lower_bound = F.when(ts - prev_ts <= to_micros(max_gap), prev_ts).otherwise(
            ts - 1
        )
        first_tick = floor_div(lower_bound, step) + 1
        last_tick = floor_div(ts, step)
        delta = (F.col("value") - F.col("before_value")) * (
            (grid_ts - prev_ts) / (ts - prev_ts)
        )
        value = F.when(grid_ts == ts, F.col("value")).otherwise(
            F.col("before_value") + delta
        )
        return (
            lagged.where(first_tick <= last_tick)
            .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
            .select(
                *SERIES_KEYS,
                F.timestamp_micros(grid_ts).alias("grid_ts"),
                value.alias("value"),
                (grid_ts != ts).alias("interpolated"),
            )
        )

    return apply_per_series(readings, compute)


def align_vibration_with_temperature(
    readings: DataFrame, max_age: timedelta = 30 * MINUTE
) -> DataFrame:
    """Match each vibration point to the device's latest temperature, if within `max_age`.

    This as-of join forward-fills the temperature over the combined timeline of both metrics.
    """
    keys = ["device_id", "site"]
    metrics = {"vibration": VIBRATION, "temperature": TEMPERATURE}

    def compute(devices: Groups) -> DataFrame:
        reading = F.struct(F.col("event_ts").alias("temp_ts"), "temperature")
        latest = (F.max, F.when(F.col("temperature").isNotNull(), reading))
        age = F.unix_micros("event_ts") - F.unix_micros("latest.temp_ts")
        return (
            devices.with_running(latest=latest)
            .rows.where(F.col("vibration").isNotNull())
            .withColumn("latest", F.when(age <= to_micros(max_age), F.col("latest")))
            .select(
                *keys, "event_ts", "vibration", "latest.temp_ts", "latest.temperature"
            )
        )

    valid_readings = filter_valid_readings(readings).where(
        F.col("metric").isin(*metrics.values())
    )
    pivot_aggregates = {
        name: F.min(F.when(F.col("metric") == metric, F.col("value")))
        for name, metric in metrics.items()
    }
    return apply_per_group(valid_readings, keys, "event_ts", compute, pivot_aggregates)


def _time_weighted_mean(value: Column) -> Column:
    return F.sum(F.col("held") * value) / F.sum("held")
