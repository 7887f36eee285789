"""Outlier detection without fixed limits, based on a sensor's history, hourly baseline or peers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import (
    DAY,
    HOUR,
    start_of_day,
    period_index,
    within_dates,
)
from sensorlake.functions.values import is_finite
from sensorlake.operators.ingest import READING_COLUMNS
from sensorlake.operators.series import POINT_COLUMNS, SERIES_KEYS, apply_per_series
from sensorlake.primitives.groups import Groups, apply_per_group
from sensorlake.primitives.quantiles import histogram, with_median
from sensorlake.primitives.relational import null_safe_join, alias_columns
from sensorlake.primitives.scratch import materialize

# The median absolute deviation of a standard normal distribution.
MAD_SCALE_FACTOR = 0.6745


def z_score(mean_col: str, std_col: str) -> Column:
    """Return the z-score of `value`, or null if the standard deviation is zero."""
    return F.try_divide(F.col("value") - F.col(mean_col), F.col(std_col))


def rolling_spikes(
    readings: DataFrame, window_size: int = 10, limit: float = 5.0
) -> DataFrame:
    """Find points whose absolute z-score against the previous `window_size` points exceeds `limit`."""

    def detect_spikes(series: Groups) -> DataFrame:
        prior_window = series.order.rowsBetween(-window_size, -1)
        scored = series.with_neighbours(
            before=window_size,
            prior_mean=F.avg("value").over(prior_window),
            prior_std=F.stddev_samp("value").over(prior_window),
            oldest=F.lag("value", window_size).over(series.order),
        ).with_columns(z=z_score("prior_mean", "prior_std"))
        spikes = scored.rows.where(F.col("oldest").isNotNull() & (F.abs("z") > limit))
        return spikes.select(*POINT_COLUMNS, "prior_mean", "prior_std", "z")

    return apply_per_series(readings, detect_spikes)


def robust_outliers(
    readings: DataFrame, min_points: int = 20, limit: float = 3.5
) -> DataFrame:
    """Find outliers per series by modified z-score, based on the median absolute deviation."""

    def detect_outliers(series: Groups) -> DataFrame:
        deviation = F.col("value") - F.col("median_value")
        series = series.with_totals(points=F.count("*"))
        series = with_median(series, "median_value", F.col("value"))
        series = with_median(series, "mad", F.abs(deviation))
        scored_df = series.rows.withColumn(
            "robust_z", F.try_divide(MAD_SCALE_FACTOR * deviation, "mad")
        )
        outliers = scored_df.where(
            (F.col("points") >= min_points) & (F.abs("robust_z") > limit)
        )
        return outliers.select(*POINT_COLUMNS, "median_value", "mad", "robust_z")

    return apply_per_series(readings, detect_outliers)


def hourly_baseline_outliers(
    silver_df: DataFrame,
    as_of: date,
    days: int = 6,
    min_rows: int = 10,
    limit: float = 3.0,
) -> DataFrame:
    """Find outliers on `as_of` against a site, metric and hour-of-day baseline from the prior `days`."""
    keys = ["site", "metric", "hour"]
    readings = silver_df.where(is_finite()).withColumn(
        "hour", F.pmod(period_index("event_ts", HOUR), F.lit(24))
    )
    baselines = materialize(
        readings.where(within_dates(as_of - days * DAY, as_of - DAY))
        .groupBy(keys)
        .agg(
            F.avg("value").alias("baseline_mean"),
            F.stddev_samp("value").alias("baseline_std"),
            ((F.count("*") >= min_rows) & (F.min("value") < F.max("value"))).alias(
                "is_sound"
            ),
        )
        .where("is_sound")
    )
    return (
        null_safe_join(readings.where(within_dates(as_of, as_of)), baselines, keys)
        .withColumn("z", z_score("baseline_mean", "baseline_std"))
        .where(F.abs("z") > limit)
        .select(*READING_COLUMNS, "baseline_mean", "baseline_std", "z")
    )


def peer_deviation(readings: DataFrame, min_devices: int = 3) -> DataFrame:
    """Measure how each sensor's hourly mean deviates from its peers with the same site and metric.

    The leave-one-out mean uses the hourly total minus the sensor's own mean, avoiding a pairwise join.
    """
    peer_keys = ["site", "metric", "hour"]
    hourly_means = (
        readings.dropna(subset=READING_COLUMNS)
        .where(is_finite())
        .groupBy(*SERIES_KEYS, period_index("event_ts", HOUR).alias("hour"))
        .agg(F.avg("value").alias("level"))
    )
    totals = hourly_means.groupBy(peer_keys).agg(
        F.sum("level").alias("total"), F.count("*").alias("devices")
    )
    deviation = F.col("level") - (F.col("total") - F.col("level")) / (
        F.col("devices") - 1
    )
    return (
        hourly_means.join(totals.where(F.col("devices") >= min_devices), peer_keys)
        .groupBy(SERIES_KEYS)
        .agg(
            F.count("*").alias("hours"),
            F.avg(deviation).alias("mean_deviation"),
            F.max(F.abs(deviation)).alias("max_abs_deviation"),
        )
    )


def value_drift(silver_df: DataFrame, as_of: date, days: int = 6) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between values on `as_of` and the prior `days`."""
    keys = ["site", "metric"]
    samples = ("baseline", "current")
    is_current = F.col("event_ts") >= start_of_day(as_of)
    counts = histogram(
        silver_df.where(is_finite() & within_dates(as_of - days * DAY, as_of)),
        *keys,
        "value",
        baseline=F.count_if(~is_current),
        current=F.count_if(is_current),
    )

    def to_fraction(sample: str, count: Column) -> Column:
        return count / F.col(f"{sample}_rows")

    def compute_ks_distance(groups: Groups) -> DataFrame:
        cumulative_counts = (
            groups.with_totals(
                **{f"{sample}_rows": F.sum(sample) for sample in samples}
            )
            .with_running(
                **{f"{sample}_through": (F.sum, F.col(sample)) for sample in samples}
            )
            .rows.where(F.least("baseline_rows", "current_rows") > 0)
        )
        means = {
            f"{sample}_mean": F.sum(F.col("value") * to_fraction(sample, F.col(sample)))
            for sample in samples
        }
        baseline_cdf, current_cdf = (
            to_fraction(sample, F.col(f"{sample}_through")) for sample in samples
        )
        return cumulative_counts.groupBy(*keys, "baseline_rows", "current_rows").agg(
            *alias_columns(means),
            F.max(F.abs(baseline_cdf - current_cdf)).alias("distance"),
        )

    return apply_per_group(counts, keys, "value", compute_ks_distance)
