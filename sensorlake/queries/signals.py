"""Feature engineering and statistical anomaly detection queries over sensor time series."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import (
    calibration,
    clusters,
    cooldown,
    cusum,
    episodes,
    features,
    forecast,
    outliers,
    timeline,
)
from sensorlake.plans.features import build_features
from sensorlake.queries.capture import AS_OF, Capture
from sensorlake.sources.lake import feature_table


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rolling feature table used for model training and inference.

    Returns one row per point with the mean and standard deviation of the last ten points, an
    exponential moving average (alpha = 0.25), and the deltas at lags 1 to 3.
    """
    capture = Capture(spark, data_dir)
    build_features(spark, capture.path("silver_readings"), capture.output("features"))
    return feature_table(spark, capture.output("features")).read()


def trailing_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over a trailing one-hour window, comparable across sampling rates.

    Returns one row per point with the window's count, mean, min and max, and the rate of change
    per minute.
    """
    return features.trailing_features(Capture(spark, data_dir).silver())


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to a 15-minute grid for charts and methods that need regular intervals.

    Gaps of up to two hours are linearly interpolated. Longer gaps are not filled.
    """
    return timeline.resample(Capture(spark, data_dir).silver())


def align_vibration_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vibration point to the device's latest temperature.

    The temperature must be from the same site and at most 30 minutes old; otherwise it is null.
    """
    return timeline.align_vibration_with_temperature(Capture(spark, data_dir).silver())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages relative to each device's usual reporting interval.

    Returns one row per gap longer than both ten minutes and five times the device's median
    interval.
    """
    return timeline.reporting_gaps(Capture(spark, data_dir).silver())


def time_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each series spent out of range, since irregular sampling biases row counts.

    Returns one row per series and date, including the time-weighted mean. Each value is carried
    forward to the next point, for at most one hour.
    """
    return timeline.time_out_of_range(Capture(spark, data_dir).silver())


def mean_kinetic_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean kinetic temperature, a measure of thermal stress on stored goods.

    Returns one row per sensor and date. `kinetic_mean` is never less than `weighted_mean`.
    """
    return timeline.mean_kinetic_temperature(Capture(spark, data_dir).silver())


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalies in each series into episodes, giving one row per fault.

    Each row has the episode's start, end, min and max. `recovered_ts` is set once a normal point
    follows.
    """
    return episodes.anomaly_episodes(Capture(spark, data_dir).silver())


def deadband_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold alarms that clear only once the value is two units inside the limits.

    Returns one row per alarm. The deadband prevents flapping when a value stays near a limit.
    `cleared_ts` is null while the alarm is active.
    """
    return episodes.deadband_alarms(Capture(spark, data_dir).silver())


def device_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's site history, since relocation often explains a sudden change in values.

    Returns one row per contiguous period at a site. `left_at` is null for the current period.
    """
    return episodes.site_stays(Capture(spark, data_dir).silver())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck at a constant value, which threshold checks would miss.

    Returns one row per run of six or more equal values. A run is `ongoing` if no different value
    follows it.
    """
    return episodes.stuck_runs(Capture(spark, data_dir).silver())


def rolling_zscore_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes using a rolling z-score, including spikes within the fixed thresholds.

    Returns one row per point more than five standard deviations from the mean of the previous ten.
    """
    return outliers.rolling_spikes(Capture(spark, data_dir).silver())


def robust_series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by median absolute deviation, for metrics with or without a threshold rule.

    Returns one row per point with an absolute robust z-score above 3.5, in series of at least 20
    points. Unlike the mean, the median is not skewed by the outliers.
    """
    return outliers.robust_outliers(Capture(spark, data_dir).silver())


def hourly_baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers on the as-of date against a baseline per site, metric and hour of day.

    Returns one row per reading more than three standard deviations from the mean for that hour over
    the previous six days, so that daily seasonality does not trigger alarms.
    """
    return outliers.hourly_baseline_outliers(Capture(spark, data_dir).silver(), AS_OF)


def site_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with peers of the same site and metric to detect miscalibration.

    Returns one row per series, aggregated over the hours in which at least three devices reported.
    """
    return outliers.peer_deviation(Capture(spark, data_dir).silver())


def value_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift on the as-of date as a signal to retrain.

    Returns one row per site and metric. `distance` is the Kolmogorov-Smirnov statistic against the
    previous six days: 0 for identical distributions and 1 if they do not overlap.
    """
    return outliers.value_drift(Capture(spark, data_dir).silver(), AS_OF)


def cusum_shift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect level shifts that are too small to identify from a single reading.

    Returns one row per point where a series' cumulative deviation exceeds five standard deviations,
    with its `direction`. The sums reset after each alarm.
    """
    return cusum.shift_alarms(Capture(spark, data_dir).silver())


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rule-based anomalies into per-device alerts with a one-hour cooldown.

    Returns one row per alert with the number of anomalies it covers.
    """
    return cooldown.cooldown_alerts(Capture(spark, data_dir).silver())


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive alarm limits from the readings, for metrics that have no threshold rule yet.

    Returns one row per site and metric with at least 30 readings. The limits are the mean plus or
    minus three standard deviations, after up to ten iterations of sigma clipping.
    """
    return calibration.clipped_limits(Capture(spark, data_dir).silver())


def vibration_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each machine's normal vibration values into idle and loaded modes.

    Returns one row per device and site with at least 20 points, with the `boundary` between modes.
    """
    return calibration.operating_modes(Capture(spark, data_dir).silver())


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' linear trend over the week, to plan maintenance before a limit is reached.

    Returns one row per series with at least 20 points. `days_to_limit` is null if there is no upper
    limit, or if the series is below it with no clear upward trend.
    """
    return forecast.series_trend(Capture(spark, data_dir).silver(), AS_OF)


def next_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each point on the as-of date from the previous three points.

    Fits one least-squares model per metric on earlier days. `training_rmse` is its typical error,
    and large residuals indicate possible anomalies.
    """
    return forecast.next_value_forecast(Capture(spark, data_dir).silver(), AS_OF)


def series_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster temperature sensors by level and volatility to find those that can share thresholds.

    Returns one row per series with at least 20 points, assigned to one of four clusters numbered by
    ascending temperature.
    """
    return clusters.behaviour_clusters(Capture(spark, data_dir).silver())
