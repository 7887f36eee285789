"""Cluster sensors with similar behaviour so that they can share limits or a model."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.limits import TEMPERATURE
from sensorlake.operators.series import SERIES_KEYS, apply_per_series
from sensorlake.primitives.groups import Groups
from sensorlake.primitives.scratch import materialize

SENSOR_KEY = ["device_id", "site"]
PROFILE_FEATURES = ["mean_value", "std_value", "mean_step"]

_PROFILES_PER_TASK = 250_000
_STD_EPSILON = 1e-12


def series_profiles(readings: DataFrame, min_points: int = 20) -> DataFrame:
    """Compute the mean, standard deviation and mean absolute first difference of each series."""

    def compute_profiles(series: Groups) -> DataFrame:
        abs_diff = F.abs(F.col("value") - F.lag("value").over(series.order))
        return (
            series.with_neighbours(before=1, step=abs_diff)
            .rows.groupBy(SERIES_KEYS)
            .agg(
                F.count("*").alias("points"),
                F.avg("value").alias("mean_value"),
                F.stddev_samp("value").alias("std_value"),
                F.avg("step").alias("mean_step"),
            )
        )

    return apply_per_series(readings, compute_profiles).where(
        F.col("points") >= min_points
    )


def behaviour_clusters(
    readings: DataFrame, metric: str = TEMPERATURE, k: int = 4, seed: int = 42
) -> DataFrame:
    """Run k-means on one metric's standardised profiles, numbering clusters by ascending mean."""
    metric_readings = readings.where(F.col("metric") == metric)
    profiles = materialize(
        series_profiles(metric_readings).select(*SENSOR_KEY, *PROFILE_FEATURES)
    )
    count, features = _standardise_features(profiles)
    if not count:
        return profiles.withColumn("cluster", F.lit(0))

    # Seeded initialisation depends on partitioning, so repartition and sort for reproducibility.
    training_data = (
        profiles.repartition(count // _PROFILES_PER_TASK + 1, *SENSOR_KEY)
        .sortWithinPartitions(SENSOR_KEY)
        .select(features)
    )
    model = KMeans(k=k, seed=seed, initSteps=k + 1, maxIter=200).fit(training_data)
    cluster_means = [centre[0] for centre in model.clusterCenters()]
    sorted_labels = sorted(range(len(cluster_means)), key=cluster_means.__getitem__)
    cluster_id = F.array_position(F.lit(sorted_labels), F.col("prediction")) - 1
    return model.transform(profiles.select("*", features)).select(
        *SENSOR_KEY, *PROFILE_FEATURES, cluster_id.cast("int").alias("cluster")
    )


def _standardise_features(profiles: DataFrame) -> tuple[int, Column]:
    """Return the profile count and a vector column of z-scores (0 for constant features)."""
    moments = [F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_FEATURES]
    count, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    z_scores = [
        (
            (F.col(name) - mean) / std
            if std and std > _STD_EPSILON * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, std) in zip(PROFILE_FEATURES, feature_stats)
    ]
    return count, array_to_vector(F.array(z_scores)).alias("features")
