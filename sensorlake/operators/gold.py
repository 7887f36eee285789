"""KPIs and anomaly counts for DataFrames with the Silver columns."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.keys import has_key
from sensorlake.functions.times import HOUR, period_start
from sensorlake.functions.values import finite, is_finite
from sensorlake.operators.series import SERIES_KEYS
from sensorlake.primitives.groups import dispatch_by_group_size
from sensorlake.primitives.relational import alias_columns

GOLD_KEYS = ("event_date", "site", "metric")


def counts() -> list[Column]:
    """Return aggregate expressions for the `readings` and `anomalies` counts."""
    return [F.count("*").alias("readings"), F.count_if("is_anomaly").alias("anomalies")]


def value_stats() -> list[Column]:
    """Return aggregate expressions for the min, max and mean of the finite values."""
    value = finite()
    return alias_columns(
        {
            "min_value": F.min(value),
            "max_value": F.max(value),
            "avg_value": F.avg(value),
        }
    )


def anomaly_rate() -> Column:
    """Return the fraction of a group's readings that are anomalies."""
    return (F.col("anomalies") / F.col("readings")).alias("anomaly_rate")


def filter_anomalies(silver_df: DataFrame) -> DataFrame:
    """Return the rows flagged as anomalies."""
    return silver_df.where(F.col("is_anomaly"))


def filter_by_date(silver_df: DataFrame, event_date: date) -> DataFrame:
    """Filter to a single event date, which allows partition pruning."""
    return silver_df.where(F.col("event_date") == event_date)


def daily_anomaly_count(silver_df: DataFrame, as_of: date) -> DataFrame:
    """Return a single row with the anomaly count for a date, even if it is 0."""
    anomalies = filter_anomalies(filter_by_date(silver_df, as_of))
    return anomalies.agg(
        F.lit(as_of).alias("event_date"), F.count("*").alias("anomalies")
    )


def anomaly_counts(
    silver_df: DataFrame, group_cols: Sequence[Column | str] = GOLD_KEYS
) -> DataFrame:
    """Compute the reading count, anomaly count and anomaly rate per group."""
    return silver_df.groupBy(*group_cols).agg(*counts()).select("*", anomaly_rate())


def compute_kpis(
    silver_df: DataFrame, group_cols: Sequence[Column | str] = GOLD_KEYS
) -> DataFrame:
    """Compute the Gold KPIs per group. Value statistics cover finite values only."""
    reading_count, anomaly_count = counts()
    totals = silver_df.groupBy(*group_cols).agg(
        reading_count,
        F.count_distinct("device_id").alias("devices"),
        *value_stats(),
        F.stddev_samp(finite()).alias("std_value"),
        anomaly_count,
    )
    return totals.select("*", anomaly_rate())


def summarise_hits(hits: DataFrame) -> DataFrame:
    """Compute the model's hit count, distinct device count and maximum score per date."""
    return hits.groupBy("event_date").agg(
        F.count("*").alias("hits"),
        F.count_distinct("device_id").alias("devices"),
        F.max("score").alias("max_score"),
    )


def hourly_device_kpis(silver_df: DataFrame) -> DataFrame:
    """Compute KPIs per series and hour, including the last finite value (the smallest on ties)."""
    recency = F.when(is_finite(), F.struct("event_ts", -F.col("value")))

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *SERIES_KEYS, period_start("event_ts", HOUR).alias("hour_start")
        )
        return grouped.agg(
            *counts(), *value_stats(), F.max_by("value", recency).alias("last_value")
        )

    # Selecting the last value makes Spark sort each task's entire input, so repartition typical
    # series into bounded tasks first. Only series too large for one task are aggregated map-side.
    return dispatch_by_group_size(
        silver_df.where(has_key()),
        SERIES_KEYS,
        small=aggregate_hourly,
        large=aggregate_hourly,
    )


def kpi_rollup(silver_df: DataFrame) -> DataFrame:
    """Compute counts and exact distinct device counts for every grouping set of date, site and metric.

    Readings are pre-aggregated to one row per device and group before expanding to the eight sets.
    """
    grouping_flags = {
        "all_dates": "event_date",
        "all_sites": "site",
        "all_metrics": "metric",
    }
    grouping_sets = [
        [*subset, "device_id"]
        for size in range(len(GOLD_KEYS) + 1)
        for subset in combinations(GOLD_KEYS, size)
    ]
    sums = alias_columns({name: F.sum(name) for name in ("readings", "anomalies")})
    flag_cols = alias_columns(
        {flag: F.grouping(key) == 1 for flag, key in grouping_flags.items()}
    )
    device_counts = (
        silver_df.groupBy(*GOLD_KEYS, "device_id")
        .agg(*counts())
        .groupingSets(grouping_sets, *GOLD_KEYS, "device_id")
        .agg(*sums, *flag_cols)
    )
    totals = device_counts.groupBy(*GOLD_KEYS, *grouping_flags).agg(
        *sums,
        F.count("device_id").alias("devices"),
        F.count(F.when(F.col("anomalies") > 0, F.col("device_id"))).alias(
            "anomalous_devices"
        ),
    )
    kpi_cols = ["readings", "anomalies", anomaly_rate(), "devices", "anomalous_devices"]
    return totals.select(*GOLD_KEYS, *grouping_flags, *kpi_cols)


def top_anomalous_devices(silver_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` devices by anomaly count per date and site, breaking ties by device ID."""
    rank_window = Window.partitionBy("event_date", "site").orderBy(
        F.desc("anomalies"), "device_id"
    )
    return (
        anomaly_counts(silver_df.where(has_key()), ["event_date", "site", "device_id"])
        .where(F.col("anomalies") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("event_date", "site", "place", "device_id", "anomalies", "readings")
    )
