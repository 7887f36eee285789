"""Mergeable hourly summaries per series that produce the same KPIs as the raw readings.

A summary holds the counts and the min, max, mean and sum of squared deviations of the finite values.
Unlike plain sums of squares, these merge without catastrophic cancellation (Chan et al., 1983).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import HOUR, period_start
from sensorlake.functions.values import finite
from sensorlake.operators.gold import GOLD_KEYS, counts, value_stats
from sensorlake.operators.series import SERIES_KEYS
from sensorlake.primitives.relational import null_safe_join, alias_columns
from sensorlake.primitives.scratch import materialize

SERIES_HOUR_KEYS = (*SERIES_KEYS, "event_date", "hour_start")


def summarise_hours(silver_df: DataFrame) -> DataFrame:
    """Compute one summary per series and UTC hour. Null is a valid value in every key column."""
    value_count = F.count(finite())
    sum_squared_deviations = F.var_pop(finite()) * value_count
    return (
        silver_df.withColumn("hour_start", period_start("event_ts", HOUR))
        .groupBy(*SERIES_HOUR_KEYS)
        .agg(
            *counts(),
            *value_stats(),
            value_count.alias("n_values"),
            sum_squared_deviations.alias("squares"),
        )
    )


def merge_summaries(
    summaries: DataFrame,
    group_cols: Sequence[str] = SERIES_HOUR_KEYS,
    /,
    **extra_aggs: Column,
) -> DataFrame:
    """Merge into one summary per group, as if computed from all its readings, plus any `extra_aggs`."""
    value_count = F.col("n_values")
    mean = F.col("avg_value")
    weighted_mean = F.try_divide(F.sum(value_count * mean), F.sum(value_count))
    group_means = materialize(
        summaries.groupBy(*group_cols).agg(weighted_mean.alias("centre"))
    )
    aggs = {
        "readings": F.sum("readings"),
        "anomalies": F.sum("anomalies"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
        "avg_value": F.min("centre"),
        "n_values": F.sum(value_count),
        "squares": F.sum(
            F.col("squares") + value_count * (mean - F.col("centre")) ** 2
        ),
    }
    return (
        null_safe_join(summaries, group_means, group_cols)
        .groupBy(*group_cols)
        .agg(*alias_columns(aggs | extra_aggs))
    )


def daily_kpis(silver_df: DataFrame, archived_summaries: DataFrame) -> DataFrame:
    """Compute the Gold KPIs from raw readings and archived summaries, with the input count of each."""
    is_raw = F.col("is_raw")
    value_count = F.col("n_values")
    recent_summaries = materialize(summarise_hours(silver_df)).withColumn(
        "is_raw", F.lit(True)
    )
    daily_summaries = merge_summaries(
        recent_summaries.unionByName(
            archived_summaries.withColumn("is_raw", F.lit(False))
        ),
        GOLD_KEYS,
        raw_rows=F.sum(F.when(is_raw, F.col("readings")).otherwise(0)),
        summaries=F.count_if(~is_raw),
        devices=F.count_distinct("device_id"),
    )
    stddev = F.when(
        value_count > 1, F.sqrt(F.col("squares") / (value_count - 1))
    ).alias("std_value")
    count_cols = ["raw_rows", "summaries", "readings", "devices"]
    stat_cols = ["min_value", "max_value", "avg_value", stddev]
    return daily_summaries.select(*GOLD_KEYS, *count_cols, *stat_cols, "anomalies")
