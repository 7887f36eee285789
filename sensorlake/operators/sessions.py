"""Sessionization of device activity, independent of arrival order.

Rows are pre-aggregated to one span per time bucket (`cell`). The bucket width equals the session
gap, so a bucket never holds two sessions, and a device has few buckets regardless of its volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.times import DAY, to_micros, period_index
from sensorlake.primitives.relational import alias_columns

# Period lengths are 1, 2, 4, ... days. The longest covers any span between two timestamps.
PERIOD_DAYS = [2**power for power in range(23)]


def aggregate_cell_spans(
    rows: DataFrame, ts: str, gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Compute the minimum and maximum `ts` per device and `cell`, plus any extra aggregates."""
    return rows.groupBy("device_id", period_index(ts, gap).alias("cell")).agg(
        F.min(ts).alias("start_ts"),
        F.max(ts).alias("end_ts"),
        *alias_columns(aggregates),
    )


def merge_spans(
    spans: DataFrame, gap: timedelta, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge each device's spans that overlap or are at most `gap` apart, summing `sum_columns`."""
    window = Window.partitionBy("device_id").orderBy("start_ts", "end_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("start_ts") - F.unix_micros(
        prev_max_end
    ) > to_micros(gap)
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("device_id", "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *alias_columns({name: F.sum(name) for name in sum_columns}),
        )
        .drop("session")
    )


def subtract_spans_from_gaps(
    gaps: DataFrame, spans: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Subtract each device's spans from its gaps, keeping remainders longer than `gap_threshold`.

    A gap runs from `last_heard` to `resumed_at`. The spans must not overlap each other, and each
    gap must overlap or touch at least one span.
    """
    overlaps = (F.col("start_ts") <= F.col("resumed_at")) & (
        F.col("end_ts") >= F.col("last_heard")
    )
    window = Window.partitionBy("device_id", "last_heard").orderBy("start_ts")
    before = F.coalesce(F.lag("end_ts").over(window), "last_heard"), F.col("start_ts")
    after = F.col("end_ts"), F.when(
        F.lead("start_ts").over(window).isNull(), F.col("resumed_at")
    )
    remainders = [
        F.struct(start.alias("last_heard"), end.alias("resumed_at"))
        for start, end in (before, after)
    ]
    return (
        gaps.join(spans, "device_id")
        .where(overlaps)
        .select("device_id", F.array(*remainders).alias("pieces"))
        .select("device_id", F.inline("pieces"))
        .where(
            F.unix_micros("resumed_at") - F.unix_micros("last_heard")
            > to_micros(gap_threshold)
        )
    )


def span_period(start_col: str, end_col: str) -> Column:
    """Return a span's partition value, such as `2024-01-28_4d`, or null if it is still open.

    Uses the shortest period length that is at least the span's length, and picks the period of
    that length containing the span's start.
    """
    start_day = period_index(start_col, DAY)
    length = F.get(
        F.filter(
            F.lit(PERIOD_DAYS), lambda n: n >= period_index(end_col, DAY) - start_day
        ),
        0,
    )
    return _period_name(start_day, length)


def candidate_periods(spans: DataFrame, tolerance: timedelta) -> DataFrame:
    """List every `period` partition that could contain a span within `tolerance` of `spans`.

    Each day yields two periods of each length, regardless of how much history is stored.
    """
    first_day, last_day = (
        period_index(F.timestamp_micros(F.unix_micros(ts) + offset), DAY)
        for ts, offset in (
            ("start_ts", -to_micros(tolerance)),
            ("end_ts", to_micros(tolerance)),
        )
    )
    day, length = F.col("day"), F.col("length")
    period_names = F.array(
        _period_name(day, length), _period_name(day - length, length)
    )
    return (
        spans.select(F.explode(F.sequence(first_day, last_day)).alias("day"))
        .distinct()
        .withColumn("length", F.explode(F.lit(PERIOD_DAYS)))
        .select(F.explode(period_names).alias("period"))
    )


def _period_name(day: Column, length: Column) -> Column:
    start_date = F.date_from_unix_date((day - F.pmod(day, length)).cast("int"))
    return F.concat(
        start_date.cast("string"), F.lit("_"), length.cast("string"), F.lit("d")
    )
