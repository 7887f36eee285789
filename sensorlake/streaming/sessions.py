"""Streaming sessionization per device: anomaly sessions and silences (gaps in activity).

Both tables are partitioned by a period derived from each row's start time and duration. A
micro-batch reads only the partitions its rows can affect, so its cost does not grow with history.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.keys import has_key
from sensorlake.functions.limits import TEMPERATURE
from sensorlake.functions.times import HOUR, MINUTE, to_micros
from sensorlake.operators.gold import filter_anomalies
from sensorlake.operators.ingest import parse_readings
from sensorlake.operators.sessions import (
    aggregate_cell_spans,
    subtract_spans_from_gaps,
    merge_spans,
    span_period,
    candidate_periods,
)
from sensorlake.primitives.relational import union_all
from sensorlake.primitives.scratch import materialize
from sensorlake.schemas import LONG, STRING, TIMESTAMP, struct
from sensorlake.sources.bronze import stream_events
from sensorlake.sources.lake import stream_silver
from sensorlake.sources.table import Table
from sensorlake.streaming.runner import EVERY_MINUTE, start_foreach_batch

DEVICE_KEYS = ["device_id"]
PARTITION_COLUMNS = ("period",)
SPAN_SCHEMA = struct(device_id=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP)
SESSION_SCHEMA = struct(SPAN_SCHEMA, anomalies=LONG, temp_anomalies=LONG, period=STRING)
SILENCE_SCHEMA = struct(
    device_id=STRING, last_heard=TIMESTAMP, resumed_at=TIMESTAMP, period=STRING
)


def session_table(spark: SparkSession, path: str) -> Table:
    """Return the session table: one row per device and anomaly session."""
    return Table(spark, path, SESSION_SCHEMA, PARTITION_COLUMNS)


def silence_table(spark: SparkSession, path: str) -> Table:
    """Return the table of silences. `resumed_at` and `period` are null while a silence is open."""
    return Table(spark, path, SILENCE_SCHEMA, PARTITION_COLUMNS)


def start_anomaly_sessions(
    spark: SparkSession,
    silver: str,
    output: str,
    checkpoint: str,
    gap: timedelta = 30 * MINUTE,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain per-device anomaly sessions, which end after more than `gap` without an anomaly.

    Spark's built-in session windows are finalized by the watermark. This job merges new anomalies
    with adjacent stored sessions instead, so a late anomaly can still extend a session or merge two.
    """
    is_temperature = F.col("metric") == TEMPERATURE
    count_exprs = {
        "anomalies": F.count("*"),
        "temp_anomalies": F.count_if(is_temperature),
    }
    output_table = Table(
        spark, output, struct(SESSION_SCHEMA, trigger_id=LONG), PARTITION_COLUMNS
    )

    def process_batch(anomalies: DataFrame, trigger_id: int) -> None:
        new_spans = materialize(
            aggregate_cell_spans(anomalies, "event_ts", gap, **count_exprs)
        )
        existing = output_table.read_for_update(candidate_periods(new_spans, gap))
        affected_sessions = materialize(
            _filter_near_spans(existing, "start_ts", "end_ts", new_spans, gap)
        )
        # A micro-batch's sessions are written atomically, so any row with its ID indicates a replay.
        if not affected_sessions.where(F.col("trigger_id") == trigger_id).isEmpty():
            return
        merged = merge_spans(
            union_all([new_spans, affected_sessions]), gap, list(count_exprs)
        ).withColumns(
            {
                "period": span_period("start_ts", "end_ts"),
                "trigger_id": F.lit(trigger_id).cast(LONG),
            }
        )
        output_table.upsert(
            merged, [*DEVICE_KEYS, "start_ts"], dropping=affected_sessions
        )

    anomalies = filter_anomalies(stream_silver(spark, silver)).where(has_key())
    return start_foreach_batch(anomalies, process_batch, checkpoint, trigger)


def start_silence_alerts(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    gap: timedelta = 6 * HOUR,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain a table of silences longer than `gap`, stored as open until the device resumes.

    The state is each device's extent: its first-seen and last-seen timestamps. New activity spans
    are subtracted from existing silences and from the intervals they add to the extent, which is
    idempotent. The latest record timestamp seen serves as the current time, so replaying history
    produces the same alerts.
    """
    extent_table = Table(
        spark,
        f"{checkpoint}/extents",
        struct(SPAN_SCHEMA, period=STRING),
        PARTITION_COLUMNS,
    )
    output_table = silence_table(spark, output)
    null_period = F.lit(None).cast(STRING).alias("period")

    def process_batch(events: DataFrame, _: int) -> None:
        # Keep records with a null device ID as their own group, since they advance the current time.
        activity_spans = materialize(
            merge_spans(
                aggregate_cell_spans(parse_readings(events), "timestamp", gap), gap
            )
        )
        extents = materialize(
            _expand_extents(extent_table.read_for_update(), activity_spans)
        )
        max_ts_micros = extents.agg(F.max(F.unix_micros("end_ts"))).first()[0]
        if max_ts_micros is None:
            return
        periods = candidate_periods(activity_spans, timedelta(0)).union(
            spark.range(1).select(null_period)
        )
        existing = output_table.read_for_update(periods)
        affected_silences = materialize(
            _filter_near_spans(
                existing, "last_heard", "resumed_at", activity_spans, timedelta(0)
            )
        )

        gaps = union_all([affected_silences, _get_added_intervals(extents)]).groupBy(
            *DEVICE_KEYS, "last_heard"
        )
        closed_silences = subtract_spans_from_gaps(
            gaps.agg(F.max("resumed_at").alias("resumed_at")), activity_spans, gap
        ).distinct()
        is_silent = F.col("device_id").isNotNull() & (
            F.unix_micros("end_ts") < max_ts_micros - to_micros(gap)
        )
        open_silences = extents.where(is_silent).select(
            *DEVICE_KEYS, F.col("end_ts").alias("last_heard")
        )
        period = span_period("last_heard", "resumed_at")
        updated_silences = union_all([closed_silences, open_silences]).withColumn(
            "period", period
        )
        stale_silences = affected_silences.unionByName(
            existing.where(F.col("period").isNull())
        )
        output_table.upsert(
            updated_silences, [*DEVICE_KEYS, "last_heard"], dropping=stale_silences
        )
        extent_table.rewrite_partitions(extents.select("*", null_period))

    return start_foreach_batch(
        stream_events(spark, bronze), process_batch, checkpoint, trigger
    )


def _filter_near_spans(
    df: DataFrame, start_col: str, end_col: str, spans: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the rows whose interval is within `tolerance` of a span for the same device."""
    padded_spans = spans.select(
        F.col("device_id").alias("_device"),
        (F.unix_micros("start_ts") - to_micros(tolerance)).alias("_from"),
        (F.unix_micros("end_ts") + to_micros(tolerance)).alias("_until"),
    )
    overlaps = (F.unix_micros(start_col) <= F.col("_until")) & (
        F.unix_micros(end_col) >= F.col("_from")
    )
    return df.join(
        padded_spans, (F.col("device_id") == F.col("_device")) & overlaps, "left_semi"
    )


def _expand_extents(extents: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Expand device extents to cover `new_spans`, keeping prior bounds as `old_start`/`old_end`."""
    previous_extents = extents.withColumns(
        {"old_start": F.col("start_ts"), "old_end": F.col("end_ts")}
    )
    start_exprs = (F.min(name).alias(name) for name in ("start_ts", "old_start"))
    end_exprs = (F.max(name).alias(name) for name in ("end_ts", "old_end"))
    return (
        union_all([previous_extents, new_spans])
        .groupBy(DEVICE_KEYS)
        .agg(*start_exprs, *end_exprs)
    )


def _get_added_intervals(extents: DataFrame) -> DataFrame:
    """Return the intervals added to each extent as gaps, using the full extent for a new device."""

    def make_interval(start_col: str, end_col: Column) -> Column:
        return F.struct(
            F.col(start_col).alias("last_heard"), end_col.alias("resumed_at")
        )

    leading = make_interval("start_ts", F.coalesce("old_start", "end_ts"))
    trailing = make_interval("old_end", F.col("end_ts"))
    intervals = extents.select(*DEVICE_KEYS, F.inline(F.array(leading, trailing)))
    return intervals.where(F.col("last_heard") < F.col("resumed_at"))
