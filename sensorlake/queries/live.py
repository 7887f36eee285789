"""Queries that run each streaming job to completion on the captured data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.times import DAY, MILLISECOND, start_of_day
from sensorlake.primitives import files
from sensorlake.queries.capture import AS_OF, Capture
from sensorlake.schemas import KEYED_READING
from sensorlake.sources.bronze import stage_by_arrival
from sensorlake.sources.models import load_model, save_model
from sensorlake.sources.topic import EARLIEST
from sensorlake.streaming import (
    dedup,
    matching,
    scoring,
    series_state,
    sessions,
    windows,
)
from sensorlake.streaming.runner import AVAILABLE_NOW, NO_DELAY

REPLAY_TRIGGERS = 4


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reading stream with unbounded state, accepting arbitrarily late rows.

    Returns one row per device, second and metric.
    """
    output = _run_stream_to_completion(
        dedup.start_dedup, spark, data_dir, "bronze_events"
    )
    return _read(spark, output, KEYED_READING)


def stream_dedup_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reading stream with bounded state.

    Returns one row per device, second and metric for readings whose event time is within an hour
    of their arrival time. The others go to a side output. The captured data is replayed in arrival
    order over several triggers.
    """
    capture = Capture(spark, data_dir)
    paths = [capture.output(name) for name in ("output", "untimely", "checkpoint")]
    bronze_path = capture.output("bronze.parquet")
    files_per_trigger = stage_by_arrival(
        capture.read("bronze_events"), bronze_path, REPLAY_TRIGGERS
    )
    dedup.start_bounded_dedup(
        spark, bronze_path, *paths, trigger=AVAILABLE_NOW, max_files=files_per_trigger
    ).awaitTermination()
    return dedup.timely_table(spark, capture.output("output")).read().drop("key_hour")


def stream_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over tumbling windows, updating earlier windows when late readings arrive.

    Returns one row per 15-minute window, site and metric.
    """
    output = _run_stream_to_completion(
        windows.start_window_kpis, spark, data_dir, "silver_readings"
    )
    return windows.window_kpi_table(spark, output).read().drop("event_date")


def stream_sliding_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's anomaly rate over a one-hour window that slides every 15 minutes.

    Returns one row per site and window with at least three anomalies and an anomaly rate of at
    least 10%.
    """
    output = _run_stream_to_completion(
        windows.start_anomaly_rates, spark, data_dir, "silver_readings"
    )
    return windows.filter_high_anomaly_rates(
        windows.anomaly_rate_table(spark, output).read()
    ).drop("event_date")


def stream_anomaly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's streaming anomalies with a 30-minute inactivity gap.

    Returns one row per session, including open sessions. A late anomaly can merge two sessions.
    """
    output = _run_stream_to_completion(
        sessions.start_anomaly_sessions, spark, data_dir, "silver_readings"
    )
    return sessions.session_table(spark, output).read().drop("period")


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a device has been inactive for over six hours, and record when it resumes.

    Returns one row per inactivity period. `resumed_at` is null while the device is still inactive.
    """
    output = _run_stream_to_completion(
        sessions.start_silence_alerts, spark, data_dir, "bronze_events"
    )
    return sessions.silence_table(spark, output).read().drop("period")


def stream_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each sensor's latest data point and rolling features for scoring.

    Returns one row per series, matching its latest feature table row regardless of arrival order.
    """
    output = _run_stream_to_completion(
        series_state.start_series_state, spark, data_dir, "silver_readings"
    )
    return series_state.read_series_state(spark, output)


def stream_heat_vibration_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high temperature coinciding with high vibration, a sign of bearing failure.

    Returns one row per device and high-temperature timestamp, with the peak vibration within five
    minutes before or after it.
    """
    output = _run_stream_to_completion(
        matching.start_heat_vibration_match, spark, data_dir, "silver_readings"
    )
    return matching.match_table(spark, output).read().drop("event_date")


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score topic records as they arrive, without waiting for the scheduled monitor.

    Returns one row per record that the saved model flags as anomalous, with its partition and
    offset.
    """
    capture = Capture(spark, data_dir)
    output = capture.output("output")
    checkpoint = capture.output("checkpoint")
    scoring.start_record_scoring(
        spark,
        capture.path("topic_records"),
        data_dir,
        output,
        checkpoint,
        EARLIEST,
        AVAILABLE_NOW,
    ).awaitTermination()
    return _read(spark, output, scoring.RECORD_ANOMALY_SCHEMA)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and hot-swap the model without stopping the scoring stream.

    The readings arrive in three chunks: the earlier days, the day before `AS_OF`, and the rest.
    While one chunk is being scored, the next model is trained on all data received so far. Returns
    one row per anomaly, with the `model_version` that detected it; version 1 is the captured model.
    """
    capture = Capture(spark, data_dir)
    input_path, model_path, output, checkpoint = (
        capture.output(name) for name in ("arrived", "model", "output", "checkpoint")
    )
    readings = capture.read("silver_readings")
    ts = F.col("event_ts")
    chunk = (
        F.when(ts >= start_of_day(AS_OF), 2)
        .when(ts >= start_of_day(AS_OF - DAY), 1)
        .otherwise(0)
    )
    save_model(load_model(spark, data_dir), model_path)
    files.make_folder(spark, input_path)

    query = scoring.start_live_scoring(
        spark, input_path, model_path, output, checkpoint, NO_DELAY
    )
    retrain_cycles = scoring.retrain_periodically(
        spark, query, input_path, model_path, every=100 * MILLISECOND
    )
    try:
        for chunk_index in range(3):
            readings.where(chunk == chunk_index).write.mode("append").parquet(
                input_path
            )
            if chunk_index < 2:
                next(retrain_cycles)
            query.processAllAvailable()
    finally:
        query.stop()
    return scoring.versioned_anomaly_table(spark, output).read().drop("trigger_id")


def _run_stream_to_completion(
    start: Callable, spark: SparkSession, data_dir: str, table: str
) -> str:
    """Run a single-source, single-sink streaming job over all of `table`; return the output path."""
    capture = Capture(spark, data_dir)
    output = capture.output("output")
    checkpoint = capture.output("checkpoint")
    start(
        spark, capture.path(table), output, checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return output


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())
