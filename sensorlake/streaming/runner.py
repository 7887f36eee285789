"""Trigger settings and helpers for starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.primitives import files
from sensorlake.primitives.scratch import scratch_scope
from sensorlake.sources.table import Table

# A trigger is either a micro-batch interval or AVAILABLE_NOW (process all available data and stop).
AVAILABLE_NOW = "available-now"
EVERY_MINUTE = "60 seconds"
NO_DELAY = "0 seconds"


def start_file_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a directory using Spark's exactly-once file sink."""
    writer = (
        stream_df.writeStream.format(file_format)
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, checkpoint, trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its trigger ID. The handler must be idempotent."""

    def process_batch(batch_df: DataFrame, trigger_id: int) -> None:
        with scratch_scope(), _enable_adaptive_execution(batch_df.sparkSession):
            handler(batch_df, trigger_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(writer, checkpoint, trigger)


def make_append_handler(
    table: Table, checkpoint: str
) -> Callable[[DataFrame, int], None]:
    """Return a handler that appends each micro-batch exactly once, with a `trigger_id` column."""
    may_be_replay = has_run_before(table.spark, checkpoint)

    def append_batch(batch_df: DataFrame, trigger_id: int) -> None:
        nonlocal may_be_replay
        append = table.append_missing if may_be_replay else table.append
        append(batch_df.withColumn("trigger_id", F.lit(trigger_id).cast("long")))
        may_be_replay = False

    return append_batch


def has_run_before(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the checkpoint has offsets, meaning the next micro-batch may be a replay."""
    return files.has_data(spark, f"{checkpoint}/offsets")


def get_unique_trigger_name(spark: SparkSession, trigger_id: int) -> str:
    """Return a trigger name that is stable across replays and unique across checkpoints.

    Must be called from within a `foreachBatch` handler.
    """
    return (
        f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{trigger_id}"
    )


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE).

    Spark disables AQE in a stateful query's private session, but the batch jobs that a handler
    runs in that session rely on it to split skewed partitions.
    """
    config_key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous)
