"""Readers and writers for the Bronze layer, which stores raw payloads as JSON Lines."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.primitives import files
from sensorlake.sources.lake import stream_parquet

BRONZE_PARTITION_COLUMNS = ("ingestion_date", "hour")


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read all Bronze records ingested so far."""
    return spark.read.schema(schemas.BRONZE_LINE).json(path)


def stream_bronze(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream new Bronze files, oldest first, with at most `max_files` per trigger.

    Creates the directory if it is missing, so the consumer can start before the producer.
    """
    files.make_folder(spark, path)
    reader = spark.readStream.schema(schemas.BRONZE_LINE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(path)


def has_batch_ids(spark: SparkSession, path: str) -> bool:
    """Return whether the first record has a `batch_id`. Records ingested from the topic do not."""
    first_row = (
        read_bronze(spark, path).first() if files.has_data(spark, path) else None
    )
    return first_row is not None and first_row.batch_id is not None


def stream_events(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream Bronze events from a JSON directory, or from a capture if `path` ends in `.parquet`."""
    if path.rstrip("/").endswith(".parquet"):
        return stream_parquet(spark, path, schemas.BRONZE_EVENT, max_files)
    return stream_bronze(spark, path, max_files).select(
        schemas.BRONZE_EVENT.fieldNames()
    )


def stage_by_arrival(events_df: DataFrame, path: str, num_batches: int) -> int:
    """Stage captured events in `num_batches` consecutive timestamp ranges for in-order streaming.

    Returns the number of files per batch, to be used as `maxFilesPerTrigger`.
    """
    ts_micros = F.unix_micros("timestamp")
    quantiles = [i / num_batches for i in range(num_batches)]
    lower_bounds = events_df.agg(F.percentile_approx(ts_micros, quantiles)).first()[
        0
    ] or [0]
    num_partitions = events_df.rdd.getNumPartitions() or 1
    for start, end in pairwise([-(2**63), *lower_bounds[1:], 2**63 - 1]):
        batch_df = events_df.where((ts_micros >= start) & (ts_micros < end))
        batch_df.repartition(num_partitions).write.mode("append").parquet(path)
    return num_partitions


def append_bronze(events_df: DataFrame, path: str) -> None:
    """Append captured Bronze events to a JSON Lines directory, preserving their batch IDs."""
    events_df.select(schemas.BRONZE_EVENT.fieldNames()).write.mode("append").json(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
