"""Streaming deduplication by device, second and metric, either unbounded or within a time horizon.

Unbounded deduplication requires the RocksDB state store, which `build_session` configures.
"""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.functions.keys import key_hour
from sensorlake.functions.times import HOUR, to_micros, utc_date
from sensorlake.operators.dedup import deduplicate_by_arrival, drop_already_stored
from sensorlake.operators.ingest import parse_keyed_readings
from sensorlake.primitives.scratch import materialize
from sensorlake.sources.bronze import stream_events
from sensorlake.sources.lake import DATE_PARTITION_COLUMNS
from sensorlake.sources.table import Table
from sensorlake.streaming.runner import (
    EVERY_MINUTE,
    make_append_handler,
    start_file_sink,
    start_foreach_batch,
)

DEDUP_KEYS = ["pk", "metric"]
COLUMNS = schemas.KEYED_READING.fieldNames()
TIMELY_SCHEMA = schemas.struct(schemas.KEYED_READING, key_hour=schemas.STRING)
UNTIMELY_SCHEMA = schemas.struct(
    schemas.KEYED_READING,
    timestamp=schemas.TIMESTAMP,
    trigger_id=schemas.LONG,
    ingestion_date=schemas.DATE,
)


def timely_table(spark: SparkSession, path: str) -> Table:
    """Return the table holding the first timely reading per key, partitioned by key hour."""
    return Table(spark, path, TIMELY_SCHEMA, ("key_hour",))


def untimely_table(spark: SparkSession, path: str) -> Table:
    """Return the table of readings that arrived outside the deduplication horizon."""
    return Table(spark, path, UNTIMELY_SCHEMA, ("ingestion_date",))


def is_timely(horizon: timedelta) -> Column:
    """Check whether event time is within `horizon` of arrival time, in either direction."""
    return F.abs(F.unix_micros("timestamp") - F.unix_micros("event_ts")) <= to_micros(
        horizon
    )


def dedup_stream(readings: DataFrame) -> DataFrame:
    """Keep the first row per key. State never expires, so no row is dropped for being late."""
    return _dedup_within_tasks(readings.select(COLUMNS)).dropDuplicates(DEDUP_KEYS)


def start_dedup(
    spark: SparkSession,
    bronze: str,
    output: str,
    checkpoint: str,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Append the first reading per key to a table, however late it or its duplicates arrive."""
    deduplicated = dedup_stream(parse_keyed_readings(stream_events(spark, bronze)))
    output_df = deduplicated.withColumn("event_date", utc_date("event_ts"))
    return start_file_sink(
        output_df, output, checkpoint, trigger, DATE_PARTITION_COLUMNS
    )


def start_bounded_dedup(
    spark: SparkSession,
    bronze: str,
    output: str,
    untimely: str,
    checkpoint: str,
    horizon: timedelta = HOUR,
    trigger: str = EVERY_MINUTE,
    max_files: int | None = None,
) -> StreamingQuery:
    """Deduplicate in bounded memory, routing readings that arrive outside `horizon` to `untimely`.

    Each micro-batch looks up stored keys only in the hourly partitions of its timely rows. A key
    effectively expires once no timely duplicate can arrive, and no state is kept in memory between
    micro-batches. There is no watermark for clock skew to advance: every row is either written,
    dropped as a duplicate, or routed to `untimely`.
    """
    output_table = timely_table(spark, output)
    append_untimely = make_append_handler(untimely_table(spark, untimely), checkpoint)

    def process_batch(events: DataFrame, trigger_id: int) -> None:
        hour = key_hour().alias("key_hour")
        readings = materialize(
            parse_keyed_readings(events).select(*COLUMNS, "timestamp", hour)
        )
        untimely_readings = readings.where(~is_timely(horizon))
        append_untimely(
            untimely_readings.withColumn("ingestion_date", utc_date("timestamp")),
            trigger_id,
        )
        timely_readings = readings.where(is_timely(horizon))
        existing = output_table.read_for_update(timely_readings)
        output_table.append(
            drop_already_stored(
                deduplicate_by_arrival(timely_readings, "timestamp"), existing
            )
        )

    return start_foreach_batch(
        stream_events(spark, bronze, max_files), process_batch, checkpoint, trigger
    )


def _dedup_within_tasks(df: DataFrame) -> DataFrame:
    """Drop duplicates within each task before the shuffle, which Spark's operator does not do.

    Otherwise a repeatedly redelivered message would overload a single state partition.
    """
    return df.where(
        F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()(*DEDUP_KEYS)
    )


def _is_first_in_batch(pk: pa.Array, metric: pa.Array) -> pa.Array:
    row_indices = np.arange(len(pk))
    grouped = pa.table([pk, metric, row_indices], [*DEDUP_KEYS, "row"]).group_by(
        DEDUP_KEYS, use_threads=False
    )
    return pa.array(
        np.isin(row_indices, grouped.aggregate([("row", "min")])["row_min"])
    )
