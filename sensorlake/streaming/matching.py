"""Streaming matching of high temperature with high vibration, for any arrival order or lateness.

A stream-stream join would need a watermark to bound its state, and would emit every pair.
Instead, readings that exceed their limits are stored in a date-partitioned table, and each
micro-batch recomputes the matches for its devices on the dates near its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.times import to_micros, utc_date
from sensorlake.operators.coincidence import (
    TOLERANCE,
    limit_exceedances,
    find_coincident_exceedances,
)
from sensorlake.primitives.scratch import materialize
from sensorlake.schemas import DATE, DOUBLE, STRING, TIMESTAMP, struct
from sensorlake.sources.lake import DATE_PARTITION_COLUMNS, stream_silver
from sensorlake.sources.table import Table
from sensorlake.streaming.runner import EVERY_MINUTE, start_foreach_batch

_HIGH_TEMPERATURE_SCHEMA = struct(
    device_id=STRING, event_ts=TIMESTAMP, temperature=DOUBLE
)
_EXCEEDANCE_SCHEMA = struct(_HIGH_TEMPERATURE_SCHEMA, vibration=DOUBLE, event_date=DATE)
MATCH_SCHEMA = struct(_HIGH_TEMPERATURE_SCHEMA, peak_vibration=DOUBLE, event_date=DATE)
_DEVICE_DATE_KEYS = ["device_id", "event_date"]


def match_table(spark: SparkSession, path: str) -> Table:
    """Return the match table: one row per high-temperature event coinciding with high vibration."""
    return Table(spark, path, MATCH_SCHEMA, DATE_PARTITION_COLUMNS)


def start_heat_vibration_match(
    spark: SparkSession,
    silver: str,
    output: str,
    checkpoint: str,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain a table of events where a device overheats within minutes of high vibration."""
    exceedance_table = Table(
        spark, f"{checkpoint}/excesses", _EXCEEDANCE_SCHEMA, DATE_PARTITION_COLUMNS
    )
    output_table = match_table(spark, output)

    def process_batch(readings: DataFrame, _: int) -> None:
        incoming = materialize(_with_event_date(limit_exceedances(readings)))
        # These rows are only aggregated with max, so duplicates from a replay are harmless.
        exceedance_table.append(incoming)
        # A new row affects matches within 1x the tolerance; recomputing them needs rows within 2x.
        affected_keys = _get_nearby_device_dates(incoming, 1)
        lookup_keys = materialize(_get_nearby_device_dates(incoming, 2))
        candidates = exceedance_table.read_for_update(lookup_keys).join(
            lookup_keys, _DEVICE_DATE_KEYS, "left_semi"
        )
        matches = _with_event_date(find_coincident_exceedances(materialize(candidates)))
        output_table.upsert(
            matches.join(affected_keys, _DEVICE_DATE_KEYS, "left_semi"),
            ["device_id", "event_ts"],
        )

    return start_foreach_batch(
        stream_silver(spark, silver), process_batch, checkpoint, trigger
    )


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_date("event_ts"))


def _get_nearby_device_dates(df: DataFrame, tolerance_factor: int) -> DataFrame:
    """Return the distinct (device, date) pairs within `tolerance_factor * TOLERANCE` of any row."""
    event_micros = F.unix_micros("event_ts")
    margin_micros = tolerance_factor * to_micros(TOLERANCE)
    start_date, end_date = (
        utc_date(F.timestamp_micros(event_micros + offset))
        for offset in (-margin_micros, margin_micros)
    )
    event_date = F.explode(F.array(start_date, end_date)).alias("event_date")
    return df.select("device_id", event_date).distinct()
