"""Stateless transformations from topic records to Silver rows, for batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions import payloads
from sensorlake.functions.keys import dedup_key, has_key
from sensorlake.functions.limits import DEFAULT_LIMITS, Limits, is_flagged
from sensorlake.functions.times import (
    MILLISECOND,
    SECOND,
    parse_epoch_time,
    parse_iso_time,
    period_start,
    utc_date,
    utc_hour,
)
from sensorlake.functions.values import blank_to_null

READING_COLUMNS = schemas.READING.fieldNames()


def encode_messages(readings: DataFrame) -> DataFrame:
    """Encode readings as topic messages with a UTF-8 JSON `value` and the event time as `timestamp`."""
    return readings.select(
        payloads.encode_payload().cast("binary").alias("value"),
        F.col("event_ts").alias("timestamp"),
    )


def to_bronze_records(records: DataFrame) -> DataFrame:
    """Convert topic records to Bronze records with a text payload and ingestion time columns."""
    return records.withColumns(
        {
            "json": payloads.decode_text(F.col("value")),
            "timestamp": period_start("timestamp", MILLISECOND),
            "ingestion_ts": period_start("timestamp", SECOND),
            "ingestion_date": utc_date("timestamp"),
            "hour": utc_hour("timestamp"),
        }
    ).drop("value")


def parse_readings(bronze_df: DataFrame) -> DataFrame:
    """Add the five typed reading columns and the key `pk`. Malformed input gives nulls, not errors."""
    raw_json = F.col("json")
    # Predicates are not pushed down through generators. Without these single-element generators,
    # every downstream filter on a field would re-parse the payload and its timestamp.
    return (
        bronze_df.select("*", F.inline(F.array(payloads.parse_payload(raw_json))))
        .withColumn(
            "value",
            F.explode(F.array(payloads.numeric_value(raw_json, F.col("value")))),
        )
        .withColumn("event_ts", F.explode(F.array(parse_iso_time(F.col("ts")))))
        .select(*bronze_df.columns, *READING_COLUMNS, dedup_key().alias("pk"))
    )


def parse_for_storage(bronze_df: DataFrame) -> DataFrame:
    """Parse Bronze events, retaining the raw payload only for rejected rows."""
    parsed_df = parse_readings(bronze_df.select(schemas.BRONZE_EVENT.fieldNames()))
    return parsed_df.withColumn("json", F.when(~has_key(), F.col("json")))


def parse_keyed_readings(bronze_df: DataFrame) -> DataFrame:
    """Parse Bronze events and keep the rows that have a device ID and an event time."""
    return parse_readings(bronze_df).where(has_key())


def missing_key_reason() -> Column:
    """Return the rejection reason that identifies which key field is missing."""
    return F.when(F.col("device_id").isNull(), "no_device_id").otherwise("bad_time")


def select_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return rows missing a device ID or event time, with their payload and rejection reason."""
    raw_json = F.col("json")
    reason = (
        F.when(payloads.is_blank(raw_json), "empty_payload")
        .when(~payloads.is_object(raw_json), "not_an_object")
        .otherwise(missing_key_reason())
    )
    return parsed_df.where(~has_key()).select(
        *schemas.BRONZE_EVENT.fieldNames(),
        reason.alias("reason"),
        utc_date("timestamp").alias("ingestion_date"),
    )


def recover_epoch_readings(quarantined_df: DataFrame) -> DataFrame:
    """Recover readings that were rejected only because their timestamp was sent as an epoch number."""
    raw_ts = payloads.parse_payload(F.col("json"))["ts"]
    parsed_df = parse_readings(quarantined_df.where(F.col("reason") == "bad_time"))
    return (
        parsed_df.withColumn("event_ts", parse_epoch_time(raw_ts))
        .where(has_key())
        .drop("pk")
    )


def with_anomaly_flag_and_date(
    readings: DataFrame, limits: Mapping[str, Limits] = DEFAULT_LIMITS
) -> DataFrame:
    """Add `is_anomaly`, based on the fixed limits, and the UTC `event_date`."""
    return readings.withColumns(
        {"is_anomaly": is_flagged(limits), "event_date": utc_date("event_ts")}
    )


def blanks_to_nulls(readings: DataFrame) -> DataFrame:
    """Replace an empty metric or site with null, matching how Silver stores it."""
    return readings.withColumns(
        {name: blank_to_null(name) for name in ("metric", "site")}
    )


def to_silver_rows(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert readings to the exact form read back from Silver, keeping any `extra_cols`."""
    flagged_df = with_anomaly_flag_and_date(blanks_to_nulls(readings))
    return flagged_df.select(*schemas.SILVER.fieldNames(), *extra_cols)
