"""Explicit schemas for all datasets. Without inference, partition values like `07` stay strings."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from `base_schemas`, appending `fields` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Device payloads and the Bronze layer.
PAYLOAD = struct(device_id=STRING, ts=STRING, metric=STRING, value=DOUBLE, site=STRING)
TOPIC_POSITION = struct(partition_id=LONG, record_offset=LONG)
MESSAGE = struct(value=BINARY, timestamp=TIMESTAMP)
TOPIC_RECORD = struct(TOPIC_POSITION, MESSAGE)
BRONZE_EVENT = struct(batch_id=LONG, json=STRING, timestamp=TIMESTAMP)
BRONZE_LINE = struct(
    BRONZE_EVENT,
    TOPIC_POSITION,
    ingestion_ts=TIMESTAMP,
    ingestion_date=DATE,
    hour=STRING,
)
QUARANTINE = struct(BRONZE_EVENT, reason=STRING, ingestion_date=DATE)

# Parsed readings.
READING = struct(
    device_id=STRING, event_ts=TIMESTAMP, metric=STRING, value=DOUBLE, site=STRING
)
LATE_READING = struct(READING, arrived_at=TIMESTAMP)
LATE_QUARANTINE = struct(LATE_READING, reason=STRING, ingestion_date=DATE)
SILVER = struct(READING, is_anomaly=BOOLEAN, event_date=DATE)
SILVER_WITH_ARRIVAL = struct(SILVER, arrived_at=TIMESTAMP)
KEYED_READING = struct(
    pk=STRING,
    metric=STRING,
    device_id=STRING,
    event_ts=TIMESTAMP,
    value=DOUBLE,
    site=STRING,
)
LEDGER_KEY = struct(pk=STRING)
LEDGER = struct(LEDGER_KEY, recorded_by=STRING, key_date=STRING, key_hour=STRING)
THRESHOLD_RULE = struct(
    rule_id=LONG,
    metric=STRING,
    site=STRING,
    valid_from=TIMESTAMP,
    low=DOUBLE,
    high=DOUBLE,
)

# Features and reports.
POINT = struct(
    device_id=STRING, metric=STRING, site=STRING, event_ts=TIMESTAMP, value=DOUBLE
)
ROLLING = struct(
    rolling_mean=DOUBLE,
    rolling_std=DOUBLE,
    ema=DOUBLE,
    delta_1=DOUBLE,
    delta_2=DOUBLE,
    delta_3=DOUBLE,
)
FEATURES = struct(POINT, struct(event_date=DATE), ROLLING)
FEATURE_STATE = struct(FEATURES, last_values=ArrayType(DOUBLE))
HOUR_SUMMARY = struct(
    device_id=STRING,
    metric=STRING,
    site=STRING,
    event_date=DATE,
    hour_start=TIMESTAMP,
    readings=LONG,
    anomalies=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    avg_value=DOUBLE,
    n_values=LONG,
    squares=DOUBLE,
)
ARCHIVE = struct(HOUR_SUMMARY, file=STRING, kind=STRING)
GOLD_AGGREGATES = struct(
    event_date=DATE,
    site=STRING,
    metric=STRING,
    readings=LONG,
    devices=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    avg_value=DOUBLE,
    std_value=DOUBLE,
    anomalies=LONG,
    anomaly_rate=DOUBLE,
)
GOLD_ANOMALIES = struct(SILVER, score=DOUBLE, threshold=DOUBLE)
ALERT = struct(
    kind=STRING, scope=STRING, anomalies=LONG, subject=STRING, message=STRING
)
BATCH_NOTIFICATION = struct(ALERT, taken_batch_id=LONG)

# The anomaly model.
MODEL_NODES = struct(tree_id=LONG, node_pos=LONG, feature=INT, split=DOUBLE, size=INT)
MODEL_CODES = struct(column_name=STRING, category=STRING, code=INT)
MODEL_META = struct(
    trees=LONG,
    sample_size=INT,
    contamination=DOUBLE,
    threshold=DOUBLE,
    features=ArrayType(STRING),
)
