"""Build alert records, keyed by kind and scope. The scope is a batch ID or a date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.functions.payloads import decode_text
from sensorlake.operators.dedup import drop_seen

ALERT_KEY = ["kind", "scope"]
BATCH, DAILY, MODEL = "batch", "daily", "model"

# Subject and message templates for the alerts sent to subscribers.
SUBJECT = "IoT Anomaly Detected"
BATCH_MESSAGE = "[IoT Silver] Detected %d anomalies in batch %d."
DAILY_MESSAGE = "Detected %d anomalies in Silver today."
MODEL_MESSAGE = "The model found %d anomalies on %s."


def batch_anomaly_counts(keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count flagged rows per `batch_id` after deduplicating the output of `keys_with_anomalies`."""
    new_keys = drop_seen(keys.where(F.col("anomalies") > 0), ledger)
    return new_keys.groupBy("batch_id").agg(F.sum("anomalies").alias("anomalies"))


def batch_alerts(counts: DataFrame) -> DataFrame:
    """Build an alert for each `batch_id` with a positive `anomalies` count."""
    message = F.format_string(BATCH_MESSAGE, "anomalies", "batch_id")
    return _build_alerts(counts, BATCH, "batch_id", "anomalies", message)


def daily_message() -> Column:
    """Return the daily rule alert message, or null if there are no `anomalies`."""
    return F.when(F.col("anomalies") > 0, F.format_string(DAILY_MESSAGE, "anomalies"))


def daily_alerts(counts: DataFrame) -> DataFrame:
    """Build an alert for each `event_date` with a positive `anomalies` count."""
    return _build_alerts(counts, DAILY, "event_date", "anomalies", daily_message())


def model_message() -> Column:
    """Return the daily model alert message, or null if there are no `hits`."""
    day = F.col("event_date").cast("string")
    return F.when(F.col("hits") > 0, F.format_string(MODEL_MESSAGE, "hits", day))


def model_alerts(summary: DataFrame) -> DataFrame:
    """Build an alert for each `event_date` with a positive `hits` count."""
    return _build_alerts(summary, MODEL, "event_date", "hits", model_message())


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialise alerts to topic messages with a UTF-8 JSON `value` and a send `timestamp`."""
    payload = F.to_json(F.struct("*"))
    return alerts.select(
        payload.cast("binary").alias("value"), F.now().alias("timestamp")
    )


def decode_alerts(messages: DataFrame, schema: StructType = schemas.ALERT) -> DataFrame:
    """Deserialise topic messages, replacing `value` with the parsed alert fields."""
    alert = F.from_json(decode_text(F.col("value")), schema)
    return messages.select("*", F.inline(F.array(alert))).drop("value")


def _build_alerts(
    df: DataFrame, kind: str, scope_col: str, count_col: str, message: Column
) -> DataFrame:
    return df.where(F.col(scope_col).isNotNull() & (F.col(count_col) > 0)).select(
        F.lit(kind).alias("kind"),
        F.col(scope_col).cast("string").alias("scope"),
        F.col(count_col).alias("anomalies"),
        F.lit(SUBJECT).alias("subject"),
        message.alias("message"),
    )
