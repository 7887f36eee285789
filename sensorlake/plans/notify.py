"""Jobs that publish alerts to subscribers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.alerts import ALERT_KEY, decode_alerts, encode_alerts
from sensorlake.primitives.scratch import materialize
from sensorlake.sources import lake
from sensorlake.sources.topic import open_topic


def publish_alerts(spark: SparkSession, alerts: str, topic: str, sent: str) -> None:
    """Publish alerts that are new or have changed since they were last sent.

    The `sent` table tracks published alerts. It is written last for at-least-once delivery:
    a crash can duplicate a message but never lose one.
    """
    sent_table = lake.alerts_table(spark, sent)
    current_alerts = lake.alerts_table(spark, alerts).read()
    pending = materialize(current_alerts.subtract(sent_table.read_for_update()))
    if not pending.isEmpty():
        send_alerts(pending, topic)
        sent_table.upsert(pending, ALERT_KEY)


def send_alerts(alerts: DataFrame, topic: str) -> None:
    """Publish a small set of alerts from a single task, sorted by kind, then batch or date."""
    sort_keys = "kind", F.col("scope").try_cast("long"), "scope"
    open_topic(topic).publish(
        encode_alerts(alerts.repartition(1).sortWithinPartitions(*sort_keys))
    )


def send_unsent_alerts(alerts: DataFrame, topic: str) -> None:
    """Publish only alerts that are not already in the topic, so retries send no duplicates."""
    sent = decode_alerts(open_topic(topic).messages(alerts.sparkSession))
    pending = materialize(alerts.join(sent, [*ALERT_KEY, "message"], "left_anti"))
    if not pending.isEmpty():
        send_alerts(pending, topic)
