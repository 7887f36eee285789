"""Topic sources backed by Kafka or a Parquet capture. Both produce the same record stream."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.primitives import files
from sensorlake.sources.lake import stream_parquet

LATEST = "latest"
EARLIEST = "earliest"


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. Requires the Spark Kafka connector package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, starting: str = LATEST) -> dict[str, str]:
        """Return the Kafka connector options for subscribing to this topic."""
        return {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting: str = LATEST
    ) -> DataFrame:
        """Return the record stream. The connector checkpoints the starting offsets itself."""
        messages = (
            spark.readStream.format("kafka")
            .options(**self.read_options(starting))
            .load()
        )
        return from_kafka_columns(messages)

    def publish(self, messages: DataFrame) -> None:
        """Publish `value` and `timestamp` rows without a message key."""
        writer = messages.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.options(**self.options, topic=self.name).mode("append").save()

    def messages(self, spark: SparkSession) -> DataFrame:
        """Batch-read the topic's messages. `place` gives the publish order within a partition."""
        records = (
            spark.read.format("kafka").options(**self.read_options(EARLIEST)).load()
        )
        return records.select("value", F.struct("partition", "offset").alias("place"))


@dataclass(frozen=True)
class CapturedTopic:
    """Topic records stored as Parquet, in an archive or a directory that a connector appends to."""

    path: str

    def subscribe(
        self, spark: SparkSession, checkpoint: str, starting: str = LATEST
    ) -> DataFrame:
        """Return the record stream. As with Kafka, `starting` only applies to the first run."""
        if starting not in (LATEST, EARLIEST):
            raise ValueError(
                f"starting must be {LATEST!r} or {EARLIEST!r}, not {starting!r}"
            )
        records = stream_parquet(spark, self.path, schemas.TOPIC_RECORD)
        backlog_path = f"{checkpoint}/backlog"
        marker_path = f"{checkpoint}/_SUBSCRIBED"
        if not files.exists(spark, marker_path):
            if starting == LATEST:
                self._end_offsets(spark).write.mode("overwrite").parquet(backlog_path)
            files.touch(spark, marker_path)
        if not files.has_data(spark, backlog_path):
            return records
        end_offsets = spark.read.schema("partition_id long, backlog_end long").parquet(
            backlog_path
        )
        is_new = F.col("backlog_end").isNull() | (
            F.col("record_offset") > F.col("backlog_end")
        )
        return (
            records.join(end_offsets, "partition_id", "left")
            .where(is_new)
            .drop("backlog_end")
        )

    def publish(self, messages: DataFrame) -> None:
        """Append `value` and `timestamp` rows. Only a broker assigns partitions and offsets."""
        messages.write.mode("append").parquet(self.path)

    def messages(self, spark: SparkSession) -> DataFrame:
        """Batch-read the topic's messages. `place` gives the publish order."""
        files.make_folder(spark, self.path)
        records = spark.read.schema(schemas.MESSAGE).parquet(self.path)
        return records.select(
            "value", F.struct("timestamp", "_metadata.row_index").alias("place")
        )

    def _end_offsets(self, spark: SparkSession) -> DataFrame:
        offsets = spark.read.schema(schemas.TOPIC_POSITION).parquet(self.path)
        return offsets.groupBy("partition_id").agg(
            F.max("record_offset").alias("backlog_end")
        )


Topic = KafkaTopic | CapturedTopic


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return messages.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        "value",
        "timestamp",
    )


def open_topic(address: str) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a Kafka topic, or any other path as a capture.

    Connector options go in the query string. For example,
    `?maxOffsetsPerTrigger=5000000&minPartitions=64` rate-limits backlog processing and splits a
    hot partition across several tasks.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return CapturedTopic(address)
    name = url.path.removeprefix("/")
    if not url.netloc or not name:
        raise ValueError(f"Expected kafka://host:port/topic, not {address!r}")
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))
