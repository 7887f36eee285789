"""Topic to Bronze ingestion. Records are stored unparsed so malformed payloads are never lost."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.ingest import to_bronze_records
from sensorlake.sources.bronze import BRONZE_PARTITION_COLUMNS
from sensorlake.sources.topic import LATEST, open_topic
from sensorlake.streaming.runner import EVERY_MINUTE, start_file_sink


def start_bronze(
    spark: SparkSession,
    topic: str,
    bronze: str,
    checkpoint: str,
    starting: str = LATEST,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Write a topic's records as JSON lines, partitioned by ingestion date and hour.

    `topic` is `kafka://host:port/name` or the path to a Parquet capture. `starting` only applies
    to the first run; a restart resumes from the checkpointed offsets.
    """
    records = to_bronze_records(
        open_topic(topic).subscribe(spark, checkpoint, starting)
    )
    rebalanced = records.hint("rebalance", *BRONZE_PARTITION_COLUMNS)
    return start_file_sink(
        rebalanced, bronze, checkpoint, trigger, BRONZE_PARTITION_COLUMNS, "json"
    )
