"""Streaming anomaly scoring with either a fixed model or the latest saved version."""

import logging
from collections.abc import Iterator
from datetime import timedelta
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.errors import MissingInputError, TooFewRowsError
from sensorlake.functions.times import DAY, utc_date
from sensorlake.model.scoring import Model
from sensorlake.operators.ingest import to_bronze_records, parse_keyed_readings
from sensorlake.plans.training import train_model
from sensorlake.primitives import files
from sensorlake.primitives.scratch import scratch_scope
from sensorlake.sources.lake import DATE_PARTITION_COLUMNS, stream_silver
from sensorlake.sources.models import get_current_version, load_model
from sensorlake.sources.table import Table
from sensorlake.sources.topic import LATEST, open_topic
from sensorlake.streaming.runner import (
    EVERY_MINUTE,
    make_append_handler,
    start_file_sink,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)

RECORD_ANOMALY_SCHEMA = schemas.struct(
    schemas.TOPIC_POSITION, schemas.READING, score=schemas.DOUBLE
)
VERSIONED_ANOMALY_SCHEMA = schemas.struct(
    schemas.GOLD_ANOMALIES, model_version=schemas.INT, trigger_id=schemas.LONG
)


def versioned_anomaly_table(spark: SparkSession, path: str) -> Table:
    """Return the table of anomalies tagged with the model version that detected them."""
    return Table(spark, path, VERSIONED_ANOMALY_SCHEMA, DATE_PARTITION_COLUMNS)


def start_record_scoring(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    checkpoint: str,
    starting: str = LATEST,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Score a topic's records with the saved model and append the anomalies with their offsets."""
    loaded_model = load_model(spark, model)
    records = open_topic(topic).subscribe(spark, checkpoint, starting)
    anomalies = loaded_model.hits(parse_keyed_readings(to_bronze_records(records)))
    output_df = anomalies.select(
        *RECORD_ANOMALY_SCHEMA.fieldNames(), utc_date("event_ts").alias("event_date")
    )
    return start_file_sink(
        output_df, output, checkpoint, trigger, DATE_PARTITION_COLUMNS
    )


def start_live_scoring(
    spark: SparkSession,
    silver: str,
    model: str,
    output: str,
    checkpoint: str,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Score new readings, loading newly saved model versions between micro-batches.

    Each version is recorded in the checkpoint before its first use. The first micro-batch after a
    restart is pinned to the last recorded version, so a replay detects the same anomalies.
    """
    append_batch, versions_path = (
        make_append_handler(versioned_anomaly_table(spark, output), checkpoint),
        f"{checkpoint}/models",
    )
    pinned_version = max(
        map(int, files.glob_names(spark, versions_path, "[0-9]*")), default=None
    )

    @lru_cache(maxsize=1)
    def load_cached_model(version: int | None) -> Model:
        return load_model(spark, model, version)

    def score_batch(readings: DataFrame, trigger_id: int) -> None:
        nonlocal pinned_version
        version, pinned_version = (
            pinned_version or get_current_version(spark, model),
            None,
        )
        if version:
            files.touch(spark, f"{versions_path}/{version}")
        anomalies = load_cached_model(version).hits(readings)
        append_batch(
            anomalies.withColumn("model_version", F.lit(version).cast("int")),
            trigger_id,
        )

    load_cached_model(pinned_version or get_current_version(spark, model))
    return start_foreach_batch(
        stream_silver(spark, silver), score_batch, checkpoint, trigger
    )


def retrain_periodically(
    spark: SparkSession,
    query: StreamingQuery,
    silver: str,
    model: str,
    every: timedelta,
) -> Iterator[int | None]:
    """Retrain on Silver after each interval while `query` runs, yielding the current version.

    The model is left unchanged if Silver has too little training data.
    """
    while not query.awaitTermination(every.total_seconds()):
        try:
            with scratch_scope():
                train_model(spark, silver, model)
        except (MissingInputError, TooFewRowsError) as error:
            logger.warning("The model was not retrained: %s", error)
        yield get_current_version(spark, model)


def score_and_retrain(
    spark: SparkSession,
    silver: str,
    model: str,
    output: str,
    checkpoint: str,
    retrain_every: timedelta = DAY,
    trigger: str = EVERY_MINUTE,
) -> None:
    """Run live scoring and periodically retrain the model on Silver until the query terminates."""
    query = start_live_scoring(spark, silver, model, output, checkpoint, trigger)
    try:
        for version in retrain_periodically(spark, query, silver, model, retrain_every):
            logger.info("Scoring goes on with model version %s", version)
    finally:
        query.stop()
