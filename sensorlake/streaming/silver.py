"""Bronze to Silver: parse, quarantine, deduplicate, write, update the key ledger and alert."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.keys import has_key
from sensorlake.operators import dedup, ingest
from sensorlake.operators.alerts import BATCH, batch_alerts, batch_anomaly_counts
from sensorlake.plans.notify import send_alerts, send_unsent_alerts
from sensorlake.primitives.relational import partition_values
from sensorlake.primitives.scratch import materialize, scratch_scope
from sensorlake.sources import lake
from sensorlake.sources.bronze import has_batch_ids, stream_bronze
from sensorlake.sources.table import Table
from sensorlake.streaming.pacing import BatchSteps
from sensorlake.streaming.runner import (
    NO_DELAY,
    has_run_before,
    start_foreach_batch,
    get_unique_trigger_name,
)

MAX_BATCHES = 64


def start_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    ledger: str,
    quarantine: str,
    alerts: str,
    checkpoint: str,
    trigger: str = NO_DELAY,
    max_files: int | None = None,
    max_batches: int = MAX_BATCHES,
    alert_topic: str | None = None,
) -> StreamingQuery:
    """Process new Bronze files into Silver rows, ledger keys, quarantined records and batch alerts.

    For each key, all rows from the first batch containing it are kept, however late they arrive.
    Records ingested from the topic form one batch per trigger, of at most `max_files` files.
    Records with a `batch_id` are never split by file: they are processed `max_batches` complete
    batches at a time, and a batch split across triggers fails the query. Each alert is published
    to `alert_topic` once, as soon as its batch is written.
    """
    if max_files and has_batch_ids(spark, bronze):
        max_files = None
    job = SilverJob(spark, silver, ledger, quarantine, alerts, max_batches, alert_topic)
    return job.start(stream_bronze(spark, bronze, max_files), checkpoint, trigger)


class SilverJob:
    """Writes each step to four tables and recovers from a crash at any point.

    Only the first step after a restart can be a replay. That step ignores its own ledger entries,
    so it selects the same rows again and appends only those missing from each output.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver: str,
        ledger: str,
        quarantine: str,
        alerts: str,
        max_batches: int = MAX_BATCHES,
        alert_topic: str | None = None,
    ):
        self.silver = lake.silver_table(spark, silver)
        self.ledger = lake.ledger_table(spark, ledger)
        self.quarantine = lake.quarantine_table(spark, quarantine)
        self.alerts = lake.alerts_table(spark, alerts, BATCH)
        self.max_batches = max_batches
        self.alert_topic = alert_topic
        self._may_be_replay = True

    def start(self, lines: DataFrame, checkpoint: str, trigger: str) -> StreamingQuery:
        self.silver.create()
        self._may_be_replay = has_run_before(lines.sparkSession, checkpoint)
        return start_foreach_batch(
            lines, partial(self._handle, checkpoint), checkpoint, trigger
        )

    def write(self, table: Table, rows: DataFrame, all_new: bool = False) -> None:
        if self._may_be_replay and not all_new:
            table.append_missing(rows)
        else:
            table.append(rows)

    def send(self, alerts_df: DataFrame) -> None:
        (send_unsent_alerts if self._may_be_replay else send_alerts)(
            alerts_df, self.alert_topic
        )

    def _handle(self, checkpoint: str, lines: DataFrame, trigger_id: int) -> None:
        spark = lines.sparkSession
        batch_id_col = F.col("batch_id")
        # Sort by batch ID so each step can skip other steps' rows using Parquet statistics.
        parsed = materialize(
            ingest.parse_for_storage(lines).sortWithinPartitions(batch_id_col)
        )
        batch_ids = partition_values(parsed, "batch_id")
        non_null_ids = [batch_id for batch_id in batch_ids if batch_id is not None]
        steps = BatchSteps(spark, checkpoint, trigger_id, self.max_batches)
        steps.refuse_stragglers(non_null_ids)

        trigger_name = get_unique_trigger_name(spark, trigger_id)
        fill_values = {"batch_id": trigger_id}
        if not steps.has_begun():
            self.write(
                self.quarantine, ingest.select_rejects(parsed).fillna(fill_values)
            )
            if None in batch_ids:
                self._store(
                    parsed.where(batch_id_col.isNull()).fillna(fill_values),
                    trigger_name,
                    trigger_id,
                )
        for first_id, last_id in steps.over(non_null_ids):
            with scratch_scope():
                self._store(
                    parsed.where(batch_id_col.between(first_id, last_id)),
                    f"{trigger_name}/{last_id}",
                    last_id,
                )
        self._may_be_replay = False

    def _store(self, parsed: DataFrame, step_name: str, last_batch_id: int) -> None:
        readings = ingest.to_silver_rows(parsed.where(has_key()), "pk", "batch_id")
        keys = materialize(dedup.keys_with_anomalies(readings))
        ledger_entries = self.ledger.read_for_update(dedup.to_ledger_entries(keys))
        seen_keys = materialize(dedup.seen_keys(keys, ledger_entries))
        is_current_step = F.col("recorded_by").eqNullSafe(step_name)
        prior_keys = seen_keys.where(~is_current_step)

        # The ledger is written after Silver, so any key from this step means that write completed.
        if not self._may_be_replay or seen_keys.where(is_current_step).isEmpty():
            self.write(
                self.silver,
                dedup.filter_to_first_batch(
                    readings, dedup.drop_seen(keys, prior_keys)
                ),
            )
        new_entries = dedup.to_ledger_entries(
            dedup.drop_seen(keys, seen_keys), step_name
        )
        self.write(self.ledger, new_entries, all_new=True)
        alerts_df = batch_alerts(batch_anomaly_counts(keys, prior_keys))
        self.write(self.alerts, alerts_df)
        if self.alert_topic and not alerts_df.isEmpty():
            self.send(alerts_df.withColumn("taken_batch_id", F.lit(last_batch_id)))
        self._may_be_replay = False
