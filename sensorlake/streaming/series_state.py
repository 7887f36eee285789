"""Streaming state table holding the latest point and rolling features of each series.

Each micro-batch appends one row per updated series, and readers select the latest row per series.
Superseded rows are pruned periodically.

If all new readings of a series are later than its latest point, features are updated incrementally
from that row. A series with a late or replayed reading is recomputed from an earlier date's seed
(state snapshot) and a log of the subsequent points. Points are merged as a set, so the result is
unaffected by arrival order or micro-batch replays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake import schemas
from sensorlake.operators.features import (
    SERIES_DAY,
    continued_features,
    first_times,
    seeds_before,
)
from sensorlake.operators.series import SERIES_KEYS, filter_valid_readings
from sensorlake.primitives.relational import first_per_key, null_safe_join, union_all
from sensorlake.primitives.scratch import materialize
from sensorlake.sources.lake import DATE_PARTITION_COLUMNS, stream_silver
from sensorlake.sources.table import Table
from sensorlake.streaming.runner import EVERY_MINUTE, start_foreach_batch

SERIES_STATE_SCHEMA = schemas.struct(schemas.POINT, schemas.ROLLING)

_VERSIONED_SEED_SCHEMA = schemas.struct(schemas.FEATURE_STATE, trigger_id=schemas.LONG)
_POINT_LOG_SCHEMA = schemas.struct(schemas.POINT, event_date=schemas.DATE)


def read_series_state(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest state row for each series, ready for scoring."""
    state_df = Table(spark, path, _VERSIONED_SEED_SCHEMA, DATE_PARTITION_COLUMNS).read()
    return _get_latest_per_key(state_df, SERIES_KEYS).select(
        SERIES_STATE_SCHEMA.fieldNames()
    )


def start_series_state(
    spark: SparkSession,
    silver: str,
    output: str,
    checkpoint: str,
    trim_every: int = 20,
    trigger: str = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain the latest features of each series, applying late readings in event-time order.

    Superseded rows are pruned every `trim_every` micro-batches.
    """
    state_table = Table(spark, output, _VERSIONED_SEED_SCHEMA, DATE_PARTITION_COLUMNS)
    seed_table = Table(
        spark, f"{checkpoint}/seeds", _VERSIONED_SEED_SCHEMA, DATE_PARTITION_COLUMNS
    )
    point_log = Table(
        spark, f"{checkpoint}/points", _POINT_LOG_SCHEMA, DATE_PARTITION_COLUMNS
    )

    def process_batch(readings: DataFrame, trigger_id: int) -> None:
        new_points = materialize(
            filter_valid_readings(readings).select(point_log.columns)
        )
        point_log.append(new_points)
        _, new_seeds = continued_features(
            *_get_resume_state_and_points(
                state_table, seed_table, point_log, new_points
            )
        )
        new_seeds = materialize(
            new_seeds.withColumn("trigger_id", F.lit(trigger_id).cast("long"))
        )
        seed_table.append(new_seeds)
        state_table.append(_get_latest_per_key(new_seeds, SERIES_KEYS))
        if (trigger_id + 1) % trim_every == 0:
            _prune_superseded_rows(state_table, SERIES_KEYS, state_table.partitions())
            _prune_superseded_rows(
                seed_table,
                SERIES_DAY,
                seed_table.partitions().where(F.col("files") > 1),
            )

    return start_foreach_batch(
        stream_silver(spark, silver), process_batch, checkpoint, trigger
    )


def _get_resume_state_and_points(
    state_table: Table, seed_table: Table, point_log: Table, new_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the state to resume from and the points to apply for each series in `new_points`."""
    stored_state = state_table.read_for_update()
    if not state_table.has_data():
        return stored_state, new_points
    latest_state = materialize(
        _get_latest_per_key(
            null_safe_join(stored_state, first_times(new_points), SERIES_KEYS),
            SERIES_KEYS,
        )
    )
    is_late = F.col("first_ts") <= F.col("event_ts")
    late_series = latest_state.where(is_late).select(*SERIES_KEYS, "first_date")
    if late_series.isEmpty():
        return latest_state, new_points

    seed_history = materialize(
        null_safe_join(
            seed_table.read_for_update(), late_series, SERIES_KEYS, "left_semi"
        )
    )
    affected_days = null_safe_join(seed_history, late_series, SERIES_KEYS).where(
        F.col("event_date") >= F.col("first_date")
    )
    logged_points = null_safe_join(
        point_log.read_for_update(affected_days),
        affected_days.select(SERIES_DAY),
        SERIES_DAY,
        "left_semi",
    )
    resume_state = union_all(
        [
            latest_state.where(~is_late),
            seeds_before(seed_history, late_series, "trigger_id"),
        ]
    )
    return resume_state, new_points.unionByName(logged_points)


def _get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_key(df, keys, [F.desc("event_ts"), F.desc("trigger_id")])


def _prune_superseded_rows(
    table: Table, keys: Sequence[str], partitions: DataFrame
) -> None:
    dates = materialize(partitions.select("event_date"))
    table.rewrite_partitions(
        _get_latest_per_key(table.read_for_update(dates), keys), covering=dates
    )
