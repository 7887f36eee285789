"""CUSUM detection of small, sustained level shifts, with a reset after each alarm (Page, 1954)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.values import is_finite
from sensorlake.operators.cusum_walk import Walk, compute_final_sums
from sensorlake.operators.outliers import z_score
from sensorlake.operators.series import POINT_COLUMNS, apply_per_series
from sensorlake.primitives.groups import SLICE, Batches, Groups, SlicedGroups
from sensorlake.primitives.relational import null_safe_join
from sensorlake.primitives.scratch import materialize

_SUMS_SCHEMA = "struct<up: double, down: double>"


def shift_alarms(
    readings: DataFrame, min_points: int = 30, slack: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Return one row per alarm. `slack` and `limit` are in standard deviations of the whole series."""

    def detect_shifts(series: Groups) -> DataFrame:
        value = F.col("value")
        scored = series.with_totals(
            points=F.count("*"),
            mean=F.avg(value),
            std=F.stddev_samp(value),
            lowest=F.min(value),
            highest=F.max(value),
        ).where((F.col("points") >= min_points) & (F.col("lowest") < F.col("highest")))
        # Cumulative sums span multiple series, so exclude any series whose variance overflows.
        scored = scored.where(is_finite("mean") & is_finite("std") & (F.col("std") > 0))
        z = z_score("mean", "std").alias("z")
        scored = scored.with_rows(
            scored.rows.select(*scored.task_keys, "event_ts", "value", z)
        )
        if isinstance(scored, SlicedGroups):
            initialized = _with_initial_sums(scored, slack, limit)
        else:
            initialized = scored.with_columns(
                entry=F.struct(F.lit(0.0), F.lit(0.0)).cast(_SUMS_SCHEMA)
            )
        initial_sums = F.when(F.lag("z").over(scored.order).isNull(), F.col("entry"))
        scanned = initialized.with_rows(
            initialized.rows.withColumn("start", initial_sums)
        ).with_recurrence(
            "sums",
            partial(_scan, slack=slack, limit=limit),
            ["z", "start.up", "start.down"],
            _SUMS_SCHEMA,
        )
        direction = F.when(F.col("sums.up") >= F.col("sums.down"), "up").otherwise(
            "down"
        )
        strength = F.greatest("sums.up", "sums.down")
        return scanned.rows.where(strength > 0).select(
            *POINT_COLUMNS, direction.alias("direction"), strength.alias("strength")
        )

    return apply_per_series(readings, detect_shifts)


def _with_initial_sums(
    slices: SlicedGroups, slack: float, limit: float
) -> SlicedGroups:
    """Add each slice's initial sums in a single pass, regardless of the number of slices.

    Each slice is summarised for all possible initial sums, and the summaries are then chained.
    """
    keys = list(slices.task_keys)

    def summarise_slice(table: pa.Table) -> pa.Table:
        summary = Walk(
            table.sort_by("event_ts")["z"].to_numpy(), slack, limit
        ).summary()
        return (
            table.select(keys)
            .slice(0, 1)
            .append_column("summary", [[summary.tobytes()]])
        )

    schema = schemas.struct(slices.rows.select(keys).schema, summary=schemas.BINARY)
    summaries = (
        slices.spread(slices.rows).groupBy(keys).applyInArrow(summarise_slice, schema)
    )
    flagged_summaries = summaries.withColumn(
        "first", F.row_number().over(slices.slice_order) == 1
    )
    propagated = Groups(flagged_summaries, slices.keys, SLICE).with_recurrence(
        "entry", _propagate_sums, ["summary", "first"], _SUMS_SCHEMA
    )
    initial_sums = materialize(propagated.rows.select(*keys, "entry"))
    return slices.with_rows(
        slices.spread(null_safe_join(slices.rows, initial_sums, keys))
    )


def _propagate_sums(batches: Batches) -> Iterator[pa.Array]:
    sums = np.zeros(2)
    for summaries, first_slice_flags in batches:
        initial_sums = []
        for summary, is_first in zip(
            summaries.to_pylist(), first_slice_flags.to_pylist()
        ):
            initial_sums.append(np.zeros(2) if is_first else sums)
            sums = compute_final_sums(
                np.frombuffer(summary).reshape(-1, 4), initial_sums[-1]
            )
        yield _to_sums_struct(np.transpose(initial_sums))


def _scan(batches: Batches, slack: float, limit: float) -> Iterator[pa.Array]:
    """Yield the sums at each alarm and zeros elsewhere. A row with initial sums starts a segment."""
    carried_sums = np.zeros(2)
    for columns in batches:
        z, *start_columns = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        initial_sums = np.array(start_columns)
        initial_sums[:, 0] = np.where(
            np.isnan(initial_sums[:, 0]), carried_sums, initial_sums[:, 0]
        )
        starts = np.flatnonzero(~np.isnan(initial_sums[0]))
        alarms, alarm_sums, carried_sums = Walk(z, slack, limit).scan(
            starts, initial_sums[:, starts]
        )
        sums = np.zeros((2, len(z)))
        sums[:, alarms - 1] = alarm_sums
        yield _to_sums_struct(sums)


def _to_sums_struct(sums: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(sums), ["up", "down"])
