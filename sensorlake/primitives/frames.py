"""Sliding time-window aggregates whose cost is independent of the frame size.

Spark's range frames re-aggregate the whole frame for every row, which is quadratic for a
high-frequency sensor. This module splits time into blocks of the frame's length. Each frame is
then a prefix of one block plus a suffix of the previous block, and both can be computed as
running aggregates (van Herk, 1992).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import floor_div, to_micros
from sensorlake.primitives.groups import COMBINE, SLICE, Groups, RunningAggregate
from sensorlake.primitives.relational import alias_columns


def with_trailing_window(
    groups: Groups, duration: timedelta, **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over the trailing window (t - `duration`, t] for each row at time t."""
    block_micros = to_micros(duration)
    ts_micros = F.unix_micros(groups.axis)
    is_replica = F.col("_echo") == 1
    # Replicate each row into the next block, at the last offset whose frame still includes it.
    replicated = groups.with_rows(
        groups.rows.withColumn("_echo", F.explode(F.array(F.lit(0), F.lit(1))))
    ).with_columns(
        _block=floor_div(ts_micros, block_micros) + F.col("_echo"),
        _offset=F.pmod(ts_micros, F.lit(block_micros)) - F.col("_echo"),
    )
    passthrough_cols = [name for name in groups.rows.columns if name != SLICE]

    def mask_aggregates(condition: Column, prefix: str) -> dict[str, RunningAggregate]:
        return {
            prefix + name: (aggregate, F.when(condition, value))
            for name, (aggregate, value) in aggregates.items()
        }

    def combine_partials(blocks: Groups) -> DataFrame:
        suffixes = blocks.with_running(
            backwards=True, **mask_aggregates(is_replica, "_end_")
        ).where(~is_replica)
        partials = suffixes.with_running(**mask_aggregates(~is_replica, "_start_")).rows
        frame_aggregates = {
            name: COMBINE[aggregate](F.col(f"_end_{name}"), F.col(f"_start_{name}"))
            for name, (aggregate, _) in aggregates.items()
        }
        return partials.select(*passthrough_cols, *alias_columns(frame_aggregates))

    return replicated.per_subgroup("_block", "_offset", combine_partials)
