"""Detection of maximal runs of consecutive rows with the same state (gaps and islands)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.primitives.groups import Groups
from sensorlake.primitives.relational import alias_columns


def find_runs(
    groups: Groups, state: Column, min_length: int = 1, **aggregates: Column
) -> DataFrame:
    """Return one row per run of the same non-null `state`, with `aggregates` over its rows.

    `start` and `end` are the run's first and last axis values, and `length` is its row count.
    `following` is the axis value of the group's next row, or null if there is none.
    """
    window = groups.order
    position = F.col(groups.axis)
    flagged = groups.with_neighbours(
        before=1,
        after=1,
        _opens=~F.lag(state).over(window).eqNullSafe(state),
        _closes=~F.lead(state).over(window).eqNullSafe(state),
        _next=F.lead(position).over(window),
    ).where(state.isNotNull())
    if min_length > 1:
        flagged = flagged.where(~(F.col("_opens") & F.col("_closes")))
    return (
        flagged.with_running(start=(F.max, F.when(F.col("_opens"), position)))
        .rows.groupBy(*groups.keys, "start")
        .agg(
            F.max(position).alias("end"),
            F.count("*").alias("length"),
            *alias_columns(aggregates),
            F.max(F.when(F.col("_closes"), F.col("_next"))).alias("following"),
        )
        .where(F.col("length") >= min_length)
    )
