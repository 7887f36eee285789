"""Shared definitions of series and points for the time-series operators.

A series is identified by device, metric and site; a null metric or site is a valid key value.
A point is the minimum finite value of a series at one event time. This deduplicates redelivered
and conflicting readings and makes the result independent of row order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.keys import has_key
from sensorlake.functions.values import is_finite
from sensorlake.primitives.groups import Groups, SlicedGroups, dispatch_by_group_size

SERIES_KEYS = ["device_id", "metric", "site"]
POINT_COLUMNS = schemas.POINT.fieldNames()


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return readings that have a device ID, an event time and a finite value."""
    return readings.where(has_key() & is_finite())


def to_points(readings: DataFrame) -> DataFrame:
    """Deduplicate valid readings to one point per series and event time, without sorting."""
    return (
        filter_valid_readings(readings)
        .groupBy(*SERIES_KEYS, "event_ts")
        .agg(F.min("value").alias("value"))
    )


def apply_per_series(
    readings: DataFrame, compute: Callable[[Groups], DataFrame]
) -> DataFrame:
    """Apply `compute` to the points of each series, ordered by event time."""
    keys = tuple(SERIES_KEYS)
    return dispatch_by_group_size(
        filter_valid_readings(readings).select(POINT_COLUMNS),
        keys,
        small=lambda df: compute(Groups.of(_sorted_points(df), keys, "event_ts")),
        large=lambda df: compute(SlicedGroups.of(to_points(df), keys, "event_ts")),
    )


def _sorted_points(readings: DataFrame) -> DataFrame:
    """Deduplicate like `to_points`, using a window whose shuffle and sort later steps reuse."""
    window = Window.partitionBy(SERIES_KEYS).orderBy("event_ts", "value")
    is_duplicate = F.lag("event_ts").over(window).eqNullSafe(F.col("event_ts"))
    return (
        readings.withColumn("_repeats", is_duplicate)
        .where(~F.col("_repeats"))
        .drop("_repeats")
    )
