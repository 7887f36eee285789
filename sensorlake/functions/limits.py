"""Static alert thresholds per metric."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPERATURE = "temp_c"
VIBRATION = "vibration_mm_s"


@dataclass(frozen=True)
class Limits:
    """The normal range of a metric. Bounds are inclusive, and None means unbounded."""

    low: float | None = None
    high: float | None = None


# Fleet-wide default limits, in degrees Celsius and millimetres per second.
DEFAULT_LIMITS = {
    TEMPERATURE: Limits(low=-10.0, high=60.0),
    VIBRATION: Limits(high=25.0),
}


def is_out_of_range(value: Column, low: Column, high: Column) -> Column:
    """Check if `value` is outside [low, high]. A null value is not; NaN exceeds any upper limit."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def lower_limit(limits: Mapping[str, Limits] = DEFAULT_LIMITS) -> Column:
    """Return the lower limit for a reading's metric, or null if it has none."""
    return _lookup_by_metric({metric: bounds.low for metric, bounds in limits.items()})


def upper_limit(limits: Mapping[str, Limits] = DEFAULT_LIMITS) -> Column:
    """Return the upper limit for a reading's metric, or null if it has none."""
    return _lookup_by_metric({metric: bounds.high for metric, bounds in limits.items()})


def is_flagged(limits: Mapping[str, Limits] = DEFAULT_LIMITS) -> Column:
    """Check if a reading breaches its metric's limits. Metric names must match exactly."""
    return is_out_of_range(F.col("value"), lower_limit(limits), upper_limit(limits))


def _lookup_by_metric(limit_by_metric: Mapping[str, float | None]) -> Column:
    limit_expr = F.lit(None).cast("double")
    for metric, limit in limit_by_metric.items():
        if limit is not None:
            limit_expr = F.when(F.col("metric") == metric, float(limit)).otherwise(
                limit_expr
            )
    return limit_expr
