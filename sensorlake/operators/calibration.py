"""Estimate normal ranges and operating levels from sensor readings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.limits import DEFAULT_LIMITS, VIBRATION
from sensorlake.functions.values import INFINITY, is_finite
from sensorlake.operators.series import to_points
from sensorlake.primitives.quantiles import histogram
from sensorlake.primitives.refinement import refine
from sensorlake.primitives.relational import alias_columns


def clipped_limits(
    readings: DataFrame, sigmas: float = 3.0, max_clips: int = 10, min_rows: int = 30
) -> DataFrame:
    """Estimate limits per site and metric using iterative sigma clipping.

    Each round excludes values more than `sigmas` standard deviations from the mean.
    """
    keys = ["site", "metric"]
    counts = histogram(readings.where(is_finite()), *keys, "value")
    mean = F.col("mean_value")
    margin = sigmas * F.col("std_value")
    return (
        refine(counts, keys, SigmaClipping(sigmas, max_clips))
        .where(F.col("readings") >= min_rows)
        .withColumnsRenamed({"clips": "rounds", "centre": "mean_value"})
        .select(*keys, "readings", "kept", "rounds", "mean_value", "std_value")
        .withColumns({"low": mean - margin, "high": mean + margin})
    )


def operating_modes(
    readings: DataFrame, min_points: int = 20, max_passes: int = 20
) -> DataFrame:
    """Estimate each device's idle and loaded vibration levels from points in the normal range."""
    keys = ["device_id", "site"]
    is_normal = (F.col("metric") == VIBRATION) & (
        F.col("value") <= DEFAULT_LIMITS[VIBRATION].high
    )
    counts = histogram(to_points(readings.where(is_normal)), *keys, "value")
    modes = refine(counts, keys, TwoMeansClustering(max_passes))
    valid_modes = modes.where(
        (F.col("points") >= min_points) & (F.col("loaded_points") > 0)
    )
    return valid_modes.drop("centre")


def _named_struct(**fields: Column) -> Column:
    return F.struct(alias_columns(fields))


@dataclass(frozen=True)
class SigmaClipping:
    """Iterative sigma clipping. Retained values form an interval, so only its bounds are tracked.

    Deviations are summed relative to the previous mean. If clipping shifts the mean by far more
    than the remaining standard deviation, the sums lose precision, so that pass only recentres.
    """

    sigmas: float
    max_clips: int
    max_shift_in_sigmas: float = 100.0

    @property
    def max_passes(self) -> int:
        return 2 * self.max_clips + 1

    def start(self, rows: Column, mean: Column) -> Column:
        return _named_struct(
            readings=rows,
            kept=rows,
            clips=F.lit(-1),
            centre=mean,
            std_value=F.lit(0.0),
            low=F.lit(-INFINITY),
            high=F.lit(INFINITY),
            centred=F.lit(True),
            done=F.lit(False),
        )

    def covers(self, state: Column, value: Column) -> Column:
        return value.between(state["low"], state["high"])

    def step(self, state: Column, sums: Column) -> Column:
        rows = sums["rows"]
        shift = sums["offset"] / rows
        variance = F.try_divide(sums["square"] - sums["offset"] * shift, rows - 1)
        mean = state["centre"] + shift
        std = F.sqrt(F.greatest(variance, F.lit(0.0)))
        has_converged = (state["clips"] >= 0) & (rows == state["kept"])
        clips = state["clips"] + F.when(has_converged, 0).otherwise(1)
        clipped = _named_struct(
            readings=state["readings"],
            kept=rows.cast("long"),
            clips=clips,
            centre=mean,
            std_value=std,
            low=F.greatest(state["low"], mean - self.sigmas * std),
            high=F.least(state["high"], mean + self.sigmas * std),
            centred=F.lit(False),
            done=has_converged | (clips == self.max_clips),
        )
        recentred = state.withField("centre", sums["value"] / rows)
        is_precise = state["centred"] | (F.abs(shift) <= self.max_shift_in_sigmas * std)
        return F.when(is_precise, clipped).otherwise(
            recentred.withField("centred", F.lit(True))
        )


@dataclass(frozen=True)
class TwoMeansClustering:
    """1-D k-means with k=2. Each pass moves the boundary to the midpoint of the two centroids."""

    max_passes: int
    tolerance: float = 1e-9

    def start(self, rows: Column, mean: Column) -> Column:
        return _named_struct(
            points=rows,
            idle_level=mean,
            loaded_level=mean,
            boundary=mean,
            loaded_points=F.lit(0).cast("long"),
            centre=mean,
            done=F.lit(False),
        )

    def covers(self, state: Column, value: Column) -> Column:
        return value > state["boundary"] + self.tolerance

    def step(self, state: Column, sums: Column) -> Column:
        # `centre` is the overall mean, so the idle and loaded clusters' deviations sum to zero.
        loaded_count = sums["rows"].cast("long")
        idle_level = state["centre"] - F.try_divide(
            sums["offset"], state["points"] - loaded_count
        )
        loaded_level = F.try_divide(sums["value"], loaded_count)
        boundary = (idle_level + loaded_level) / 2
        return _named_struct(
            points=state["points"],
            idle_level=idle_level,
            loaded_level=loaded_level,
            boundary=boundary,
            loaded_points=F.when(boundary.isNull(), 0).otherwise(loaded_count),
            centre=state["centre"],
            done=boundary.isNull() | (loaded_count == state["loaded_points"]),
        )
