"""Exact, linearly interpolated quantiles that never load a large group into a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.primitives.groups import Groups, SlicedGroups, apply_per_group
from sensorlake.primitives.relational import null_safe_join, alias_columns
from sensorlake.primitives.scratch import materialize

WEIGHT = "weight"

_SKETCH_ERROR = 0.001


def histogram(df: DataFrame, *columns: Column | str, **aggregates: Column) -> DataFrame:
    """Group by `columns` and materialize the result, with the row count as `weight`."""
    return materialize(
        df.groupBy(*columns).agg(*alias_columns({WEIGHT: F.count("*"), **aggregates}))
    )


def quantile_histogram(
    df: DataFrame, value_col: str, probability: float, row_count: int
) -> DataFrame:
    """Build a compact `histogram` of `row_count` rows that preserves the `probability` quantile.

    A sketch gives two bounds guaranteed to enclose the exact quantile. Clamping values to those
    bounds leaves the ranks between them unchanged and avoids sorting the whole column.
    """
    margin = 2 * _SKETCH_ERROR + 2 / row_count
    probability_bounds = [
        max(probability - margin, 0.0),
        min(probability + margin, 1.0),
    ]
    low, high = map(
        F.lit, df.approxQuantile(value_col, probability_bounds, _SKETCH_ERROR)
    )
    return histogram(
        df, F.least(F.greatest(F.col(value_col), low), high).alias(value_col)
    )


def weighted_count_if(condition: Column) -> Column:
    """Return an aggregate that sums the weights of histogram rows matching `condition`."""
    return F.sum(F.when(condition, F.col(WEIGHT)).otherwise(0))


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    **aggregates: Column,
) -> DataFrame:
    """Compute the named quantiles of `value_col` from a `histogram`, one row per group.

    Each quantile has a `<name>_exceeded` column that counts the rows strictly above it.
    Any additional `aggregates` over the histogram are computed in the same pass.
    """
    agg_cols, result_cols = dict(aggregates), {}
    for name, probability in probabilities.items():
        rank = (F.col("_total") - 1) * probability
        for bound, bound_rank in (("low", F.floor(rank)), ("high", F.ceil(rank))):
            reaches_rank = F.col("_through") > bound_rank
            agg_cols[f"_{name}_{bound}"] = F.min(F.when(reaches_rank, F.col(value_col)))
            agg_cols[f"_{name}_through_{bound}"] = F.min(
                F.when(reaches_rank, F.col("_through"))
            )
        low = F.col(f"_{name}_low")
        high = F.col(f"_{name}_high")
        result_cols[name] = low + (high - low) * (rank - F.floor(rank))
        cumulative_count = F.when(
            result_cols[name] < high, F.col(f"_{name}_through_low")
        )
        cumulative_count = cumulative_count.otherwise(F.col(f"_{name}_through_high"))
        result_cols[f"{name}_exceeded"] = F.col("_total") - cumulative_count

    def compute_quantiles(groups: Groups) -> DataFrame:
        with_total = groups.with_totals(_total=F.sum(WEIGHT))
        ranked_df = with_total.with_running(_through=(F.sum, F.col(WEIGHT))).rows
        bounds_df = ranked_df.groupBy(*groups.keys, "_total").agg(
            *alias_columns(agg_cols)
        )
        return bounds_df.select(*keys, *aggregates, *alias_columns(result_cols))

    if not keys:
        return apply_per_group(
            histogram_df.withColumn("_all", F.lit(0)),
            ["_all"],
            value_col,
            compute_quantiles,
        )
    return apply_per_group(histogram_df, keys, value_col, compute_quantiles)


def with_median(groups: Groups, name: str, value: Column) -> Groups:
    """Add a column with the exact median of `value` in each group, ignoring nulls."""
    if not isinstance(groups, SlicedGroups):
        return groups.with_totals(**{name: F.percentile(value, 0.5)})
    groups = groups.reusable()
    histogram_df = histogram(
        groups.rows.where(value.isNotNull()), *groups.keys, value.alias("_value")
    )
    medians = exact_quantiles(histogram_df, groups.keys, "_value", {name: 0.5})
    medians = materialize(medians.select(*groups.keys, name))
    return replace(groups, rows=null_safe_join(groups.rows, medians, groups.keys))
