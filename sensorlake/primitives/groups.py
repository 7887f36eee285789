"""Skew-tolerant ordered computations per group.

A window function processes each group in a single task. That suits nearly every sensor, but not
a test rig that sends a third of the traffic. `apply_per_group` first counts the rows per group.
Small groups use plain windows (`Groups`). Oversized groups are split into contiguous slices that
run in parallel and exchange only boundary data (`SlicedGroups`). Both classes expose the same
methods and return the same results, so each operator needs only one implementation.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sensorlake.functions.times import MINUTE, period_index
from sensorlake.primitives.relational import (
    first_per_key,
    null_safe_join,
    alias_columns,
    repartition_for_parallelism,
    union_all,
)
from sensorlake.primitives.scratch import materialize

MAX_GROUP_ROWS = "spark.sensorlake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
TASK_ROWS = "spark.sensorlake.taskRows"
DEFAULT_TASK_ROWS = 500_000
SLICE = "_slice"

_MAX_LISTED_GROUPS = 1_000
_SLICES_PER_LIMIT = 20
_CELLS_PER_E_FOLD = 1_024

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
RunningAggregate = tuple[Callable[[Column], Column], Column]
# The input columns of one partition, as an iterator of Arrow batches.
Batches = Iterator[tuple[pa.Array, ...]]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a group may have to be processed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `small` to groups that fit in one task and `large` to any oversized groups.

    This triggers a count job over the key columns, so `rows` should be cheap to read. The count
    also determines the number of partitions for the small groups.
    """
    group_hash = F.xxhash64(*keys)
    group_sizes = rows.groupBy(group_hash.alias("_group")).count()
    is_oversized = F.col("count") > max_group_rows(rows.sparkSession)
    # All small groups are summed under a null key, which sorts first.
    totals = group_sizes.groupBy(
        F.when(is_oversized, F.col("_group")).alias("_group")
    ).sum("count")
    row_counts = dict(totals.orderBy("_group").take(_MAX_LISTED_GROUPS + 2))
    small_row_count = row_counts.pop(None, 0)
    oversized_hashes = list(row_counts)
    if not oversized_hashes:
        return small(_repartition_by_row_count(rows, keys, small_row_count))
    if len(oversized_hashes) <= _MAX_LISTED_GROUPS:
        small_df = rows.where(~group_hash.isin(oversized_hashes))
        large_df = rows.where(group_hash.isin(oversized_hashes))
    else:
        oversized_groups = materialize(group_sizes.where(is_oversized).select("_group"))
        small_df = rows.join(
            oversized_groups, group_hash == F.col("_group"), "left_anti"
        )
        large_df = rows.join(
            oversized_groups, group_hash == F.col("_group"), "left_semi"
        )
    return small(
        _repartition_by_row_count(small_df, keys, small_row_count)
    ).unionByName(large(large_df))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    axis: str,
    transform: Callable[["Groups"], DataFrame],
    merge: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply `transform` to the groups of `rows`, each ordered by the non-null column `axis`.

    If `merge` is given, rows with the same keys and `axis` value are first collapsed into one
    row using those aggregates. Otherwise, only a few rows per group may share an `axis` value.
    """
    keys = tuple(keys)
    return dispatch_by_group_size(
        rows,
        keys,
        small=lambda df: transform(Groups.of(df, keys, axis, merge)),
        large=lambda df: transform(SlicedGroups.of(df, keys, axis, merge)),
    )


@dataclass(frozen=True)
class Groups:
    """Ordered groups that each fit in one task. All operations share a single shuffle."""

    rows: DataFrame
    keys: tuple[str, ...]
    axis: str

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: tuple[str, ...],
        axis: str,
        merge: Mapping[str, Column] | None = None,
    ) -> Self:
        if merge is not None:
            # Aggregate over a window to reuse the sort that later operations need anyway.
            window = Window.partitionBy(*keys).orderBy(axis)
            ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
            merged_cols = {
                name: aggregate.over(ties_window) for name, aggregate in merge.items()
            }
            is_duplicate = (
                F.lag(axis).over(window).eqNullSafe(F.col(axis)).alias("_repeats")
            )
            rows = rows.select(*keys, axis, *alias_columns(merged_cols), is_duplicate)
            rows = rows.where(~F.col("_repeats")).drop("_repeats")
        return cls(rows, keys, axis)

    @property
    def task_keys(self) -> tuple[str, ...]:
        """The window partition keys. Rows that share them are processed in the same task."""
        return self.keys

    @property
    def order(self) -> WindowSpec:
        """The ordered window over `task_keys`. Use it in `with_neighbours` to read across slices."""
        return Window.partitionBy(*self.task_keys).orderBy(self.axis)

    def with_rows(self, rows: DataFrame) -> Self:
        return replace(self, rows=rows)

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def with_neighbours(
        self, before: int = 0, after: int = 0, **columns: Column
    ) -> Self:
        """Add columns over `order` that read up to `before` preceding and `after` following rows."""
        return self.using_neighbours(
            lambda rows: rows.withColumns(columns), before, after
        )

    def using_neighbours(
        self, step: Callable[[DataFrame], DataFrame], before: int = 0, after: int = 0
    ) -> Self:
        """Like `with_neighbours`, but apply any `step` that preserves its input columns."""
        return self.with_rows(step(self.rows))

    def with_running(
        self, backwards: bool = False, **columns: RunningAggregate
    ) -> Self:
        """Add inclusive running aggregates from the group's start, or its end if `backwards`."""
        sort_order = F.desc(self.axis) if backwards else F.asc(self.axis)
        window = Window.partitionBy(*self.task_keys).orderBy(sort_order)
        running_cols = {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in columns.items()
        }
        return self.with_rows(self.rows.withColumns(running_cols))

    def with_totals(self, **aggregates: Column) -> Self:
        """Add aggregates over the whole group."""
        window = self.order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return self.with_rows(self.rows.withColumns(totals))

    def with_recurrence(
        self,
        name: str,
        kernel: Callable[[Batches], Iterator[pa.Array]],
        input_cols: Sequence[Column | str],
        return_type: str = "double",
    ) -> Self:
        """Add a column that depends on its own previous value, which windows cannot express.

        `kernel` receives `input_cols` in order, one window partition after another, so those
        columns must mark where each one starts. The other columns never leave the JVM.
        """

        def recurrence(batches: Batches) -> Iterator[pa.Array]:
            return kernel(batches)

        result_col = F.arrow_udf(recurrence, return_type).asNondeterministic()(
            *input_cols
        )
        sorted_df = self.rows.sortWithinPartitions(*self.task_keys, self.axis)
        # The generator blocks predicate pushdown, which would drop rows that the kernel needs.
        pushdown_barrier = F.inline(F.array(F.struct("*")))
        return self.with_rows(
            sorted_df.withColumn(name, result_col).select(pushdown_barrier)
        )

    def with_linear_recurrence(
        self, name: str, addend: Column, kept: Column, starts_marked: bool = False
    ) -> Self:
        """Add `name = addend + kept * previous`, with `previous` starting at 0 in each group.

        Set `starts_marked` if `kept` is already 0 on each group's first row, to skip a window.
        """
        is_first = (
            F.lit(False)
            if starts_marked
            else F.lag(self.axis).over(self.order).isNull()
        )
        terms = {"_added": addend, "_kept": F.when(is_first, 0.0).otherwise(kept)}
        with_terms = self.with_rows(self.rows.withColumns(terms))
        solved = with_terms.with_recurrence(name, _solve_linear_recurrence, [*terms])
        return solved.with_rows(solved.rows.drop(*terms))

    def per_subgroup(
        self, key: str, axis: str, transform: Callable[["Groups"], DataFrame]
    ) -> DataFrame:
        """Split each group by `key`, order the subgroups by `axis` and apply `transform`."""
        return transform(Groups(self.rows, (*self.keys, key), axis))


@dataclass(frozen=True)
class SlicedGroups(Groups):
    """Ordered groups split into slices. Group-level windows read one summary row per slice."""

    # True if `rows` is a scratch table plus only cheap transformations, so it is cheap to re-read.
    stored: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: tuple[str, ...],
        axis: str,
        merge: Mapping[str, Column] | None = None,
    ) -> Self:
        if merge:
            rows = rows.groupBy(*keys, axis).agg(*alias_columns(merge))
        elif merge is not None:
            rows = rows.select(*keys, axis).distinct()
        return cls(_with_slices(materialize(rows), keys, axis), keys, axis, stored=True)

    @property
    def task_keys(self) -> tuple[str, ...]:
        return (SLICE, *self.keys)

    @property
    def slice_order(self) -> WindowSpec:
        """The window over a group's slices, for DataFrames with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def with_rows(self, rows: DataFrame) -> Self:
        return replace(self, rows=rows, stored=False)

    def reusable(self) -> Self:
        """Materialize the rows if needed, so that repeated reads do not recompute them."""
        return (
            self
            if self.stored
            else replace(self, rows=materialize(self.rows), stored=True)
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice. A group compresses so well that AQE would otherwise coalesce it."""
        return repartition_for_parallelism(rows, *self.task_keys)

    def using_neighbours(
        self, step: Callable[[DataFrame], DataFrame], before: int = 0, after: int = 0
    ) -> Self:
        groups = self.reusable()
        dfs = [groups.rows.withColumn("_own", F.lit(True))]
        for num_rows, forwards in ((before, True), (after, False)):
            if num_rows:
                dfs.append(
                    groups._edge_copies(num_rows, forwards).withColumn(
                        "_own", F.lit(False)
                    )
                )
        return self.with_rows(
            step(self.spread(union_all(dfs))).where("_own").drop("_own")
        )

    def with_running(
        self, backwards: bool = False, **columns: RunningAggregate
    ) -> Self:
        groups = self.reusable()
        totals = {name: agg_fn(value) for name, (agg_fn, value) in columns.items()}
        preceding_window = self._slices_before(backwards)
        carry_cols = {
            f"_carried_{name}": agg_fn(F.col(name)).over(preceding_window)
            for name, (agg_fn, _) in columns.items()
        }
        slices_df = groups.rows.groupBy(*self.task_keys).agg(*alias_columns(totals))
        slices_df = materialize(
            slices_df.select(*self.task_keys, *alias_columns(carry_cols))
        )
        combined_cols = {
            name: COMBINE[agg_fn](F.col(f"_carried_{name}"), F.col(name))
            for name, (agg_fn, _) in columns.items()
        }
        slice_groups = Groups(self.spread(groups.rows), self.task_keys, self.axis)
        partial_df = slice_groups.with_running(backwards, **columns).rows
        joined_df = null_safe_join(partial_df, slices_df, self.task_keys)
        return self.with_rows(joined_df.withColumns(combined_cols).drop(*carry_cols))

    def with_totals(self, **aggregates: Column) -> Self:
        groups = self.reusable()
        totals = materialize(
            groups.rows.groupBy(*self.keys).agg(*alias_columns(aggregates))
        )
        return replace(groups, rows=null_safe_join(groups.rows, totals, self.keys))

    def with_linear_recurrence(
        self, name: str, addend: Column, kept: Column, starts_marked: bool = False
    ) -> Self:
        # Solve each slice from 0, tracking the weight of its true initial value at each row. The
        # slices' last rows form another linear recurrence, which yields those initial values.
        boundary_flags = {
            "_first": F.lag(self.axis).over(self.order).isNull(),
            "_last": F.lead(self.axis).over(self.order).isNull(),
        }
        initial_coeff = F.when(F.col("_first"), kept).otherwise(0.0)
        local_coeff = F.when(F.col("_first"), 0.0).otherwise(kept)
        # Flag the boundaries first: a window after a recurrence would shuffle all rows again.
        partial_df = materialize(
            Groups(
                self.spread(self.rows).withColumns(boundary_flags),
                self.task_keys,
                self.axis,
            )
            .with_linear_recurrence("_own", addend, local_coeff, starts_marked=True)
            .with_linear_recurrence(
                "_left", initial_coeff, local_coeff, starts_marked=True
            )
            .rows.drop("_first")
        )
        last_rows = partial_df.where("_last").select(*self.task_keys, "_own", "_left")
        slice_ends = Groups(last_rows, self.keys, SLICE)
        final_values = slice_ends.with_linear_recurrence(
            "_exit", F.col("_own"), F.col("_left")
        ).rows
        initial_value = F.lag("_exit", 1, 0.0).over(self.slice_order).alias("_entry")
        joined_df = null_safe_join(
            partial_df,
            materialize(final_values.select(*self.task_keys, initial_value)),
            self.task_keys,
        )
        solved_df = joined_df.withColumn(
            name, F.col("_own") + F.col("_left") * F.col("_entry")
        )
        return self.with_rows(solved_df.drop("_last", "_own", "_left", "_entry"))

    def per_subgroup(
        self, key: str, axis: str, transform: Callable[[Groups], DataFrame]
    ) -> DataFrame:
        return apply_per_group(
            materialize(self.rows.drop(SLICE)), (*self.keys, key), axis, transform
        )

    def _slices_before(self, backwards: bool) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(
            F.desc(SLICE) if backwards else SLICE
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _edge_copies(self, num_rows: int, forwards: bool) -> DataFrame:
        """Copy each slice's last `num_rows` rows to every later slice within that many rows.

        If not `forwards`, copy the first rows to earlier slices. Copies can span short slices.
        """
        sort_order, reverse_order = (F.asc, F.desc) if forwards else (F.desc, F.asc)
        boundary_df = materialize(
            first_per_key(
                self.rows, self.task_keys, [reverse_order(self.axis)], num_rows
            )
        )

        slice_window = Window.partitionBy(*self.keys).orderBy(sort_order(SLICE))
        overlap_window = (
            Window.partitionBy(*self.keys).orderBy("_end").rangeBetween(0, num_rows - 1)
        )
        target_slices = (
            boundary_df.groupBy(*self.task_keys)
            .count()
            .withColumn("_end", F.sum("count").over(slice_window))
            .withColumn("_next", F.lead(SLICE).over(slice_window))
            .select(
                *self.task_keys,
                F.collect_list("_next").over(overlap_window).alias("_targets"),
            )
        )
        joined_df = null_safe_join(boundary_df, target_slices, self.task_keys)
        return joined_df.withColumn(SLICE, F.explode("_targets")).drop("_targets")


def _repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys` to about `TASK_ROWS` rows per task. Windows reuse this shuffle.

    Spark sizes partitions by compressed bytes, but each sort holds its rows uncompressed.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    )
    num_cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)
        if num_tasks > 1
        else rows
    )


def _solve_linear_recurrence(batches: Batches) -> Iterator[pa.Array]:
    """Solve each batch with a recursive-doubling prefix scan, since linear steps compose."""
    previous = 0.0
    for columns in batches:
        addends, coeffs = (column.to_numpy().copy() for column in columns)
        stride = 1
        while coeffs[stride:].any():
            addends[stride:] += coeffs[stride:] * addends[:-stride]
            coeffs[stride:] *= coeffs[:-stride]
            stride *= 2
        values = addends + coeffs * previous
        previous = values[-1]
        yield pa.array(values)


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two partial sums, either of which is null if it had no input values."""
    return F.coalesce(left + right, left, right)


# The function that merges two partial results of each `RunningAggregate`.
COMBINE = {F.sum: _add_ignoring_nulls, F.min: F.least, F.max: F.greatest}


def _with_slices(rows: DataFrame, keys: Sequence[str], axis: str) -> DataFrame:
    """Add a slice index that splits each group into `axis` ranges with similar row counts.

    A histogram with fixed bins (minutes, or 0.1% steps for numbers) gives each row an estimated
    rank that is non-decreasing along the axis, so bursts and gaps do not skew the slices.
    """
    if isinstance(rows.schema[axis].dataType, TimestampType):
        position = F.unix_micros(axis)
        bin_index = period_index(axis, MINUTE)
    else:
        position = F.col(axis)
        bin_index = F.floor(F.asinh(axis) * _CELLS_PER_E_FOLD)
    binned_df = rows.withColumns({"_group": F.xxhash64(*keys), "_cell": bin_index})
    group_window = Window.partitionBy("_group")
    # For very large groups, use sqrt(n) rows per slice to limit both slice size and slice count.
    rows_per_slice = F.greatest(
        F.lit(max(1, max_group_rows(rows.sparkSession) // _SLICES_PER_LIMIT)),
        F.sqrt(F.sum("_rows").over(group_window)),
    )
    bin_stats = materialize(
        binned_df.groupBy("_group", "_cell")
        .agg(
            *alias_columns(
                {
                    "_rows": F.count("*"),
                    "_low": F.min(position),
                    "_high": F.max(position),
                }
            )
        )
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_cell")) - F.col("_rows"),
        )
        .withColumn("_slice_rows", rows_per_slice)
    )
    bin_fraction = F.try_divide(
        position - F.col("_low"), F.col("_high") - F.col("_low")
    )
    rank = F.col("_before") + (F.col("_rows") - 1) * F.coalesce(
        bin_fraction, F.lit(0.0)
    )
    return binned_df.join(bin_stats, ["_group", "_cell"]).select(
        *rows.columns, F.floor(rank / F.col("_slice_rows")).alias(SLICE)
    )
