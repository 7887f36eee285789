"""Test ordered per-group operations against a brute-force reference, with and without slicing."""

import random
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.primitives import groups as groups_module
from sensorlake.primitives.frames import with_trailing_window
from sensorlake.primitives.groups import (
    SlicedGroups,
    dispatch_by_group_size,
    apply_per_group,
)
from sensorlake.primitives.quantiles import (
    exact_quantiles,
    histogram,
    quantile_histogram,
)
from sensorlake.primitives.scratch import materialize
from tests.building import frame, minute
from tests.comparing import assert_same_rows

SCHEMA = "key string, ts timestamp, value double"
RNG = random.Random(3)
# The large group has a sub-minute burst, evenly spaced rows and a timestamp that is decades off.
OFFSETS = {
    None: [-2e7, *(step / 1_000 for step in range(120)), *range(1, 100)],
    "small": [0, 1, 2, 11, 500],
    "single": [4],
}
SERIES = {
    key: [(minute(offset), float(RNG.randrange(-9, 9))) for offset in offsets]
    for key, offsets in OFFSETS.items()
}
ROWS = [(key, *point) for key, points in SERIES.items() for point in points]


@pytest.fixture
def rows(spark, small_tasks):
    return frame(spark, random.Random(1).sample(ROWS, len(ROWS)), SCHEMA)


def test_lag_lead_and_running_aggregates_span_slices(rows):
    def compute(groups):
        value = F.col("value")
        lag = F.lag(value, 40).over(groups.order)
        lead = F.lead(value, 2).over(groups.order)
        return (
            groups.with_neighbours(before=40, after=2, lag=lag, lead=lead)
            .with_running(so_far=(F.sum, value))
            .with_running(backwards=True, to_come=(F.max, value))
            .with_totals(size=F.count("*"))
            .rows.select("key", "ts", "lag", "lead", "so_far", "to_come", "size")
        )

    expected = []
    for key, points in SERIES.items():
        timestamps, values = map(list, zip(*points))
        lags = [None] * 40 + values
        leads = values[2:] + [None] * 2
        suffix_maxima = [max(values[index:]) for index in range(len(values))]
        group_rows = zip(timestamps, lags, leads, accumulate(values), suffix_maxima)
        expected += [(key, *row, len(values)) for row in group_rows]
    assert_same_rows(apply_per_group(rows, ["key"], "ts", compute), expected)


def test_trailing_window_excludes_lower_bound(rows):
    duration = timedelta(minutes=10)

    def compute(groups):
        value = F.col("value")
        return with_trailing_window(
            groups, duration, total=(F.sum, value), low=(F.min, value)
        )

    expected = []
    for key, ts, value in ROWS:
        window_values = [
            other_value
            for other_ts, other_value in SERIES[key]
            if ts - duration < other_ts <= ts
        ]
        expected.append((key, ts, value, sum(window_values), min(window_values)))
    assert_same_rows(apply_per_group(rows, ["key"], "ts", compute), expected)


def test_linear_recurrence_carries_state_across_slices(rows):
    def compute(groups):
        result = groups.with_linear_recurrence("level", F.col("value"), F.lit(0.99))
        return result.rows.select(*rows.columns, "level")

    expected = []
    for key, points in SERIES.items():
        levels = accumulate(
            (value for _, value in points), lambda acc, x: x + 0.99 * acc
        )
        expected += [(key, *point, level) for point, level in zip(points, levels)]
    assert_same_rows(apply_per_group(rows, ["key"], "ts", compute), expected)


def test_linear_recurrence_shuffles_slices_once(rows, monkeypatch, capsys):
    sliced = SlicedGroups.of(rows, ("key",), "ts")
    sliced = sliced.with_rows(materialize(sliced.rows))
    shuffle_counts = []

    def materialize_spy(df):
        df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        return materialize(df)

    monkeypatch.setattr(groups_module, "materialize", materialize_spy)
    sliced.with_linear_recurrence("level", F.col("value"), F.lit(0.99))
    assert shuffle_counts[0] == 1


def test_slices_respect_size_limit_with_bursts_and_duplicates(spark, rows, small_tasks):
    duplicates_df = frame(spark, [ROWS[5]] * 300, SCHEMA)
    sliced = SlicedGroups.of(
        rows.union(duplicates_df), ("key",), "ts", {"value": F.min("value")}
    )
    sizes = [
        row["count"] for row in sliced.rows.groupBy(*sliced.task_keys).count().collect()
    ]
    assert sum(sizes) == len(ROWS)
    assert max(sizes) <= small_tasks


def test_slices_are_not_coalesced_into_one_partition(rows):
    def compute(groups):
        lag = F.lag("value").over(groups.order)
        partition_id = F.spark_partition_id()
        tagged_groups = groups.using_neighbours(
            lambda df: df.withColumn("lag", lag).withColumn("task", partition_id),
            before=1,
        )
        return tagged_groups.rows.select("key", "lag", "task")

    tagged_rows = apply_per_group(rows, ["key"], "ts", compute).collect()
    assert len({row.task for row in tagged_rows if row.key is None}) > 2


@pytest.mark.parametrize("listed", [0, 10], ids=["joined", "listed"])
def test_dispatches_each_row_to_exactly_one_branch(rows, monkeypatch, listed):
    monkeypatch.setattr(groups_module, "_MAX_LISTED_GROUPS", listed)
    routed_df = dispatch_by_group_size(
        rows,
        ["key"],
        small=lambda df: df.withColumn("large", F.lit(False)),
        large=lambda df: df.withColumn("large", F.lit(True)),
    )
    assert_same_rows(routed_df, [(*row, row[0] is None) for row in ROWS])


def test_quantiles_are_exact(rows):
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.93, "most": 1.0}
    expected = []
    for key, points in SERIES.items():
        values = np.array([value for _, value in points])
        cutoffs = np.quantile(values, list(probabilities.values())).tolist()
        expected.append(
            (key, *(n for q in cutoffs for n in (q, int((values > q).sum()))))
        )
    histogram_df = histogram(rows, "key", "value")
    assert_same_rows(
        exact_quantiles(histogram_df, ["key"], "value", probabilities), expected
    )


def test_compact_histogram_preserves_target_quantile(spark):
    count = 20_000
    values_df = spark.range(count).select(F.sin("id").alias("value"))
    histogram_df = quantile_histogram(values_df, "value", 0.95, count)
    actual = exact_quantiles(histogram_df, [], "value", {"cutoff": 0.95}).first()
    assert actual.cutoff == pytest.approx(
        np.quantile(np.sin(np.arange(count)), 0.95), abs=1e-12
    )
    assert histogram_df.count() < count / 50
