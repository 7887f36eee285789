"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import sketches
from sensorlake.queries import estimates
from sensorlake.queries.shared_sql import HAS_KEY, KEYED_EVENTS, SCORED, SILVER
from tests.building import TEMP, TODAY
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql


def assert_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    count_below = sum(value < estimate - 1e-9 for value in values)
    count_at_or_below = sum(value <= estimate + 1e-9 for value in values)
    assert count_below < count_at_or_below
    assert count_below <= (quantile + rank_error) * len(values) + 1
    assert count_at_or_below >= (quantile - rank_error) * len(values) - 1


def make_large_site_df(spark, num_rows: int, device_id_expr: str):
    """Generate readings that exceed sketch capacity, with device IDs from a SQL expression."""
    return spark.range(num_rows).select(
        F.expr(device_id_expr).cast("string").alias("device_id"),
        F.current_timestamp().alias("event_ts"),
        F.lit(TEMP).alias("metric"),
        (F.col("id") * 7_919 % num_rows).cast("double").alias("value"),
        F.lit("mill").alias("site"),
        F.lit(TODAY).alias("event_date"),
    )


def test_value_quantiles_on_edge_case_data(spark, odd_fleet):
    sql = f"SELECT event_date, site, metric, list(value) FROM {SILVER} WHERE isfinite(value)"
    groups = {
        row[:3]: row[3]
        for row in to_sorted_rows(run_sql(f"{sql} GROUP BY ALL", odd_fleet))
    }
    actual = to_sorted_rows(estimates.approx_value_quantiles(spark, odd_fleet))
    assert [row[:4] for row in actual] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for row in actual:
        for estimate, quantile in zip(row[4:], sketches.DASHBOARD_QUANTILES.values()):
            assert_quantile(estimate, groups[row[:3]], quantile, 0.002)


def test_value_quantiles_of_a_large_group(spark):
    actual = sketches.value_quantiles(make_large_site_df(spark, 100_000, "id")).first()
    for name, quantile in sketches.DASHBOARD_QUANTILES.items():
        assert actual[name] / 100_000 == pytest.approx(quantile, abs=0.001)


def test_daily_score_cutoffs(spark, fleet):
    sql = f"SELECT event_date, count(*), count(*) FILTER (is_hit), list(score) FROM {SCORED}"
    exact = to_sorted_rows(run_sql(f"{sql} GROUP BY ALL", fleet))
    actual = to_sorted_rows(estimates.approx_score_cutoff(spark, fleet))
    for (*counts, cutoff), (*exact_counts, scores) in zip(actual, exact, strict=True):
        assert counts == exact_counts
        assert_quantile(cutoff, scores, 0.95, 0.001)


def test_active_device_count_is_exact_at_low_cardinality(spark, odd_fleet):
    sql = f"SELECT site, event_date, device_id FROM {SILVER} WHERE {HAS_KEY}"
    readings = to_sorted_rows(run_sql(sql, odd_fleet))

    def count_devices(site, end_date, days):
        return len(
            {
                d
                for s, day, d in readings
                if s == site and end_date - timedelta(days) < day <= end_date
            }
        )

    daily_counts = Counter(row[:2] for row in readings)
    expected = [
        (*key, count, count_devices(*key, 1), count_devices(*key, 3))
        for key, count in daily_counts.items()
    ]
    assert_same_rows(estimates.approx_active_devices(spark, odd_fleet), expected)


def test_device_sketch_size_is_bounded_at_high_cardinality(spark):
    sketch_df = sketches.device_sketches(
        make_large_site_df(spark, 150_000, "id % 100000")
    )
    assert len(sketch_df.first().sketch) < 140_000
    assert sketches.active_devices(sketch_df).first().devices == pytest.approx(
        100_000, rel=0.05
    )


def test_heavy_hitter_devices_on_edge_case_data(spark, odd_fleet):
    sql = """
        SELECT site, device_id, count(*) AS n, (sum(n) OVER (PARTITION BY site))::BIGINT AS total
        FROM silver_readings WHERE device_id IS NOT NULL
        GROUP BY site, device_id QUALIFY n >= 0.0075 * total"""
    assert_same_rows(
        estimates.approx_chatty_devices(spark, odd_fleet), run_sql(sql, odd_fleet)
    )


def test_heavy_hitter_devices_are_detected_in_large_fleet(spark):
    device_id_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    )
    [heavy_hitter] = sketches.heavy_hitter_devices(
        make_large_site_df(spark, 100_000, device_id_expr)
    ).collect()
    assert heavy_hitter.device_id == "-1"
    assert heavy_hitter.readings == pytest.approx(1_000, abs=500)


def test_bloom_filter_has_no_false_negatives(spark, odd_fleet):
    sql = f"SELECT pk, count(*), pk IN (FROM dedup_ledger) FROM {KEYED_EVENTS} GROUP BY pk"
    exact = to_sorted_rows(run_sql(sql, odd_fleet))
    actual = to_sorted_rows(estimates.approx_ledger_prefilter(spark, odd_fleet))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert set() < {row for row in exact if row[2]} <= set(actual)


@pytest.mark.parametrize("size", [0, 3, 40_000])
def test_bloom_filter_has_low_false_positive_rate_across_ledger_sizes(spark, size):
    keys_df = spark.range(size + 10_000).select(
        "id", F.col("id").cast("string").alias("pk")
    )
    in_ledger = F.col("id") < size
    maybe_seen = F.col("maybe_seen")
    probed_df = sketches.probe_bloom_filter(
        keys_df, sketches.build_bloom_filter(keys_df.where(in_ledger))
    )
    count_exprs = (
        F.count("*"),
        F.count_if(maybe_seen & in_ledger),
        F.count_if(maybe_seen),
    )
    row_count, true_positives, positives = probed_df.agg(*count_exprs).first()
    assert (row_count, true_positives) == (size + 10_000, size)
    assert positives - true_positives <= 100
