"""Test vectorized CUSUM against a sequential reference implementation."""

import statistics

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.operators.cusum import shift_alarms
from sensorlake.operators.cusum_walk import Walk, compute_final_sums
from tests.building import minute, make_reading, silver
from tests.comparing import assert_same_rows

# Multiples of 0.25 add without floating-point error, so sums can also hit the threshold exactly.
SCORES = st.lists(
    st.integers(-12, 12).map(lambda quarters: quarters / 4), min_size=1, max_size=90
)
INITIAL_SUMS = st.tuples(*[st.integers(0, 20).map(lambda quarters: quarters / 4)] * 2)


def compute_reference_cusum(scores, upper=0.0, lower=0.0):
    alarms = []
    for index, z in enumerate(scores):
        upper = max(0.0, upper + z - 0.5)
        lower = max(0.0, lower - z - 0.5)
        if max(upper, lower) > 5:
            alarms.append((index, upper, lower))
            upper = lower = 0.0
    return alarms, [upper, lower]


@settings(deadline=None)
@given(st.lists(st.tuples(SCORES, INITIAL_SUMS), min_size=1, max_size=3))
def test_multi_segment_scan_matches_reference(segments):
    scores, starts, expected = [], [], []
    for segment_scores, initial_sums in segments:
        alarms, expected_final_sums = compute_reference_cusum(
            segment_scores, *initial_sums
        )
        expected += [
            (len(scores) + index, upper, lower) for index, upper, lower in alarms
        ]
        starts.append(len(scores))
        scores += segment_scores
    initial_states = np.transpose([initial_sums for _, initial_sums in segments])
    alarms, sums, final_sums = Walk(np.array(scores), 0.5, 5).scan(
        np.array(starts), initial_states
    )
    assert sorted(zip(alarms - 1, *sums)) == expected
    assert final_sums.tolist() == expected_final_sums


@settings(deadline=None)
@given(SCORES, INITIAL_SUMS)
def test_summary_yields_final_sums_for_any_initial_sums(scores, initial_sums):
    summary = Walk(np.array(scores), 0.5, 5).summary()
    assert (
        compute_final_sums(summary, np.array(initial_sums)).tolist()
        == compute_reference_cusum(scores, *initial_sums)[1]
    )


def test_extreme_values_do_not_affect_other_series(spark):
    step_rows = [
        make_reading(step, step // 20, device) for step in range(40) for device in "az"
    ]
    extreme_rows = [
        make_reading(step, (-1) ** step * 1.7e308, "m") for step in range(40)
    ]
    expected = shift_alarms(silver(spark, step_rows))
    assert_same_rows(shift_alarms(silver(spark, step_rows + extreme_rows)), expected)


def test_step_change_job_count_does_not_scale_with_slice_count(spark, small_tasks):
    def run_and_count_jobs(num_points: int) -> int:
        values = [20.0] * (num_points // 2) + [21.0] * (num_points // 2)
        mean = statistics.mean(values)
        std = statistics.stdev(values)
        alarms, _ = compute_reference_cusum([(value - mean) / std for value in values])
        spark.sparkContext.setJobGroup(f"cusum {num_points}", "")
        actual_df = shift_alarms(
            silver(spark, [make_reading(*point) for point in enumerate(values)])
        )
        expected = [(minute(index), max(sums)) for index, *sums in alarms]
        assert_same_rows(actual_df.select("event_ts", "strength"), expected)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"cusum {num_points}")
        )

    assert run_and_count_jobs(4_000) <= run_and_count_jobs(100) + 2
