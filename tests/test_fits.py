"""Test forecasts against NumPy least squares and check clustering quality."""

import numpy as np
import pytest

from sensorlake.operators.clusters import (
    SENSOR_KEY,
    PROFILE_FEATURES,
    behaviour_clusters,
)
from sensorlake.operators.forecast import next_value_forecast
from sensorlake.queries import signals, signals_sql
from tests.building import TODAY, make_reading, silver
from tests.comparing import assert_same_rows, run_sql


def test_forecast_matches_least_squares_fit_on_prior_days(spark, fleet):
    expected = []
    examples = (
        run_sql(signals_sql.FORECAST_EXAMPLES, fleet).to_pandas().assign(constant=1.0)
    )
    for metric, group in examples.groupby("metric"):
        train, test = group[group.event_date < TODAY], group[group.event_date == TODAY]
        if len(train) >= 100:
            feature_cols = ["constant", "lag_1", "lag_2", "lag_3"]
            weights = np.linalg.lstsq(train[feature_cols], train.value)[0]
            rmse = float(
                np.sqrt(np.mean((train[feature_cols] @ weights - train.value) ** 2))
            )
            expected += [
                (metric, predicted, rmse) for predicted in test[feature_cols] @ weights
            ]
    forecast = signals.next_value_forecast(spark, fleet)
    assert expected
    assert_same_rows(forecast.select("metric", "predicted", "training_rmse"), expected)


def test_rank_deficient_series_are_predicted_exactly(spark):
    flat = [make_reading(step, 0.1, metric=None) for step in range(-110, 2)]
    ramp = [make_reading(step, 1e6 + step / 4) for step in range(-110, 2)]
    short = [make_reading(step, step, metric="new") for step in range(-102, 2)]
    forecast = next_value_forecast(silver(spark, flat + ramp + short), TODAY)
    expected = [(value, value, 0.0) for value in (0.1, 0.1, 1e6, 1e6 + 0.25)]
    assert_same_rows(forecast.select("value", "predicted", "training_rmse"), expected)


def test_clusters_are_compact_and_ordered_by_mean_value(spark, fleet):
    result = signals.series_behaviour_clusters(spark, fleet).toArrow()
    profiles = run_sql(signals_sql.TEMPERATURE_PROFILES, fleet)
    assert_same_rows(result.select(SENSOR_KEY + PROFILE_FEATURES), profiles)

    sensors = result.to_pandas()
    scaled_features = (
        sensors[PROFILE_FEATURES] - sensors[PROFILE_FEATURES].mean()
    ) / sensors[PROFILE_FEATURES].std()
    centroids = scaled_features.groupby(sensors.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_value.is_monotonic_increasing
    assert list(distances.argmin(axis=1)) == list(sensors.cluster)
    assert distances.min(axis=1).sum() <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    assert_same_rows(signals.series_behaviour_clusters(spark, fleet), result)


@pytest.mark.parametrize("levels", [[], [5, 5, 9]])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, levels):
    rows = [
        make_reading(step, level, str(n))
        for n, level in enumerate(levels)
        for step in range(20)
    ]
    clusters = behaviour_clusters(silver(spark, rows)).select("mean_value", "cluster")
    assert_same_rows(clusters, [(float(level), int(level > 5)) for level in levels])
