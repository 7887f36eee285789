"""Least-squares fits. Spark aggregates the moments, and only those are passed to the solver."""

from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.limits import upper_limit
from sensorlake.functions.times import DAY, elapsed, start_of_day, within_dates
from sensorlake.operators.series import (
    POINT_COLUMNS,
    SERIES_KEYS,
    apply_per_series,
    to_points,
)
from sensorlake.primitives.groups import Groups
from sensorlake.primitives.relational import null_safe_join, alias_columns
from sensorlake.primitives.scratch import materialize


def series_trend(
    silver_df: DataFrame,
    as_of: date,
    days: int = 7,
    min_points: int = 20,
    min_slope: float = 0.01,
) -> DataFrame:
    """Fit a linear trend per series over the last `days` and estimate the days to its upper limit."""
    value = F.col("value")
    elapsed_days = elapsed(start_of_day(as_of + DAY), "event_ts", DAY)
    is_constant = F.min(value) == F.max(value)
    trends = (
        to_points(silver_df.where(within_dates(as_of - (days - 1) * DAY, as_of)))
        .groupBy(SERIES_KEYS)
        .agg(
            F.count("*").alias("points"),
            F.when(is_constant, 0.0)
            .otherwise(F.regr_slope(value, elapsed_days))
            .alias("slope_per_day"),
            F.when(is_constant, F.min(value)).otherwise(F.avg(value)).alias("mean"),
            F.avg(elapsed_days).alias("mean_time"),
        )
        .where(F.col("points") >= min_points)
    )
    slope = F.col("slope_per_day")
    end_level = F.col("mean") - slope * F.col("mean_time")
    headroom = upper_limit() - end_level
    days_to_limit = F.when(headroom <= 0, 0.0).when(slope > min_slope, headroom / slope)
    return trends.select(
        *SERIES_KEYS,
        "points",
        slope,
        end_level.alias("end_level"),
        days_to_limit.alias("days_to_limit"),
    )


def next_value_forecast(
    readings: DataFrame, as_of: date, lags: int = 3, min_examples: int = 100
) -> DataFrame:
    """Predict each point on `as_of` from its previous `lags` values, training on earlier days.

    One autoregressive model is fitted per metric. It regresses the next difference on the last
    value and the preceding differences. This is equivalent to a model on the raw lags, whose
    features would be nearly collinear.
    """
    feature_cols = [f"x{lag}" for lag in range(lags)]

    def build_lag_features(series: Groups) -> DataFrame:
        lagged_values = [
            F.lag("value", lag + 1).over(series.order) for lag in range(lags)
        ]
        features = [
            lagged_values[0],
            *(newer - older for newer, older in pairwise(lagged_values)),
        ]
        lagged_df = series.with_neighbours(
            before=lags, **dict(zip(feature_cols, features))
        ).rows
        return lagged_df.where(F.col(feature_cols[-1]).isNotNull()).select(
            *POINT_COLUMNS, *feature_cols
        )

    ts = F.col("event_ts")
    examples = materialize(
        apply_per_series(
            readings.where(ts < start_of_day(as_of + DAY)), build_lag_features
        )
    )
    training_df = examples.where(ts < start_of_day(as_of)).withColumn(
        "y", F.col("value") - F.col("x0")
    )
    models = materialize(
        _fit_least_squares(training_df, "metric", feature_cols, "y", min_examples)
    )
    predicted_change = F.col("mean_y") + sum(
        F.col("weights")[index] * (F.col(name) - F.col(f"mean_{name}"))
        for index, name in enumerate(feature_cols)
    )
    return null_safe_join(
        examples.where(ts >= start_of_day(as_of)), models, ["metric"]
    ).select(
        *POINT_COLUMNS,
        (F.col("x0") + predicted_change).alias("predicted"),
        F.col("rmse").alias("training_rmse"),
    )


def _fit_least_squares(
    examples: DataFrame,
    key: str,
    feature_cols: list[str],
    target_col: str,
    min_examples: int,
) -> DataFrame:
    """Fit a model per key, returning the column means, the centred features' `weights` and `rmse`."""
    columns = [*feature_cols, target_col]
    covariances = F.array(
        [F.covar_pop(*sorted((a, b))) for a in columns for b in columns]
    )
    means = {f"mean_{name}": F.avg(name) for name in columns}
    solve_udf = F.pandas_udf(
        _solve_normal_equations, "weights array<double>, rmse double"
    )
    return (
        examples.groupBy(key)
        .agg(
            F.count("*").alias("examples"),
            covariances.alias("covariances"),
            *alias_columns(means),
        )
        .where(F.col("examples") >= min_examples)
        .withColumn("fit", solve_udf("covariances"))
        .select(key, *means, "fit.*")
    )


def _solve_normal_equations(covariances: pd.Series) -> pd.DataFrame:
    """Solve the normal equations for each covariance matrix, whose last column is the target."""
    models = []
    for flat_matrix in covariances:
        matrix = np.reshape(flat_matrix, (int(np.sqrt(len(flat_matrix))), -1))
        # lstsq returns the minimum-norm solution for a singular matrix, e.g. for a constant series.
        weights = np.linalg.lstsq(matrix[:-1, :-1], matrix[:-1, -1], rcond=1e-13)[0]
        residual_variance = matrix[-1, -1] - weights @ matrix[:-1, -1]
        models.append((weights, np.sqrt(max(residual_variance, 0.0))))
    return pd.DataFrame(models, columns=["weights", "rmse"])
