"""Ordinal encoding of the categorical metric and site columns for use as model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import is_finite

CATEGORIES = ("metric", "site")
CODE_COLUMNS = {f"{name}_id": name for name in CATEGORIES}
READING_FEATURES = ("value", *CODE_COLUMNS)
UNKNOWN_CODE = -1


def drop_missing_values(readings: DataFrame) -> DataFrame:
    """Drop rows whose value is null, NaN or infinite, since a model cannot use them."""
    return readings.where(is_finite())


def get_categorical_columns(features: Sequence[str]) -> list[str]:
    """Return the categorical source columns of the encoded features in `features`."""
    return [CODE_COLUMNS[name] for name in features if name in CODE_COLUMNS]


def category_counts(df: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Count `readings` per category in each column and assign codes from 0 in code point order."""
    window = Window.partitionBy("column_name").orderBy(F.asc_nulls_last("category"))
    code = F.when(F.col("category").isNull(), UNKNOWN_CODE).otherwise(
        F.row_number().over(window) - 1
    )
    return (
        df.groupBy(*columns)
        .count()
        .unpivot("count", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.sum("count").alias("readings"))
        .withColumn("code", code)
    )


def build_codes(df: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Build the category-to-code lookup table to save with a model, excluding nulls."""
    return (
        category_counts(df, columns)
        .where(F.col("category").isNotNull())
        .drop("readings")
    )


def encode_categories(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add `<column>_id` for each column: its code, or -1 for null or unseen categories."""
    for name in columns:
        lookup_df = codes_df.where(F.col("column_name") == name).select(
            F.col("category").alias("_category"), F.col("code").alias("_code")
        )
        df = (
            df.join(lookup_df, F.col(name) == F.col("_category"), "left")
            .withColumn(f"{name}_id", F.coalesce("_code", F.lit(UNKNOWN_CODE)))
            .drop("_category", "_code")
        )
    return df
