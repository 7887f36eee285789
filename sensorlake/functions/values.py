"""Validation and cleaning expressions for individual columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def is_finite(column: Column | str = "value") -> Column:
    """Return true for finite numbers, false for NaN and +/-Infinity, and null for null."""
    value = F.col(column) if isinstance(column, str) else column
    # Spark orders NaN above infinity. Plain comparisons are pushed down to Parquet.
    return (value > -INFINITY) & (value < INFINITY)


def finite(column: str = "value") -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def blank_to_null(column: str) -> Column:
    """Replace empty strings with null, matching how partition values are stored."""
    return F.nullif(F.col(column), F.lit(""))
