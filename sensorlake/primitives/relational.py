"""Null-safe join, union and filter helpers that treat null as a regular key value."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def except_all(df: DataFrame, other_df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Like `exceptAll`, but replicate a row's duplicates in chunks rather than in one task."""
    num_copies = F.col("_copies")
    chunk_start = F.col("_first")
    signed_dfs = df.withColumn("_copies", F.lit(1)), other_df.withColumn(
        "_copies", F.lit(-1)
    )
    chunks_df = (
        union_all(signed_dfs)
        .groupBy(df.columns)
        .agg(F.sum(num_copies).alias("_copies"))
        .where(num_copies > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(chunk))))
    )
    copy_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + chunk - 1, num_copies))
    )
    repartitioned_df = repartition_for_parallelism(chunks_df, *df.columns, "_first")
    return repartitioned_df.withColumn("_copy", copy_index).select(df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows per key, ranked by `order_by`.

    Spark also applies a small limit before the shuffle, so no task receives all rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn("_place", F.row_number().over(window))
    return ranked_df.where(F.col("_place") <= limit).drop("_place")


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` with an explicit count, so AQE does not coalesce CPU-heavy work."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use all cores, before expensive per-row work.

    Any input large enough for the shuffle to be costly has enough splits and is returned as is.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores // 2 else df
    )


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as a date."""
    return [row[0] for row in df.select(column).distinct().collect()]


def null_safe_isin(column: str, values: Sequence) -> Column:
    """Build an `isin` predicate that also matches null if `values` contains None."""
    predicate = F.col(column).isin([value for value in values if value is not None])
    return predicate | F.col(column).isNull() if None in values else predicate


def partition_filter(df: DataFrame, column: str) -> Column:
    """Build a filter on the `partition_values` of `df`. Literals allow static partition pruning."""
    return null_safe_isin(column, partition_values(df, column))
