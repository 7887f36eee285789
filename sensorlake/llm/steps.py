"""Skew-resistant Spark transformations shared by the operators."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.primitives.relational import null_safe_join
from sensorlake.primitives.scratch import scratch_folder, scratch_scope

# Maximum number of hot keys to salt. Any other key holds less than 1/2,000 of the rows.
SALTED_KEYS = 2_000
ROWS_PER_SALT = 64
RANKING_TASKS = 512
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes so long texts are not sent 10,000 rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a step needs to keep the cluster fully utilised."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise `df` as Parquet in shared scratch storage and read it back.

    The data survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark)}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stores_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialise its result with `stored` and delete its scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(df.sparkSession)
        with scratch_scope():
            return stored(step(df, *args, **kwargs), folder)

    return wrapper


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null text with empty text."""
    return documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def top_n_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows by a unique ordering. Coalesce first, as each task emits its own."""
    return df.coalesce(RANKING_TASKS).orderBy(*order_by).limit(n)


def key_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key, in the format that `salted_join` expects."""
    return df.groupBy(*keys).agg(F.count("*").alias("matches"))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join `skewed_df`, which may have hot keys, to `lookup_df`, which has none.

    `counts` (by default `lookup_df`) holds each key's row count in `skewed_df` as `matches`.
    Rows with hot keys are spread across tasks by a hash of `salt_columns`, and the matching lookup
    rows are replicated for each salt. Only the list of hot keys is broadcast.
    """
    salts_per_key = F.least(
        F.ceil(F.col("matches") / ROWS_PER_SALT),
        F.lit(task_count(skewed_df.sparkSession)),
    )
    frequent_keys_df = (lookup_df if counts is None else counts).where(
        F.col("matches") > ROWS_PER_SALT
    )
    hot_keys_df = top_n_rows(frequent_keys_df, SALTED_KEYS, F.desc("matches"), *keys)
    hot_keys_df = F.broadcast(
        hot_keys_df.select(*keys, salts_per_key.cast("int").alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, [*keys], "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(
        skewed_df, F.pmod(F.xxhash64(*salt_columns), num_salts).cast("int")
    )
    replicated_df = add_salt(
        lookup_df.drop("matches"), F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each group. `order_by` must be unique.

    Rows are evenly range-partitioned regardless of group size. Each partition is summed in its
    own task, and only one subtotal per partition and group is combined across tasks.
    """
    partitioned_df = df.withColumn("_value", value.cast("long")).repartitionByRange(
        task_count(df.sparkSession), *within, *order_by
    )
    partitioned_df = stored(partitioned_df.withColumn("_range", F.spark_partition_id()))
    partition_keys = [*within, "_range"]

    def sum_preceding(
        column: str, keys: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - F.col(column)

    offsets_df = (
        partitioned_df.groupBy(partition_keys)
        .agg(F.sum("_value").alias("_total"))
        .select(
            *partition_keys,
            sum_preceding("_total", within, ["_range"]).alias("_offset"),
        )
    )
    local_sums_df = partitioned_df.withColumn(
        output_column, sum_preceding("_value", partition_keys, order_by)
    )
    global_sums_df = null_safe_join(
        local_sums_df, offsets_df, partition_keys
    ).withColumn(output_column, F.col(output_column) + F.col("_offset"))
    return global_sums_df.drop("_value", "_range", "_offset")
