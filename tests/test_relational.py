"""Tests for null-safe joins, multiset differences and partition filters."""

from pyspark.sql import functions as F

from sensorlake.primitives.relational import (
    except_all,
    null_safe_join,
    partition_filter,
)
from tests.building import NAN, frame
from tests.comparing import assert_same_rows


def test_null_join_key_matches_null_but_not_empty_string(spark):
    left_df = frame(spark, [(None, 1), ("", 2), ("a", 3)], "key string, n long")
    right_df = frame(spark, [(None, 10), ("a", 30)], "key string, m long")
    joined_df = null_safe_join(left_df, right_df, ["key"], "left")
    assert_same_rows(joined_df, [(None, 1, 10), ("", 2, None), ("a", 3, 30)])


def test_except_all_distributes_remaining_duplicates_across_partitions(spark):
    left_df = frame(
        spark, [(None,)] * 100 + [(NAN,)] * 2 + [(1.0,), (2.0,)], "value double"
    )
    right_df = frame(spark, [(None,), (NAN,), (1.0,), (1.0,), (3.0,)], "value double")
    result_df = except_all(left_df, right_df, chunk=7)
    assert_same_rows(result_df, [(None,)] * 99 + [(NAN,), (2.0,)])
    rows_with_partition_id = result_df.withColumn(
        "task", F.spark_partition_id()
    ).collect()
    assert len({row.task for row in rows_with_partition_id if row.value is None}) > 2


def test_partition_filter_includes_null_partition(spark):
    df = frame(spark, [(None,), (1,), (2,)], "part int")
    predicate = partition_filter(df.where("part IS DISTINCT FROM 2"), "part")
    assert_same_rows(df.where(predicate), [(None,), (1,)])
    assert df.where(partition_filter(df.limit(0), "part")).isEmpty()
