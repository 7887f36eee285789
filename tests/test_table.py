"""Tests that retried or interrupted writes to a partitioned table never lose or duplicate rows."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.sources.table import Table
from tests.building import data_files, frame
from tests.comparing import assert_same_rows

SCHEMA = schemas.struct(key=schemas.STRING, n=schemas.LONG, part=schemas.STRING)
ROWS = [("a", 1, "x"), ("a", 1, "x"), (None, 2, "x"), ("b", 3, "y /z"), ("c", 4, None)]


def make_table_df(table: Table, rows: list[tuple]):
    return frame(table.spark, rows, SCHEMA)


@pytest.fixture
def table(spark, at):
    table = Table(spark, at("table"), SCHEMA, ("part",))
    table.append(make_table_df(table, ROWS))
    return table


def test_missing_table_reads_as_empty(spark, at):
    missing_table = Table(spark, at("absent"), SCHEMA, ("part",))
    assert missing_table.read().columns == SCHEMA.fieldNames()
    assert missing_table.read().isEmpty() and missing_table.compact().isEmpty()


def test_read_for_update_lists_only_affected_partitions(table):
    affected_df = table.read_for_update(
        make_table_df(table, [*ROWS[3:], ("d", 5, "new")])
    )
    assert_same_rows(affected_df, ROWS[3:])
    assert len(affected_df.inputFiles()) == 2
    assert table.read_for_update(make_table_df(table, [])).isEmpty()


def test_append_missing_completes_a_partial_write(table):
    all_rows = [*ROWS, ROWS[0], ("d", 5, "new")]
    for _ in range(2):
        table.append_missing(make_table_df(table, all_rows))
        assert_same_rows(table.read(), all_rows)


@pytest.mark.parametrize("layout", [("part",), ("key", "part")])
@pytest.mark.parametrize("held", ["y /z", None, "absent"])
def test_append_all_but_defers_only_excluded_partition(spark, at, layout, held):
    table = Table(spark, at("table"), SCHEMA, layout)
    table.append(make_table_df(table, ROWS))
    new_rows = [*ROWS, ("d", 5, "new")]
    with table.append_all_but(make_table_df(table, new_rows), held) as deferred_df:
        assert_same_rows(
            table.read(), [*ROWS, *(row for row in new_rows if row[2] != held)]
        )
        table.append(deferred_df)
    assert_same_rows(table.read(), [*ROWS, *new_rows])
    assert not any(Path(table.path, table.staging).iterdir())


def test_task_output_from_killed_append_is_never_published(table):
    row = ("d", 5, "x")
    orphaned_task_dir = f"{table.path}/_temporary/0/task_202401300000_0001_m_000000"
    make_table_df(table, [row]).write.partitionBy("part").parquet(orphaned_task_dir)
    table.append_missing(make_table_df(table, [row]))
    assert_same_rows(table.read(), [*ROWS, row])


def test_upsert_matches_null_keys_and_preserves_other_partitions(table):
    files_before = data_files(table.path)
    table.upsert(make_table_df(table, [(None, 9, "x"), ("e", 8, "x")]), ["key"])
    assert_same_rows(
        table.read(), [*ROWS[:2], (None, 9, "x"), ("e", 8, "x"), *ROWS[3:]]
    )
    assert len(data_files(table.path) & files_before) == 2


def test_replace_clears_partitions_missing_from_input(table):
    table.replace(make_table_df(table, [("z", 0, "x")]))
    assert_same_rows(table.read(), [("z", 0, "x")])


def test_failed_replace_preserves_existing_rows(table):
    failing_df = make_table_df(table, ROWS).withColumn(
        "n", F.raise_error(F.lit("lost")).cast("long")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert_same_rows(table.read(), ROWS)


def test_compaction_rewrites_fragmented_partitions_only(table):
    table.append(make_table_df(table, ROWS[:3]))
    files_before = data_files(table.path)
    table.compact()
    files_after = data_files(table.path)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        3,
        2,
    )
    assert_same_rows(table.read(), ROWS + ROWS[:3])


def test_compaction_splits_large_partition_of_identical_rows_across_files(table):
    for _ in range(5):
        table.append(make_table_df(table, [ROWS[0]] * 50))
    partition_bytes = table.partitions().where("part = 'x'").first().bytes
    replace(table, file_bytes=partition_bytes // 4 + 1).compact()
    assert 1 < table.partitions().where("part = 'x'").first().files <= 4
    assert_same_rows(table.read(), ROWS + [ROWS[0]] * 250)


def test_crash_during_partition_overwrite_loses_no_data(table, monkeypatch):
    def crash_after_clearing_a_partition(*_):
        for file in Path(table.path, "part=x").iterdir():
            file.unlink()
        raise InterruptedError

    table.append(make_table_df(table, ROWS))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_overwrite_partitions", crash_after_clearing_a_partition)
        table.compact()
    assert_same_rows(table.read(), ROWS * 2)

    for copies in (3, 4):
        table.append(make_table_df(table, ROWS))
        assert_same_rows(table.spark.read.parquet(table.path), ROWS * copies)


def test_compaction_uses_one_task_per_large_output_file(spark, at, monkeypatch):
    table = Table(spark, at("table"), SCHEMA, ("part",))
    rows = [("a", n, f"p{part}") for part in range(16) for n in range(5)]
    for _ in range(2):
        table.append(make_table_df(table, rows))
    rows_per_task = []
    original_overwrite = Table._overwrite_partitions

    def overwrite_spy(self, df):
        rows_per_task.extend(df.rdd.glom().map(len).collect())
        original_overwrite(self, df)

    monkeypatch.setattr(Table, "_overwrite_partitions", overwrite_spy)
    replace(table, file_bytes=2 * table.partitions().first().bytes).compact()
    assert max(rows_per_task) == 10
    assert len(data_files(table.path)) == 16
    assert_same_rows(table.read(), rows * 2)
