"""Shared fixtures for the Spark session and test captures."""

import os
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from sensorlake.primitives.groups import MAX_GROUP_ROWS, TASK_ROWS
from sensorlake.session import local_session
from sensorlake.sources.table import Table
from tests.building import SMALL_ROW_LIMIT, write_capture
from tests.odd_fleet import generate_edge_case_tables

# With only a few rows per job, compilation takes far longer than execution.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=256m"
)
TEST_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Xms2g -XX:MetaspaceSize=512m",
    # The full-fleet comparison tests re-enable whole-stage codegen.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "3",
    # Results must be in UTC in any session time zone, and correct across Arrow batch boundaries.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session(6, TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet() -> str:
    """Return the path of the full-fleet capture at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds sf0.001")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    """Write a small edge-case capture with nulls, ties, duplicates and boundary values."""
    return write_capture(
        tmp_path_factory.mktemp("odd_fleet"), **generate_edge_case_tables()
    )


@pytest.fixture
def at(tmp_path) -> Callable[[str], str]:
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def small_tasks(spark) -> Iterator[int]:
    """Lower the group size limit so that even small groups are too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS, SMALL_ROW_LIMIT)
    yield SMALL_ROW_LIMIT
    spark.conf.unset(MAX_GROUP_ROWS)


@pytest.fixture
def short_tasks(spark) -> Iterator[int]:
    """Lower the number of rows per task for normal-sized groups."""
    spark.conf.set(TASK_ROWS, SMALL_ROW_LIMIT)
    yield SMALL_ROW_LIMIT
    spark.conf.unset(TASK_ROWS)


@pytest.fixture
def shuffled_writes(monkeypatch, capsys) -> dict[str, list[bool]]:
    """Record whether each write rebalanced its rows by partition, keyed by table directory name."""
    shuffles_by_table = {}
    original_writer = Table._writer

    def spy_writer(table, df):
        df.explain()
        is_shuffled = "REBALANCE" in capsys.readouterr().out
        shuffles_by_table.setdefault(os.path.basename(table.path), []).append(
            is_shuffled
        )
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    return shuffles_by_table


@pytest.fixture(scope="module")
def side_by_side(
    request, spark
) -> Iterator[Callable[[Callable], dict[Hashable, Future]]]:
    """Yield a function that submits `run_case(session, case)` for each selected case in the module.

    Query planning dominates small jobs, so running several concurrently adds little time.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.path == request.path and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield lambda run_case: {
        case: pool.submit(run_case, spark.newSession(), case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
