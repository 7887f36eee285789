"""Helpers for building test data and writing it to disk."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.operators.ingest import with_anomaly_flag_and_date
from sensorlake.queries.capture import TABLES

NAN, INF = float("nan"), float("inf")
TEMP, VIBRATION = "temp_c", "vibration_mm_s"
MIDNIGHT = datetime(2024, 1, 30, tzinfo=UTC)
TODAY = MIDNIGHT.date()
YESTERDAY = TODAY - timedelta(days=1)
# Row limit per group and task, low enough that even test data gets split.
SMALL_ROW_LIMIT = 40

# A single tree fitted on four rows, one of them >= 50, so only values >= 50 are flagged.
ONE_SPLIT_MODEL = {
    "model_nodes": [(0, 1, 0, 50.0, 4), (0, 2, None, None, 3), (0, 3, None, None, 1)],
    "model_codes": [("metric", TEMP, 0), ("site", "mill", 0)],
    "model_meta": [(1, 4, 0.05, 0.6, ["value", "metric_id", "site_id"])],
}


def minute(offset: float | None) -> datetime | None:
    """Return the timestamp `offset` minutes after the start of `TODAY`."""
    return None if offset is None else MIDNIGHT + timedelta(minutes=offset)


def make_reading(offset, value, device="a", metric=TEMP, site="mill") -> tuple:
    """Build a reading timestamped `offset` minutes after the start of `TODAY`."""
    return device, minute(offset), metric, None if value is None else float(value), site


def make_payload(
    offset=0, value=20.0, device="a", metric=TEMP, site="mill", **overrides
) -> str:
    """Build a reading's JSON payload, with `overrides` replacing or adding fields."""
    ts = minute(offset).isoformat().replace("+00:00", "Z")
    fields = {
        "device_id": device,
        "ts": ts,
        "metric": metric,
        "value": value,
        "site": site,
    }
    return json.dumps(fields | overrides)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def silver(spark: SparkSession, readings: Iterable[tuple]) -> DataFrame:
    """Build a silver DataFrame from readings, adding the anomaly flag and event date."""
    return with_anomaly_flag_and_date(frame(spark, readings, schemas.READING))


def add_parquet_file(
    folder: str, rows: Iterable[tuple], schema: StructType = schemas.READING
) -> str:
    """Add a Parquet file to a folder atomically, so a running stream never sees a partial file."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), Path(folder, f".{name}"))
    Path(folder, f".{name}").rename(Path(folder, name))
    return folder


def write_capture(folder: Path | str, **tables: list[tuple]) -> str:
    """Write a capture. Omitted model tables default to `ONE_SPLIT_MODEL`, others to empty."""
    for name, schema in TABLES.items():
        add_parquet_file(
            f"{folder}/{name}.parquet", (ONE_SPLIT_MODEL | tables).get(name, []), schema
        )
    return str(folder)


def delete_last_commit(checkpoint: str) -> None:
    """Simulate a crash just before the last commit, so the stream replays that micro-batch."""
    for commits_dir in Path(checkpoint).rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def data_files(folder: str) -> set[str]:
    """Return the relative paths of a table's Parquet files. Rewritten files get new names."""
    paths = (str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet"))
    return {path for path in paths if not path.startswith(("_", "."))}


@contextmanager
def out_of_bounds(folder: str, is_barred: Callable[[str], bool]) -> Iterator[None]:
    """Fail any job that reads or lists the partitions of files matching `is_barred`.

    Within the context, those files are corrupted, and a conflicting partition subdirectory
    breaks partition discovery.
    """
    blocked_files = [
        Path(folder, name) for name in data_files(folder) if is_barred(name)
    ]
    assert blocked_files
    original_contents = {path: path.read_bytes() for path in blocked_files}
    conflicting_files = {
        path.parent / "trap=1" / "trap.parquet" for path in blocked_files
    }
    for path in (*blocked_files, *conflicting_files):
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(b"junk")
    try:
        yield
    finally:
        for conflicting_file in conflicting_files:
            conflicting_file.unlink()
            conflicting_file.parent.rmdir()
        for path, content in original_contents.items():
            path.write_bytes(content)
