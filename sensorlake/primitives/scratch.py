"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sensorlake.primitives.files import hadoop_path


class ManagedFolder:
    """A new, uniquely named directory. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.path = f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Streaming jobs wrap each trigger in this scope so that scratch data does not accumulate.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create a shared directory, deleted on scope exit or, outside a scope, on application exit."""
    folder = ManagedFolder(spark, _shared_root(spark), f"sensorlake-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives Spark an accurate size for planning broadcast joins.
    """
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir()
