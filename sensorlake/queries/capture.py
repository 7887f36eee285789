"""Access to a captured snapshot of fleet data, and output paths for the jobs that run on it."""

import uuid
from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schemas
from sensorlake.primitives.relational import repartition_if_few_splits
from sensorlake.primitives.scratch import scratch_folder
from sensorlake.sources import catalog, lake

# The last full day of a capture, used as the current date.
AS_OF = date(2024, 1, 30)

TABLES = {
    "topic_records": schemas.TOPIC_RECORD,
    "bronze_events": schemas.BRONZE_EVENT,
    "silver_readings": schemas.READING,
    "late_readings": schemas.LATE_READING,
    "dedup_ledger": schemas.LEDGER_KEY,
    "threshold_rules": schemas.THRESHOLD_RULE,
    "model_nodes": schemas.MODEL_NODES,
    "model_codes": schemas.MODEL_CODES,
    "model_meta": schemas.MODEL_META,
}


class Capture:
    """Read-only access to the `TABLES` in one directory, each stored as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return lake.read_parquet(self.spark, self.path(table), TABLES[table])

    def silver(self) -> DataFrame:
        """Load the captured Silver readings with their rule flag and date."""
        return lake.read_silver(self.spark, self.path("silver_readings"))

    def bronze(self) -> DataFrame:
        """Load the captured Bronze events, repartitioned if needed to parse on all cores."""
        return repartition_if_few_splits(self.read("bronze_events"))

    def output(self, name: str) -> str:
        """Return an output path unique to this run. The same name gives the same path."""
        return f"{self._workspace}/{name}"

    def register(self, paths: Mapping[str, str]) -> str:
        """Register `paths` as external tables in a new database and return the database name."""
        database = f"sensorlake_{uuid.uuid4().hex}"
        catalog.register_tables(self.spark, database, paths, self.output("warehouse"))
        return database

    @cached_property
    def _workspace(self) -> str:
        return scratch_folder(self.spark, "run")
