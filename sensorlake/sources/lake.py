"""Parquet table definitions for the lake, and batch and streaming readers for sensor readings."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.errors import MissingInputError, ArchivedDateError
from sensorlake.functions.limits import is_flagged
from sensorlake.functions.times import utc_date
from sensorlake.operators.ingest import with_anomaly_flag_and_date
from sensorlake.primitives import files
from sensorlake.primitives.relational import union_all
from sensorlake.primitives.scratch import materialize
from sensorlake.sources.table import PARQUET_SUFFIX, Table

SILVER_PARTITION_COLUMNS = ("metric", "site", "event_date")
DATE_PARTITION_COLUMNS = ("event_date",)
TRIGGER_BYTES = 64 * 2**30
# Above this many dates, writing one file per task and date makes files too small to read efficiently.
DIRECT_DATES = 32

_FEED = "_feed"
_SEALED = "_sealed"
_PARQUET_READ_OPTIONS = {"pathGlobFilter": f"*{PARQUET_SUFFIX}"}
# Dictionary encoding only adds overhead for columns with high cardinality within a file.
_FEATURE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("event_ts", "rolling_std", "ema")
    },
}


class SilverTable(Table):
    """The Silver table, which also writes new rows to a feed once a streaming job has opened it.

    Streaming jobs cannot read the table directly, since compacted or re-flagged files would look
    like new data. The feed is append-only and always written first, so a retry can complete both
    writes.
    """

    @property
    def feed(self) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{_FEED}/rows",
            schemas.SILVER,
            DATE_PARTITION_COLUMNS,
        )

    def create(self) -> None:
        """Mark the directory as a Silver table so streaming jobs can start before the first write."""
        files.make_folder(self.spark, f"{self.path}/{_FEED}")

    def exists(self) -> bool:
        """Return whether the path holds a Silver table rather than a flat export of readings."""
        return files.glob_exists(
            self.spark, f"{self.path}/{{{_FEED},{self.partition_by[0]}=*}}"
        )

    def open_feed(self) -> Table:
        """Return the feed. The first call backfills it and must not run during a table write."""
        if not self._is_followed():
            self.feed.replace(self.read())
            files.make_folder(self.spark, self.feed.path)
            files.touch(self.spark, f"{self.path}/{_FEED}/_OPEN")
        return self.feed

    def append(self, rows: DataFrame) -> None:
        super().append(self._fed(rows, Table.append))

    @contextmanager
    def append_all_but(
        self, rows: DataFrame, excluded_value: object, covering: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Append rows outside the `excluded_value` partitions and yield the excluded rows.

        Moving staged files would bypass the feed, so `rows` is evaluated once for each subset.
        """
        is_excluded = F.col(self.partition_by[-1]).eqNullSafe(excluded_value)
        self.append(rows.where(~is_excluded))
        yield rows.where(is_excluded)

    def append_missing(self, rows: DataFrame) -> None:
        super().append_missing(self._fed(rows, Table.append_missing))

    def append_new(self, rows: DataFrame) -> None:
        """Append rows known to be new to the table, but possibly in the feed from a failed run."""
        super().append(self._fed(rows, Table.append_missing))

    def seal_before(self, cutoff_date: date) -> None:
        """Make partitions before `cutoff_date` append-only so that their file names stay stable."""
        self.recover()
        files.make_folder(self.spark, f"{self.path}/{_SEALED}")
        files.touch(self.spark, f"{self.path}/{_SEALED}/{cutoff_date}")

    def is_open(self) -> Column:
        """Return a predicate matching rows whose event date is unsealed and can be rewritten."""
        cutoff_date = self._first_open_date()
        return (
            F.coalesce(F.col("event_date") >= cutoff_date, F.lit(True))
            if cutoff_date
            else F.lit(True)
        )

    def compact(self, predicate: Column | None = None) -> DataFrame:
        return super().compact(
            self.is_open() if predicate is None else predicate & self.is_open()
        )

    def replace_partitions(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> None:
        self._refuse_sealed(rows, covering)
        super().replace_partitions(rows, covering)

    def rewrite_partitions(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> None:
        self._refuse_sealed(rows, covering)
        super().rewrite_partitions(rows, covering)

    def _first_open_date(self) -> date | None:
        markers = files.glob_names(self.spark, f"{self.path}/{_SEALED}", "[0-9]*")
        return date.fromisoformat(markers[-1]) if markers else None

    def _refuse_sealed(self, *dfs: DataFrame | None) -> None:
        if cutoff_date := self._first_open_date():
            dates_df = union_all(
                df.select("event_date") for df in dfs if df is not None
            )
            if not dates_df.where(F.col("event_date") < cutoff_date).isEmpty():
                raise ArchivedDateError(
                    f"Dates before {cutoff_date} are archived and cannot be rewritten"
                )

    def _is_followed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_FEED}/_OPEN")

    def _fed(
        self, rows: DataFrame, append_fn: Callable[[Table, DataFrame], None]
    ) -> DataFrame:
        if self._is_followed():
            rows = materialize(rows)
            append_fn(self.feed, rows)
        return rows


def silver_table(
    spark: SparkSession, path: str, schema: StructType = schemas.SILVER
) -> SilverTable:
    """Return the Silver table of parsed, flagged and deduplicated readings."""
    return SilverTable(
        spark, path, schema, SILVER_PARTITION_COLUMNS, free_text=("metric", "site")
    )


def archive_table(spark: SparkSession, path: str) -> Table:
    """Return the archive table: hourly rollups of expired readings and receipts for their Silver files."""
    return Table(spark, path, schemas.ARCHIVE, ("kind", "event_date"))


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the ledger of seen keys, partitioned by key hour so lookups can prune partitions."""
    return Table(spark, path, schemas.LEDGER, ("key_hour",))


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for payloads that could not be parsed into valid readings."""
    return Table(spark, path, schemas.QUARANTINE, ("ingestion_date",))


def late_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the quarantine table for late-arriving rows that are missing a device or timestamp."""
    return Table(spark, path, schemas.LATE_QUARANTINE, ("ingestion_date",))


def feature_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rolling features, with one row per time series point."""
    table_options = {
        "direct_partitions": DIRECT_DATES,
        "write_options": _FEATURE_WRITE_OPTIONS,
    }
    return Table(spark, path, schemas.FEATURES, DATE_PARTITION_COLUMNS, **table_options)


def feature_state_table(spark: SparkSession, features_path: str) -> Table:
    """Return the table of end-of-day state for each series in a feature table."""
    return Table(
        spark,
        f"{features_path}/_seeds/rows",
        schemas.FEATURE_STATE,
        DATE_PARTITION_COLUMNS,
    )


def late_deliveries_table(spark: SparkSession, report_path: str) -> Table:
    """Return the cumulative table of late readings that a report includes in addition to Silver."""
    return Table(
        spark,
        f"{report_path}/_delivered/rows",
        schemas.SILVER_WITH_ARRIVAL,
        DATE_PARTITION_COLUMNS,
    )


def gold_aggregates_table(spark: SparkSession, path: str) -> Table:
    """Return the Gold table of daily KPIs per site and metric."""
    return Table(spark, path, schemas.GOLD_AGGREGATES, DATE_PARTITION_COLUMNS)


def gold_anomalies_table(spark: SparkSession, path: str) -> Table:
    """Return the Gold table of anomalies detected by the model."""
    return Table(spark, path, schemas.GOLD_ANOMALIES, DATE_PARTITION_COLUMNS)


def alerts_table(spark: SparkSession, path: str, writer_id: str = "any") -> Table:
    """Return the alerts table. Each kind uses its own `writer_id` so writers can run concurrently."""
    return Table(spark, path, schemas.ALERT, ("kind",), staging=f"_staged_{writer_id}")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Raises if it has no data files."""
    files.require_data(spark, path, PARQUET_SUFFIX)
    return spark.read.schema(schema).parquet(path, **_PARQUET_READ_OPTIONS)


def read_silver(
    spark: SparkSession, path: str, start_date: date | None = None
) -> DataFrame:
    """Read the Silver columns from the partitioned table or from a flat export of readings.

    If `start_date` is given, only event dates on or after it are read. Files without a `.parquet`
    suffix are ignored, and an error is raised if there are no Parquet files.
    """
    table = silver_table(spark, path)
    if table.exists():
        files.require_data(spark, path, PARQUET_SUFFIX)
        df = table.read()
    else:
        df = with_anomaly_flag_and_date(read_parquet(spark, path, schemas.READING))
    return df.where(F.col("event_date") >= start_date) if start_date else df


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """Read late-arriving readings with the Silver columns and `arrived_at`."""
    return with_anomaly_flag_and_date(read_parquet(spark, path, schemas.LATE_READING))


def read_reading_sets(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union Parquet inputs whose columns may differ in order and number."""
    for path in paths:
        files.require_data(spark, path, PARQUET_SUFFIX)
    return union_all(
        spark.read.parquet(path, **_PARQUET_READ_OPTIONS) for path in paths
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a single Parquet file or the files added to a directory, oldest first.

    Each trigger is limited to `max_files` if given, or to `TRIGGER_BYTES` otherwise, so a backlog
    is processed over multiple micro-batches.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"Nothing to stream at {path}")
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": TRIGGER_BYTES}
    )
    reader = spark.readStream.schema(schema).options(
        **rate_limit, **_PARQUET_READ_OPTIONS
    )
    # The streaming file source only accepts a single file if its path is a glob.
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return reader.parquet(
        f"{parent}/{{{name}}}" if files.is_file(spark, path) else path
    )


def stream_silver(spark: SparkSession, path: str) -> DataFrame:
    """Stream Silver rows from the table's feed or from files added to a flat directory."""
    table = silver_table(spark, path)
    df = stream_parquet(
        spark, table.open_feed().path if table.exists() else path, schemas.SILVER
    )
    derived_cols = {
        "is_anomaly": F.coalesce("is_anomaly", is_flagged()),
        "event_date": utc_date("event_ts"),
    }
    return df.withColumns(derived_cols).select(schemas.SILVER.fieldNames())
