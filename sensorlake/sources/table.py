"""A partitioned Parquet table with support for idempotent writes.

Any engine can read these tables as plain Parquet. Each table supports one writer at a time.
Files without a `.parquet` suffix are ignored.
"""

import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.primitives import files
from sensorlake.primitives.relational import (
    empty_frame,
    except_all,
    null_safe_join,
    alias_columns,
    partition_values,
    union_all,
)
from sensorlake.primitives.scratch import ManagedFolder, materialize
from sensorlake.sources import folder_names

PARQUET_SUFFIX = ".parquet"
_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"
# Write tasks sort uncompressed rows, so limit each task's small files to a fraction of a full file.
_TASKS_PER_FULL_FILE = 16
_BINARY_FILE_SCHEMA = (
    "path string NOT NULL, modificationTime timestamp NOT NULL, "
    "length long NOT NULL, content binary"
)

# Controls how rows are distributed across write tasks, and therefore across output files.
_LayoutTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by its location, schema and partition columns.

    The last partition column must have low cardinality (a date, kind or bucket), because writers
    collect its values to read only the affected directories. Partition columns in `free_text`
    may contain arbitrary strings sent by devices; see `folder_names`.

    Rows are shuffled by partition before writing, unless they span at most `direct_partitions`
    partitions. In that case each task writes its own files, which is cheaper for wide rows. The
    check scans the partition columns of `covering` if given, or of the input rows otherwise.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    file_bytes: int = 128 * 2**20
    staging: str = "_staged"
    free_text: tuple[str, ...] = ()
    direct_partitions: int = 0
    write_options: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def stored_schema(self) -> StructType:
        """The physical schema, as seen by other engines."""
        return folder_names.with_text_columns(self.schema, self.free_text)

    def has_data(self) -> bool:
        return files.has_data(self.spark, self.path, PARQUET_SUFFIX)

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        Partitions affected by an interrupted rewrite are read from its complete staged copy.
        """
        df = (
            self._scan(self.path)
            if self.has_data()
            else empty_frame(self.spark, self.schema)
        )
        for staging_path in self._unpublished_stages():
            staged_df = self._staged_rows(staging_path, self.schema)
            rewritten_df = self._covered_by(staging_path).unionByName(
                staged_df.select(*self.partition_by)
            )
            df = null_safe_join(
                df, rewritten_df.distinct(), self.partition_by, "left_anti"
            )
            df = df.unionByName(staged_df)
        return df.select(self.columns)

    def read_for_update(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Recover any interrupted rewrite, then read the table.

        If `filter_df` is given, only directories matching its values for the last partition column
        are listed and read, so micro-batches do not slow down as the table grows.
        """
        self.recover()
        path_glob = self._folders(filter_df)
        df = (
            self._scan(path_glob) if path_glob else empty_frame(self.spark, self.schema)
        )
        return df.select(self.columns)

    def read_partitions(self, filter_df: DataFrame) -> DataFrame:
        """Like `read_for_update`, but return exactly the partitions present in `filter_df`."""
        partitions_df = materialize(filter_df.select(*self.partition_by).distinct())
        return null_safe_join(
            self.read_for_update(partitions_df),
            partitions_df,
            self.partition_by,
            "left_semi",
        )

    def read_files(self, files_df: DataFrame) -> DataFrame:
        """Read the rows in a subset of `data_files`, scanning only the relevant directories."""
        path_glob = self._folders(files_df)
        if not path_glob:
            return empty_frame(self.spark, self.schema)
        df = self._scan(path_glob, F.col("_metadata.file_path").alias("uri"))
        return df.join(files_df.select("uri"), "uri", "left_semi").select(self.columns)

    def data_files(self) -> DataFrame:
        """List each data file's relative path (`file`), `uri`, `bytes` and partition values."""
        relative_path = F.substring_index(
            "path", "/", -len(self.partition_by) - 1
        ).alias("file")
        listing_df = self._listing(self._folders(None), PARQUET_SUFFIX)
        return listing_df.select(
            relative_path, "uri", F.col("length").alias("bytes"), *self.partition_by
        )

    def partitions(
        self, filter_df: DataFrame | None = None, suffix: str = PARQUET_SUFFIX
    ) -> DataFrame:
        """List each partition's file count (`files`), total `bytes` and one sample path (`file`).

        Statistics come from the file listing, which `filter_df` prunes as in `read_for_update`.
        """
        path_glob = self._folders(filter_df)
        aggs = {"files": F.count("*"), "bytes": F.sum("length"), "file": F.min("path")}
        stats_df = (
            self._listing(path_glob, suffix)
            .groupBy(*self.partition_by)
            .agg(*alias_columns(aggs))
        )
        if path_glob and self._has_stand_ins():
            stored_df = self._reader(self.stored_schema).parquet(path_glob)
            return folder_names.restore_listing_values(
                stored_df, stats_df, self.free_text
            )
        return stats_df

    def append(self, rows: DataFrame) -> None:
        """Append rows. Retrying creates duplicates; use `append_missing` for an idempotent append."""
        self.recover()
        self._add(rows)

    @contextmanager
    def append_all_but(
        self, rows: DataFrame, excluded_value: object, covering: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Append rows, but yield those whose last partition column is `excluded_value` instead.

        `rows` is evaluated once and staged. Files for the other partitions are moved into the
        table, so only the excluded rows are written again if the caller appends them.
        """
        self.recover()
        partition_cols = self.partition_by
        staging_dir = ManagedFolder(self.spark, f"{self.path}/{self.staging}", "append")
        staging_table = replace(self, path=f"{staging_dir.path}/rows")
        try:
            self._writer(self._balanced(rows, covering)).save(staging_table.path)
            all_glob = "/".join(f"{name}=*" for name in partition_cols)
            staged_paths, excluded_paths = (
                files.glob_paths(self.spark, f"{staging_table.path}/{glob}")
                for glob in (
                    all_glob,
                    folder_names.glob_by_last_partition_column(
                        partition_cols, [excluded_value]
                    ),
                )
            )
            for partition_path in staged_paths - excluded_paths:
                segments = partition_path.split("/")[-len(partition_cols) :]
                files.move(self.spark, partition_path, "/".join([self.path, *segments]))
            yield staging_table.read()
        finally:
            staging_dir.remove()

    def append_missing(self, rows: DataFrame) -> None:
        """Append rows idempotently, skipping any written by an earlier full or partial attempt."""
        self.recover()
        rows = rows.select(self.columns)
        if self.has_data():
            rows = materialize(rows)
            row_hash = F.xxhash64(*self.columns)
            # Prefilter with a semi join to avoid shuffling most of the table.
            candidates_df = self.read_for_update(rows).join(
                rows.select(row_hash.alias("_digest")).distinct(),
                row_hash == F.col("_digest"),
                "left_semi",
            )
            rows = except_all(rows, candidates_df)
        self._add(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, which must not be derived from this table.

        Existing rows are kept until the new ones are written, so a failed job leaves them intact.
        """
        self.replace_partitions(
            rows, covering=self.partitions() if self.has_data() else None
        )

    def replace_partitions(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, which must be derived from other tables.

        Partitions in `covering` that receive no rows are truncated.
        """
        self.recover()
        if covering is None or not self.has_data():
            self._overwrite_partitions(self._balanced(rows, covering))
            return
        partitions_df = materialize(covering.select(*self.partition_by).distinct())
        existing_df = materialize(self._existing(partitions_df))
        self._overwrite_partitions(self._balanced(rows, partitions_df))
        # If an old file still exists after the overwrite, its partition received no new rows.
        self._empty(existing_df.join(self.partitions(existing_df), "file", "left_semi"))

    def rewrite_partitions(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> None:
        """Like `replace_partitions`, but safe for rows derived from this table.

        Spark overwrites a partition by deleting and then renaming, so a crash in between would
        lose the only copy. The new rows are staged first so that `recover` can finish the write.
        """
        self._stage_and_publish(rows.select(self.columns), self._balanced, covering)

    def compact(self, predicate: Column | None = None) -> DataFrame:
        """Compact partitions that have more files than their size requires.

        Returns the pre-compaction `partitions` statistics for every partition considered.
        """
        self.recover()
        stats_df = materialize(
            self.partitions().where(F.lit(True) if predicate is None else predicate)
        )
        targets_df = stats_df.withColumn(
            "_needed", F.ceil(F.col("bytes") / self.file_bytes)
        )
        fragmented_df = targets_df.where(F.col("files") > F.col("_needed"))
        total_bytes = fragmented_df.agg(F.sum("bytes")).first()[0]
        if total_bytes:
            parallelism = self.spark.sparkContext.defaultParallelism
            num_tasks = max(
                _TASKS_PER_FULL_FILE * total_bytes // self.file_bytes + 1, parallelism
            )
            # Range partitioning balances row counts; hashing could give one task several full files.
            self._stage_and_publish(
                self._dealt_to_files(fragmented_df),
                lambda df: df.repartitionByRange(
                    num_tasks, *self.partition_by, "_file"
                ),
            )
        return stats_df

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], dropping: DataFrame | None = None
    ) -> None:
        """Insert `rows`, replacing all existing rows with the same `keys`.

        Existing rows are looked up in the partitions of `rows` and `dropping`. Those with a key in
        `dropping` are deleted even if they have no replacement. The operation is atomic.
        """
        self.recover()
        if not self.has_data():
            self.rewrite_partitions(rows)
            return
        rows = materialize(rows.select(self.columns))
        changes_df = rows if dropping is None else union_all([rows, dropping])
        unchanged_df = null_safe_join(
            self.read_for_update(changes_df),
            changes_df.select(*keys),
            keys,
            "left_anti",
        )
        self.rewrite_partitions(unchanged_df.unionByName(rows), covering=dropping)

    def recover(self) -> None:
        """Publish any rewrite that was fully staged but interrupted. Writers call this first."""
        for staging_path in self._unpublished_stages():
            self._publish(staging_path, self.schema, self._balanced)

    def _dealt_to_files(self, partitions_df: DataFrame) -> DataFrame:
        """Read the given partitions and assign each row a `_file` bucket in `[0, _needed)`.

        Hashing the source file name and row index spreads even identical rows across buckets.
        """
        partition_cols = self.partition_by
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias(
            "_place"
        )
        stored_df = self._scan(self._folders(partitions_df), position_hash)
        df = null_safe_join(
            stored_df, partitions_df.select(*partition_cols, "_needed"), partition_cols
        )
        return df.select(*self.columns, F.pmod("_place", "_needed").alias("_file"))

    def _unpublished_stages(self) -> Iterator[str]:
        staging_root = f"{self.path}/{self.staging}"
        for name in files.glob_names(self.spark, staging_root):
            markers = files.glob_names(self.spark, f"{staging_root}/{name}", "_*")
            if _READY_MARKER in markers and _PUBLISHED_MARKER not in markers:
                yield f"{staging_root}/{name}"

    def _stage_and_publish(
        self,
        rows: DataFrame,
        repartition_fn: _LayoutTransform,
        covering: DataFrame | None = None,
    ) -> None:
        staging_dir = ManagedFolder(
            self.spark, f"{self.path}/{self.staging}", "rewrite"
        )
        rows.write.options(**self.write_options).parquet(f"{staging_dir.path}/rows")
        if covering is not None:
            covering.select(*self.partition_by).distinct().write.parquet(
                f"{staging_dir.path}/covered"
            )
        files.touch(self.spark, f"{staging_dir.path}/{_READY_MARKER}")
        self._publish(staging_dir.path, rows.schema, repartition_fn)
        staging_dir.remove()

    def _publish(
        self, staging_path: str, schema: StructType, repartition_fn: _LayoutTransform
    ) -> None:
        staged_df = self._staged_rows(staging_path, schema)
        self._overwrite_partitions(repartition_fn(staged_df))
        if files.exists(self.spark, f"{staging_path}/covered"):
            written_df = staged_df.select(*self.partition_by).distinct()
            stale_df = null_safe_join(
                self._covered_by(staging_path),
                written_df,
                self.partition_by,
                "left_anti",
            )
            self._empty(self._existing(stale_df))
        files.touch(self.spark, f"{staging_path}/{_PUBLISHED_MARKER}")

    def _staged_rows(self, staging_path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{staging_path}/rows")

    def _covered_by(self, staging_path: str) -> DataFrame:
        if not files.exists(self.spark, f"{staging_path}/covered"):
            return empty_frame(self.spark, self._layout)
        return self.spark.read.schema(self._layout).parquet(f"{staging_path}/covered")

    def _existing(self, partitions_df: DataFrame) -> DataFrame:
        return null_safe_join(
            self.partitions(partitions_df),
            partitions_df,
            self.partition_by,
            "left_semi",
        )

    def _empty(self, partitions_df: DataFrame) -> None:
        empty_df = empty_frame(self.spark, self.stored_schema).drop(*self.partition_by)
        for partition in partitions_df.select("file").collect():
            empty_df.write.mode("overwrite").parquet(partition.file.rsplit("/", 1)[0])

    @property
    def _layout(self) -> StructType:
        return StructType([self.schema[name] for name in self.partition_by])

    def _folders(self, filter_df: DataFrame | None) -> str | None:
        """Return a glob for the table or the directories matching `filter_df`, or None if absent."""
        if not self.has_data():
            return None
        if filter_df is None:
            return self.path
        values = partition_values(filter_df, self.partition_by[-1])
        path_glob = f"{self.path}/{folder_names.glob_by_last_partition_column(self.partition_by, values)}"
        return (
            path_glob if values and files.glob_exists(self.spark, path_glob) else None
        )

    def _listing(self, path_glob: str | None, suffix: str) -> DataFrame:
        schema = StructType([*StructType.fromDDL(_BINARY_FILE_SCHEMA), *self._layout])
        if not path_glob:
            return empty_frame(self.spark, schema).withColumn("uri", F.col("path"))
        listing_df = self._reader(schema, suffix).format("binaryFile").load(path_glob)
        return listing_df.withColumn("uri", F.col("_metadata.file_path"))

    def _has_stand_ins(self) -> bool:
        globs = folder_names.placeholder_globs(self.partition_by, self.free_text)
        return any(
            files.glob_exists(self.spark, f"{self.path}/{glob}") for glob in globs
        )

    def _reader(
        self, schema: StructType, suffix: str = PARQUET_SUFFIX
    ) -> DataFrameReader:
        options = {"basePath": self.path, "pathGlobFilter": f"*{suffix}"}
        return self.spark.read.schema(schema).options(**options)

    def _scan(self, path_glob: str, *extra_cols: Column) -> DataFrame:
        if not self._has_stand_ins():
            return self._reader(self.schema).parquet(path_glob).select("*", *extra_cols)
        stored_df = (
            self._reader(self.stored_schema).parquet(path_glob).select("*", *extra_cols)
        )
        return folder_names.restore_partition_values(stored_df, self.free_text)

    def _balanced(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> DataFrame:
        """Rebalance rows by partition, unless they span at most `direct_partitions` partitions.

        Spark splits large partitions across multiple tasks.
        """
        if self.direct_partitions:
            partitions_df = (rows if covering is None else covering).select(
                *self.partition_by
            )
            if partitions_df.distinct().count() <= self.direct_partitions:
                return rows.select(self.columns)
        return rows.select(self.columns).hint("rebalance", *self.partition_by)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        encoded_df = folder_names.with_placeholders(
            rows.select(self.columns), self.free_text
        )
        writer = encoded_df.write.format("parquet").options(**self.write_options)
        return writer.partitionBy(*self.partition_by)

    def _add(self, rows: DataFrame) -> None:
        # Use a random attempt ID. With the default, the job commit would also publish the output
        # of completed tasks left behind by a killed append.
        writer = self._writer(self._balanced(rows)).option(
            _ATTEMPT_ID_KEY, secrets.randbits(31)
        )
        writer.save(self.path, mode="append")

    def _overwrite_partitions(self, rows: DataFrame) -> None:
        self._writer(rows).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
