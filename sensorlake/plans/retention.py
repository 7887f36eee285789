"""Retention jobs that roll up old Silver readings into an archive of hourly summaries.

The archive also stores a manifest, with one `receipt` row per summarised Silver file. Summaries
and manifest are updated in one rewrite, so each reading is counted exactly once: from the archive
if its file is in the manifest, and from Silver otherwise. Late readings arrive in new files, which
the next run archives.

These jobs never delete readings. `expired_files` lists the files that the storage owner can
optionally delete at any time without affecting the result of `retained_kpis`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.hourly_summaries import (
    daily_kpis,
    merge_summaries,
    summarise_hours,
)
from sensorlake.primitives.relational import union_all
from sensorlake.primitives.scratch import materialize, scratch_scope
from sensorlake.sources import lake

_SUMMARY, _RECEIPT = "summary", "receipt"


def archive_silver(
    spark: SparkSession, silver: str, archive: str, keep_from: date
) -> None:
    """Roll up readings dated before `keep_from` into the archive, skipping null dates.

    Only dates with files missing from the manifest are read and rewritten, so the job is
    idempotent. Archived dates in Silver become append-only.
    """
    table = lake.silver_table(spark, silver)
    archive_table = lake.archive_table(spark, archive)
    table.seal_before(keep_from)
    with scratch_scope():
        old_files = table.data_files().where(F.col("event_date") < keep_from)
        pending = materialize(
            old_files.join(
                _select_file_manifest(archive_table.read_for_update()),
                "file",
                "left_anti",
            )
        )
        if pending.isEmpty():
            return
        existing = archive_table.read_for_update(pending)
        summaries = materialize(summarise_hours(table.read_files(pending))).unionByName(
            _select_summaries(existing)
        )
        manifest = _select_file_manifest(existing).unionByName(
            pending.select("file", "event_date")
        )
        rows_by_kind = {_SUMMARY: merge_summaries(summaries), _RECEIPT: manifest}
        archive_table.rewrite_partitions(
            union_all(
                df.withColumn("kind", F.lit(kind)) for kind, df in rows_by_kind.items()
            )
        )


def expired_files(spark: SparkSession, silver: str, archive: str) -> DataFrame:
    """List the Silver files that are fully archived and therefore safe to delete."""
    manifest = _select_file_manifest(lake.archive_table(spark, archive).read())
    silver_files = lake.silver_table(spark, silver).data_files()
    return silver_files.join(manifest, "file", "left_semi").select(
        "file", "event_date", "bytes"
    )


def retained_kpis(spark: SparkSession, silver: str, archive: str) -> DataFrame:
    """Compute daily KPIs over the full history, from the archive and unarchived Silver files.

    This first recovers any interrupted Silver rewrite, so do not run it concurrently with a rewrite.
    """
    archived = lake.archive_table(spark, archive).read()
    table = lake.silver_table(spark, silver)
    table.recover()
    unarchived_files = materialize(
        table.data_files().join(_select_file_manifest(archived), "file", "left_anti")
    )
    return daily_kpis(table.read_files(unarchived_files), _select_summaries(archived))


def _select_file_manifest(archived: DataFrame) -> DataFrame:
    return archived.where(F.col("kind") == _RECEIPT).select("file", "event_date")


def _select_summaries(archived: DataFrame) -> DataFrame:
    return archived.where(F.col("kind") == _SUMMARY).select(
        schemas.HOUR_SUMMARY.fieldNames()
    )
