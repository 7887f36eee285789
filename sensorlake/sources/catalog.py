"""External catalog tables over the lake directories, for SQL users and monitoring."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.primitives import files
from sensorlake.sources import lake
from sensorlake.sources.table import PARQUET_SUFFIX, Table

LAKE_TABLES = {
    "silver": lake.silver_table,
    "features": lake.feature_table,
    "gold_aggregates": lake.gold_aggregates_table,
    "gold_anomalies": lake.gold_anomalies_table,
}


def table_name(database: str, name: str) -> str:
    """Return the fully qualified table name, quoted for SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def register_tables(
    spark: SparkSession,
    database: str,
    paths: Mapping[str, str],
    location: str | None = None,
) -> None:
    """Create the database and an external table for each `LAKE_TABLES` entry named in `paths`.

    No data is moved, and existing database and table definitions are left unchanged.
    """
    location_clause = (
        f"LOCATION {_quote_literal(files.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )
    for name, path in paths.items():
        table = LAKE_TABLES[name](spark, path)
        files.make_folder(spark, path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name(database, name)} "
            f"({table.stored_schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.partition_by)}) "
            f"LOCATION {_quote_literal(files.qualify_path(spark, path))}"
        )
        recover_partitions(spark, database, name)


def recover_partitions(spark: SparkSession, database: str, *names: str) -> None:
    """Register newly written partitions in the catalog so that they are visible to SQL."""
    for name in names:
        spark.catalog.recoverPartitions(table_name(database, name))


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table's registered partitions, ignoring files without a `.parquet` suffix."""
    is_data_file = F.col("_metadata.file_name").endswith(PARQUET_SUFFIX)
    return spark.table(table_name(database, name)).where(is_data_file)


def registered_table(spark: SparkSession, database: str, name: str) -> Table:
    """Return a writable `Table` for the storage location of a registered table."""
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, name)}")
    location = details_df.where(F.col("col_name") == "Location").first().data_type
    return LAKE_TABLES[name](spark, location)


def latest_features(spark: SparkSession, database: str, max_date: date) -> DataFrame:
    """Return the latest non-empty feature partition on or before `max_date`.

    The cutoff excludes future dates caused by clock skew. Candidate dates come from the catalog,
    without a table scan. Returns an empty DataFrame if no partition qualifies.
    """
    table = table_name(database, "features")
    date_col = F.substring_index("partition", "=", -1).try_cast("date").alias("day")
    dates_df = (
        spark.sql(f"SHOW PARTITIONS {table}")
        .select(date_col)
        .where(F.col("day") <= max_date)
    )
    for event_date in sorted({row.day for row in dates_df.collect()}, reverse=True):
        df = read_table(spark, database, "features").where(
            F.col("event_date") == event_date
        )
        if not df.isEmpty():
            return df
    return spark.table(table).limit(0)


def query_tables(
    spark: SparkSession, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL with `:name` parameters bound as values. Raises if the statement is invalid."""
    return spark.sql(sql, args=dict(parameters or {}))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
