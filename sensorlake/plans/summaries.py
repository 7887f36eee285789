"""Jobs that persist compact summaries so that later queries can avoid scanning large tables."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorlake import schemas
from sensorlake.operators.sketches import device_sketches, build_bloom_filter
from sensorlake.sources import lake
from sensorlake.sources.table import Table

DEVICE_SKETCH = schemas.struct(
    site=schemas.STRING,
    event_date=schemas.DATE,
    readings=schemas.LONG,
    sketch=schemas.BINARY,
)
BLOOM_FILTER = schemas.struct(
    first_word=schemas.LONG,
    bits=ArrayType(schemas.LONG),
    words=schemas.LONG,
    kind=schemas.STRING,
)


def device_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table of active-device sketches, with one row per site and date."""
    return Table(spark, path, DEVICE_SKETCH, lake.DATE_PARTITION_COLUMNS)


def bloom_filter_table(spark: SparkSession, path: str) -> Table:
    """Return the table of Bloom filter shards for the ledger's keys."""
    return Table(spark, path, BLOOM_FILTER, ("kind",))


def summarise_devices(
    spark: SparkSession, silver: str, sketches: str, since: date | None = None
) -> None:
    """Write active-device sketches per site and date, for all dates or from `since` onwards."""
    readings = lake.read_silver(spark, silver, since)
    device_sketch_table(spark, sketches).replace_partitions(device_sketches(readings))


def summarise_ledger(spark: SparkSession, ledger: str, summary: str) -> None:
    """Write a Bloom filter of the ledger's keys, replacing the previous one."""
    keys = lake.read_parquet(spark, ledger, schemas.LEDGER_KEY)
    shards = build_bloom_filter(keys).withColumn("kind", F.lit("bloom"))
    bloom_filter_table(spark, summary).replace_partitions(shards)
