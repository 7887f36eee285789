"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.model.evaluation import daily_score_cutoffs
from sensorlake.operators import sketches
from sensorlake.operators.ingest import parse_keyed_readings
from sensorlake.plans import summaries
from sensorlake.queries.capture import Capture
from sensorlake.sources.models import load_model


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily value percentiles for dashboards and threshold tuning.

    One row per date, site and metric. Each percentile is an observed value, within 0.05% in rank.
    """
    return sketches.value_quantiles(Capture(spark, data_dir).silver())


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and three-day active devices per site using only stored sketches.

    One row per site and date. Counts are exact up to 16,384 devices, with about 1% error above.
    """
    capture = Capture(spark, data_dir)
    sketch_table = summaries.device_sketch_table(spark, capture.output("sketches"))
    summaries.summarise_devices(
        spark, capture.path("silver_readings"), sketch_table.path
    )
    return sketches.active_devices(sketch_table.read())


def approx_score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily score cutoff for a 5% outlier rate, to track the saved model's drift.

    One row per date, with the exact number of readings flagged by the stored threshold.
    """
    return daily_score_cutoffs(
        Capture(spark, data_dir).silver(), load_model(spark, data_dir)
    )


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's heavy-hitter devices, with memory use independent of fleet size.

    Includes every device with at least 1% of its site's readings, and none with less than 0.5%.
    """
    return sketches.heavy_hitter_devices(Capture(spark, data_dir).silver())


def approx_ledger_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the Bronze keys against a Bloom filter of the dedup ledger to avoid most lookups.

    One row per key. `maybe_seen` is true for every ledger key, with about 0.5% false positives.
    """
    capture = Capture(spark, data_dir)
    bloom_table = summaries.bloom_filter_table(spark, capture.output("filter"))
    summaries.summarise_ledger(spark, capture.path("dedup_ledger"), bloom_table.path)
    readings = parse_keyed_readings(capture.bronze())
    key_counts = readings.groupBy("pk").agg(F.count("*").alias("copies"))
    return sketches.probe_bloom_filter(key_counts, bloom_table.read())
