"""Approximate queries using sketches whose size does not scale with the number of readings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.keys import has_key
from sensorlake.functions.times import floor_div
from sensorlake.functions.values import is_finite
from sensorlake.operators.gold import GOLD_KEYS

DASHBOARD_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Allocating 16 bits per key and setting 5 gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_SET_PER_KEY = 5
_WORDS_PER_SHARD = 4_096


def value_quantiles(
    silver: DataFrame,
    quantiles: Mapping[str, float] = DASHBOARD_QUANTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of finite values per date, site and metric (rank error 1/`accuracy`)."""
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    grouped = silver.where(is_finite()).groupBy(*GOLD_KEYS)
    return grouped.agg(
        F.count("*").alias("readings"), estimates.alias("estimates")
    ).select(
        *GOLD_KEYS,
        "readings",
        *[
            F.col("estimates")[index].alias(name)
            for index, name in enumerate(quantiles)
        ],
    )


def device_sketches(silver: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Build a theta sketch of device IDs per site and date (128 KiB max, 0.8% standard error).

    It retains the smallest hashes, so unlike HyperLogLog its estimate is independent of row order.
    """
    # Hash first so that an empty device ID is counted; the sketch skips empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("device_id"), log2_entries)
    return (
        silver.where(has_key())
        .groupBy("site", "event_date")
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
    )


def active_devices(
    sketches: DataFrame, window_days: int = 3, log2_entries: int = 14
) -> DataFrame:
    """Estimate distinct devices per site for each date and the `window_days` ending on it."""
    is_same_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, log2_entries))

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("site", F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("readings"))).alias("readings"),
            estimate_distinct(F.when(is_same_day, F.col("sketch"))).alias("devices"),
            estimate_distinct(F.col("sketch")).alias(f"devices_{window_days}d"),
        )
        .where(F.col("readings").isNotNull())
    )


def heavy_hitter_devices(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all devices with at least `min_share` of their site's rows, and none below half that.

    A frequent-items sketch with m counters has an error below 4/m of the row count. It is sized
    for an error of 1/8 of `min_share`, and the reporting threshold is 3/4 of `min_share`.
    """
    report_threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("device_id"),
        F.lit(int(2 / min_share)),
        F.lit(int(32 / min_share)),
    )
    return (
        readings.where(F.col("device_id").isNotNull())
        .groupBy("site")
        .agg(F.count("*").alias("site_readings"), top_k.alias("top"))
        .select("site", F.inline("top").alias("device_id", "readings"), "site_readings")
        .where(F.col("readings") >= report_threshold * F.col("site_readings"))
    )


def build_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the ledger's keys, using two bytes per key.

    All bits of a key fall in one 64-bit word (Putze, Sanders and Singler, 2007). The filter is
    a table of word arrays, so it scales with the ledger and never has to fit on one machine.
    """
    num_words = ledger.count() // _KEYS_PER_WORD + 1
    zero_words = ledger.sparkSession.range(num_words).select(
        F.col("id").alias("word"), F.lit(0)
    )
    words = (
        ledger.select(
            _bloom_word_index(num_words).alias("word"), _bloom_bit_mask().alias("bits")
        )
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return words.groupBy(floor_div(F.col("word"), _WORDS_PER_SHARD).alias("shard")).agg(
        F.min("word").alias("first_word"),
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits"),
        F.lit(num_words).cast("long").alias("words"),
    )


def probe_bloom_filter(keys: DataFrame, shards: DataFrame) -> DataFrame:
    """Add `maybe_seen` by probing shards from `build_bloom_filter`, with no false negatives."""
    num_words = shards.select("words").first().words
    words = shards.select("first_word", F.posexplode("bits")).select(
        (F.col("first_word") + F.col("pos")).alias("_word"), F.col("col").alias("_bits")
    )
    mask = _bloom_bit_mask()
    return keys.join(words, _bloom_word_index(num_words) == F.col("_word")).select(
        *keys.columns, (F.col("_bits").bitwiseAND(mask) == mask).alias("maybe_seen")
    )


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("pk"), F.lit(num_words))


def _bloom_bit_mask() -> Column:
    # shiftleft uses only the low six bits of the shift amount, so each step consumes six hash bits.
    key_hash = F.hash("pk")
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, F.shiftright(key_hash, 6 * index))
        for index in range(_BITS_SET_PER_KEY)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
