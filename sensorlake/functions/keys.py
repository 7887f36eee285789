"""The deduplication key: a device id and a UTC second, such as `sn-42#2024-01-25T08:30:00Z`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.times import format_iso_second

_KEY_HOUR_PATTERN = r"#(\d{4}-\d\d-\d\dT\d\d):\d\d:\d\dZ\z"


def has_key() -> Column:
    """Check that `device_id` and `event_ts` are non-null. Otherwise unrelated keys can collide."""
    return F.col("device_id").isNotNull() & F.col("event_ts").isNotNull()


def dedup_key() -> Column:
    """Build the deduplication key. Null parts are skipped; if both are null, the key is empty."""
    return F.concat_ws("#", "device_id", format_iso_second("event_ts"))


def key_hour(pk: Column | str = "pk") -> Column:
    """Extract `yyyy-MM-ddTHH` from a key, or return null if it does not end in a timestamp."""
    return F.nullif(F.regexp_extract(pk, _KEY_HOUR_PATTERN, 1), F.lit(""))
