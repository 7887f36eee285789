"""UTC date and time helpers, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_LOCAL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing `ts`, counted from the Unix epoch."""
    return floor_div(F.unix_micros(ts), to_micros(period))


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate `ts` to the start of its UTC second, hour or other period."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day as two digits, such as `07`."""
    return F.lpad(F.pmod(period_index(ts, HOUR), F.lit(24)).cast("string"), 2, "0")


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_micros(F.lit(to_micros(day - date(1970, 1, 1))))


def within_dates(start_date: date, end_date: date) -> Column:
    """Check if a Silver row's UTC date is between `start_date` and `end_date`, inclusive.

    The date predicate enables partition pruning, and the timestamp predicate enables data
    skipping in unpartitioned files.
    """
    ts = F.col("event_ts")
    in_time_range = (ts >= start_of_day(start_date)) & (
        ts < start_of_day(end_date + DAY)
    )
    return F.col("event_date").between(start_date, end_date) & in_time_range


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the signed, fractional duration from `start` to `end` in the given `unit`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def format_iso_second(ts: Column | str) -> Column:
    """Format a timestamp as UTC `yyyy-MM-ddTHH:mm:ssZ`, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input yields null.

    The format is validated first because a plain cast also accepts a bare year or time of day.
    """
    text_with_zone = F.when(text.rlike(_ISO_LOCAL_TIME + _ISO_ZONE + r"\z"), text).when(
        text.rlike(_ISO_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_zone.try_cast("timestamp")


def parse_epoch_time(text: Column) -> Column:
    """Parse epoch seconds (10 digits) or milliseconds (13 digits). Other input yields null."""
    number = text.try_cast("long")
    return F.timestamp_millis(
        F.when(text.rlike(r"^\d{10}\z"), number * 1_000).when(
            text.rlike(r"^\d{13}\z"), number
        )
    )
