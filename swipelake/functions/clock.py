"""UTC timestamp arithmetic and ISO-8601 parsing and formatting."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The format nearly all producers use, which Spark can cast directly.
_COMMON_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
# Any calendar date and time. Groups: year, month, day, hour, minute, second, fraction, zone.
_GENERAL_ISO_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to `time`, unaffected by daylight saving in the session time zone."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def period_number(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of `duration` that contains `time`."""
    return floor_div(unix_micros(time), to_micros(duration))


def period_start(period_index: Column, duration: timedelta) -> Column:
    return timestamp_micros(period_index * to_micros(duration))


def floor_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Truncate `time` to the start of its epoch-aligned period of `duration`."""
    return period_start(period_number(time, duration), duration)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def parse_iso(text: Column) -> Column:
    """Parse `text` as a timestamp, returning null unless it is a valid ISO-8601 date and time.

    A plain cast would also accept a year or date alone, and would interpret a timestamp without
    an offset in the session time zone. This function treats such timestamps as UTC.
    """

    def extract_group(group: int, default: str) -> Column:
        value = regexp_extract(text, _GENERAL_ISO_PATTERN, group)
        return when(value == "", default).otherwise(value)

    prefix = regexp_replace(text, _GENERAL_ISO_PATTERN, "$1-$2-$3T$4:$5:")
    normalized = concat(
        prefix,
        extract_group(6, "00"),
        lit("."),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    iso_text = when(text.rlike(_COMMON_ISO_PATTERN), text).when(
        text.rlike(_GENERAL_ISO_PATTERN), normalized
    )
    return iso_text.try_cast("timestamp")


def format_iso(time: Column | str) -> Column:
    """Format `time` as an ISO-8601 string in UTC, with microseconds and a `+00:00` offset."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(time), epoch)
    return date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def event_delay() -> Column:
    """Return whole seconds from `event_time` to broker time; null if `event_time` is invalid."""
    return unix_seconds("kafka_timestamp") - unix_seconds(parse_iso(col("event_time")))


def business_time() -> Column:
    """Return the payment time: `event_time` if it parses, otherwise the broker timestamp."""
    return coalesce(parse_iso(col("event_time")), col("kafka_timestamp"))
