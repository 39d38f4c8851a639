"""Timestamp and UTC calendar expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
_HOUR_MICROS = 3_600_000_000


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; otherwise return null."""
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp_ltz"))


def _to_utc_ntz(timestamp: Column) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC with microsecond precision."""
    return date_format(_to_utc_ntz(timestamp), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_HOUR_MICROS)))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return _to_utc_ntz(timestamp).cast("date")


def utc_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")
