"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def _to_utc_wall_clock(timestamp: Column | str) -> Column:
    """Convert to UTC ``timestamp_ntz``. Adding to the epoch avoids session-zone DST shifts."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_year(timestamp: Column | str) -> Column:
    """Return the calendar year as an integer."""
    return F.year(_to_utc_wall_clock(timestamp))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(_to_utc_wall_clock(timestamp).cast("date"))


def format_date(timestamp: Column | str) -> Column:
    """Format the date, e.g. ``2024_01_03``."""
    return F.replace(
        _to_utc_wall_clock(timestamp).cast("date").cast("string"),
        F.lit("-"),
        F.lit("_"),
    )


def format_day_time(timestamp: Column | str) -> Column:
    """Format the day of month and time, truncated to tenths of a second, e.g. ``03 07:05:09.4``."""
    day_time = F.substring_index(_to_utc_wall_clock(timestamp).cast("string"), "-", -1)
    return F.rpad(day_time, len("dd HH:mm:ss.S"), ".0")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_micros(timestamp) / _MICROS_PER_HOUR)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
