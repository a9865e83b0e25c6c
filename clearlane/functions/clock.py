"""UTC date and time arithmetic, computed on epoch offsets to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, unix_micros

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def floor_time(timestamp: str, seconds: int | str) -> Column:
    """Floor a timestamp to the start of its epoch-aligned, half-open window of length `seconds`."""
    micros = f"unix_micros({timestamp})"
    return expr(
        f"timestamp_micros({micros} - pmod({micros}, ({seconds}) * {MICROS_PER_SECOND}L))"
    )


def period_end(timestamp: str, seconds: int) -> Column:
    """Return the exclusive end of the window that starts at `floor_time(timestamp, seconds)`."""
    return timestamp_micros(
        unix_micros(floor_time(timestamp, seconds)) + seconds * MICROS_PER_SECOND
    )


def plus_seconds(timestamp: str, seconds: int | str) -> Column:
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}")


def utc_date(timestamp: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY})))")


def utc_hour(timestamp: str) -> Column:
    return expr(f"int(pmod(unix_seconds({timestamp}), {DAY}) div {HOUR})")


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp in UTC with second precision, e.g. 2024-03-04 23:55:00."""
    return expr(
        f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    )
