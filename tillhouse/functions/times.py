"""Event time parsing and formatting. Dates and hours assume a UTC session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_format,
    elt,
    expr,
    lit,
    pmod,
    replace,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000

# Full English weekday names, Monday first.
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# An ISO-8601 date, optionally followed by a time with optional fractional seconds and UTC offset.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d" r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

# The producer's timestamp format. `#` is a digit; `_` is a wildcard left for the cast to validate.
CANONICAL_TIMESTAMP_TEMPLATE = "____-__-__T__:__:__.######"


def _is_canonical_timestamp(col_name: str) -> Column:
    """Match `CANONICAL_TIMESTAMP_TEMPLATE` byte by byte, which is much cheaper than a regex."""
    conditions = [f"octet_length(`{col_name}`) = {len(CANONICAL_TIMESTAMP_TEMPLATE)}"]
    for position, expected in enumerate(CANONICAL_TIMESTAMP_TEMPLATE, start=1):
        byte = f"substring(binary(`{col_name}`), {position}, 1)"
        if expected == "#":
            conditions.append(f"{byte} >= binary('0') AND {byte} <= binary('9')")
        elif expected != "_":
            conditions.append(f"{byte} = binary('{expected}')")
    return expr(" AND ".join(conditions))


def event_time(col_name: str = "timestamp") -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset; null if invalid.

    A cast alone is too lenient: it would also accept `2024`, `12:30` and `2024-1-5`.
    """
    text = col(col_name)
    return when(
        _is_canonical_timestamp(col_name) | text.rlike(ISO_TIMESTAMP_PATTERN),
        text.try_cast("timestamp"),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS.ffffff`, omitting the fraction if it is zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000")
    )


def weekday_name(timestamp: Column | str) -> Column:
    """Return the full English weekday name for a timestamp."""
    return elt(weekday(timestamp) + 1, *map(lit, WEEKDAYS))


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of width `seconds`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(timestamp, 3600)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp, "month")


def run_timestamp(now: datetime | None) -> Column:
    """Return `now` if given, otherwise the start time of the query or micro-batch."""
    return current_timestamp() if now is None else lit(now)
