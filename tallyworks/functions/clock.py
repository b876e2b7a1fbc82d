"""Date and time expressions for wall-clock timestamps (``timestamp_ntz``).

``to_timestamp``, ``date_format``, ``date_trunc`` and ``timestampdiff`` all convert through the session
time zone, which shifts timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    find_in_set,
    floor,
    lit,
    substring,
    upper,
    when,
)

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Log timestamps use the format dd/MMM/yyyy:HH:mm:ss, with a case-insensitive English month abbreviation.
LOG_TIME_PATTERN = r"\A\d\d/[A-Za-z]{3}/(?!0000)\d{4}:\d\d:\d\d:[0-5]\d\z"
MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_log_time(text: Column) -> Column:
    """Parse a log timestamp such as ``07/Mar/2024:14:15:13``, returning null if malformed or out of range."""
    month = find_in_set(upper(substring(text, 4, 3)), lit(MONTHS))
    date_str = concat_ws(
        "-", substring(text, 8, 4), month.cast("string"), substring(text, 1, 2)
    )
    timestamp_str = concat_ws(" ", date_str, substring(text, 13, 8))
    return when(text.rlike(LOG_TIME_PATTERN), timestamp_str.try_cast("timestamp_ntz"))


def to_date(time_col: str) -> Column:
    """Cast a ``timestamp_ntz`` column to a date."""
    return col(time_col).cast("date")


def format_date(time_col: str) -> Column:
    """Format a ``timestamp_ntz`` or date column as a ``yyyy-MM-dd`` string."""
    return to_date(time_col).cast("string")


def to_epoch_seconds(time_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole epoch seconds, treating every day as 86,400 seconds."""
    return (col(time_col) - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of :func:`to_epoch_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def time_bucket(seconds: Column, bucket_seconds: int) -> Column:
    """Return the bucket index of a :func:`to_epoch_seconds` value, for buckets of width ``bucket_seconds``."""
    return floor(seconds / bucket_seconds)
