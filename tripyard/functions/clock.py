"""Date and time expressions for ``timestamp_ntz`` trip timestamps.

``date_format``, ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session
time zone, which shifts timestamps that fall in a DST gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    extract,
    floor,
    lit,
    substring_index,
    trunc,
    weekofyear,
    when,
)

from tripyard.functions.keys import floor_div

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR
UNKNOWN_MONTH = "unknown"

# Match exactly yyyy-MM-dd HH:mm:ss. Reject year 0000, which is not a valid calendar year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(name: str) -> Column:
    """Parse a string column as a yyyy-MM-dd HH:mm:ss timestamp, returning null if invalid."""
    text = col(name)
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(name: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(col(name).cast("string"), ".", 1)


def to_calendar_date(name: str) -> Column:
    """Cast a timestamp to a date."""
    return col(name).cast("date")


def week_start(name: str) -> Column:
    """Return the Monday of a timestamp's ISO week."""
    return trunc(to_calendar_date(name), "week")


def iso_week(name: str) -> Column:
    """Return the ISO week number, from 1 to 53."""
    return weekofyear(to_calendar_date(name))


def iso_year(name: str) -> Column:
    """Return the ISO week-numbering year. For example, 2019-12-30 starts week 1 of 2020."""
    return extract(lit("YEAROFWEEK"), to_calendar_date(name))


def month_start(name: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_calendar_date(name), "month")


def month_label(name: str) -> Column:
    """Return the month as yyyy-MM, or ``unknown`` if null. Safe to use in partition paths."""
    return coalesce(
        substring_index(to_calendar_date(name).cast("string"), "-", 2),
        lit(UNKNOWN_MONTH),
    )


def weeks_spanned(first_monday: Column, last_monday: Column) -> Column:
    """Count the weeks from ``first_monday`` to ``last_monday``, inclusive."""
    return floor(datediff(last_monday, first_monday) / 7) + 1


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(19,6)")


def epoch_micros(name: str) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (_exact_seconds(epoch, col(name)) * SECOND).cast("long")


def period_index(name: str, period_micros: int) -> Column:
    """Return the index of a timestamp's epoch-aligned tumbling window of ``period_micros``."""
    return floor_div(epoch_micros(name), period_micros)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded down."""
    return floor(_exact_seconds(start, end)).cast("long")
