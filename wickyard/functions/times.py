"""UTC timestamp and date arithmetic, formatting and parsing.

Everything is derived from the epoch offset, because Spark's built-in calendar functions on timestamps
use the session time zone. An ISO timestamp looks like `2021-01-03T04:59:59Z` and a compact timestamp
like `20210103T045959Z`.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    lit,
    month,
    pmod,
    regexp_replace,
    replace,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
    year,
)

from wickyard.functions.logic import ColumnOrName, to_column
from wickyard.functions.numbers import floor_div

# Durations in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

# Epoch millisecond bounds for years 1 to 9999, the range the ISO format can represent.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_COMPACT_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds, so a close time of :59.999 stays within its hour."""
    return timestamp_seconds(unix_seconds(timestamp))


def from_epoch_ms(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, or null outside years 1 to 9999."""
    return when(
        to_column(millis).between(*_EPOCH_MS_RANGE),
        timestamp_seconds(floor_div(millis, 1000)),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), SECOND)


def period_index(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor_div(unix_micros(timestamp), period_micros)


def is_hour_aligned(timestamp: ColumnOrName) -> Column:
    """Check whether the timestamp falls exactly on a UTC hour boundary."""
    return unix_micros(timestamp) % HOUR == 0


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def is_on_utc_dates(timestamp: ColumnOrName, dates: Collection[date]) -> Column:
    """Check whether the timestamp falls on any of the UTC dates. The range predicate can be pushed down to a scan."""
    lower_bound = datetime.combine(min(dates), datetime.min.time(), UTC)
    upper_bound = datetime.combine(max(dates), datetime.max.time(), UTC)
    return to_column(timestamp).between(lower_bound, upper_bound) & utc_date(
        timestamp
    ).isin(*dates)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's UTC calendar attributes. Sunday is day 0; the week is ISO while the year is not."""
    date_col = utc_date(timestamp)
    return {
        "date": date_col,
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
        "hour": utc_hour(timestamp),
        "day_of_week": dayofweek(date_col) - 1,
        "week_of_year": weekofyear(date_col),
    }


def _format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + lit(timedelta(seconds=1)) * unix_seconds(timestamp)).cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as an ISO string without fractional seconds."""
    return concat(
        replace(_format_utc_timestamp(timestamp), lit(" "), lit("T")), lit("Z")
    )


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a compact string that is safe to use in file names."""
    return translate(format_iso_timestamp(timestamp), "-:", "")


def parse_iso(text: ColumnOrName) -> Column:
    """Strictly parse an ISO timestamp, returning null if it is invalid."""
    return when(
        to_column(text).rlike(_ISO_TIMESTAMP_PATTERN),
        to_column(text).try_cast("timestamp"),
    )


def parse_stamp(text: ColumnOrName) -> Column:
    """Strictly parse a compact timestamp, returning null if it is invalid."""
    iso_text = regexp_replace(text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6Z")
    return when(
        to_column(text).rlike(_COMPACT_TIMESTAMP_PATTERN),
        iso_text.try_cast("timestamp"),
    )
