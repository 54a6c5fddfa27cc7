"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert naive timestamps through the session time
zone, which shifts values that fall in a DST gap. These helpers avoid that, so every day has 24 hours.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    hour,
    lit,
    substring_index,
    trunc,
    unix_date,
    unix_timestamp,
    weekday,
    when,
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def hours_since_epoch(ts: Column) -> Column:
    """Return the number of wall-clock hours since the Unix epoch, rounded down."""
    # Arithmetic is three times as fast as the calendar functions, but rounds the wrong way before 1970.
    seconds = unix_timestamp(ts)
    return when(seconds > 0, floor(seconds / 3600)).otherwise(
        unix_date(day_of(ts)) * 24 + hour(ts)
    )


def day_of(ts: Column) -> Column:
    return ts.cast("date")


def month_of(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(ts), "month")


def add_hours(ts: Column, hours: Column) -> Column:
    return ts + hours * expr("INTERVAL 1 HOUR")


def hour_start(epoch_hour: Column) -> Column:
    """Convert an ``hours_since_epoch`` value to the timestamp at the start of that hour."""
    return add_hours(timestamp_ntz_lit(EPOCH), epoch_hour)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to a later ``end``."""
    return call_function("div", end - start, expr("INTERVAL 1 HOUR"))


def format_time(ts: Column) -> Column:
    """Format a timestamp as a ``TIME_FORMAT`` string."""
    return substring_index(ts.cast("string"), ".", 1)


def try_parse_timestamp(text: Column) -> Column:
    """Parse a string strictly as ``TIME_FORMAT``, or return null. A plain cast accepts many other formats."""
    well_formed = text.rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    )
    return when(well_formed, text.try_cast("timestamp_ntz"))


def date_ordinal(ts: Column) -> Column:
    """Return the proleptic Gregorian ordinal of the date, where 0001-01-01 is day 1."""
    return unix_date(day_of(ts)) + date(1970, 1, 1).toordinal()


def hour_and_weekday_columns(ts: Column) -> dict[str, Column]:
    """Return ``hour`` (0-23) and ``weekday`` (0-6, Monday is 0) expressions for ``withColumns``."""
    return {"hour": hour(ts), "weekday": weekday(ts)}
