"""Column expressions for epoch seconds, calendar dates and Sunday-to-Saturday weeks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    expr,
    floor,
    from_utc_timestamp,
    length,
    lit,
    next_day,
    sequence,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from rollcall.periods import Period

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

# Source timestamps are 32-bit epoch seconds; larger values were logged in milliseconds.
MAX_EPOCH = 2**31 - 1

# 1 January 1970 was a Thursday, four days after a Sunday.
_DAYS_AFTER_SUNDAY = 4


def is_valid_epoch(epoch: Column) -> Column:
    """Check whether an epoch timestamp is in the valid range. Never returns null."""
    return epoch.isNotNull() & epoch.between(1, MAX_EPOCH)


def in_period(epoch: Column, period: Period) -> Column:
    """Check whether a timestamp falls within the period. Compares the raw column to allow predicate pushdown."""
    return (epoch >= period.start_epoch) & (epoch < period.end_epoch)


def to_local_seconds(epoch: Column, time_zone: str = "UTC") -> Column:
    """Shift epoch seconds to local wall-clock time in ``time_zone``."""
    if time_zone == "UTC":
        return epoch
    return unix_seconds(from_utc_timestamp(timestamp_seconds(epoch), time_zone))


def day_number(epoch: Column, time_zone: str = "UTC") -> Column:
    """Return the local date of a timestamp as days since 1970-01-01."""
    return floor(to_local_seconds(epoch, time_zone) / DAY_SECONDS).try_cast("int")


def epoch_to_date(epoch: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in ``time_zone``."""
    return date_from_unix_date(day_number(epoch, time_zone))


def epoch_to_utc_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if the timestamp is invalid."""
    return when(is_valid_epoch(epoch), epoch_to_date(epoch))


def day_start(day: Column, time_zone: str = "UTC") -> Column:
    """Return the start of a date in ``time_zone`` as epoch seconds."""
    local_seconds = unix_date(day).cast("long") * DAY_SECONDS
    if time_zone == "UTC":
        return local_seconds
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), time_zone))


def next_midnight(epoch: Column, time_zone: str = "UTC") -> Column:
    """Return the start of the next local day after ``epoch`` as epoch seconds."""
    return day_start(date_add(epoch_to_date(epoch, time_zone), 1), time_zone)


def week_start(day: Column) -> Column:
    """Return the Sunday on or before a date."""
    return next_day(date_sub(day, 7), "SUN")


def week_number(day: Column) -> Column:
    """Return a date's sequential week number since the epoch, so consecutive weeks differ by one."""
    return floor((unix_date(day) + _DAYS_AFTER_SUNDAY) / 7).cast("int")


def week_number_to_sunday(week: Column) -> Column:
    """Convert a :func:`week_number` value to the Sunday that starts the week."""
    return date_from_unix_date(week * 7 - _DAYS_AFTER_SUNDAY)


def weeks_spanned(
    first_epoch: Column, last_epoch: Column, time_zone: str = "UTC"
) -> Column:
    """Return the start dates (Sundays) of all weeks that overlap an inclusive time range."""
    first_week, last_week = (
        week_number(epoch_to_date(epoch, time_zone))
        for epoch in (first_epoch, last_epoch)
    )
    return sequence(
        week_number_to_sunday(first_week),
        week_number_to_sunday(last_week),
        expr("INTERVAL 7 DAYS"),
    )


def week_index(day: Column, period: Period) -> Column:
    """Return a date's zero-based week index in the period. Lead-in days before the first Sunday map to -1."""
    return floor(datediff(day, lit(period.first_sunday)) / 7).cast("int")


def week_spine(period: Period) -> Column:
    """Return the period's Sundays as an array. Use ``posexplode`` to get one indexed row per week."""
    if not period.week_count:
        return array().cast("array<date>")
    return transform(
        sequence(lit(0), lit(period.week_count - 1)),
        lambda idx: date_add(lit(period.first_sunday), idx * 7),
    )


def week_label(sunday: Column) -> Column:
    """Format a week as a day-first date range, e.g. ``10/03/2024-16/03/2024``."""
    return concat(
        date_format(sunday, "dd/MM/yyyy-"),
        date_format(date_add(sunday, 6), "dd/MM/yyyy"),
    )


def cohort_label(day: Column) -> Column:
    """Format a date as an English month and year, e.g. ``Sep 23``."""
    return date_format(day, "MMM yy")


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates.

    A plain cast also accepts signs, padding, short fields, a trailing time and year 0. Checking the dashes and
    both ends of the string rejects those at a fraction of the cost of a regular expression.
    """
    raw = text.cast("binary")
    has_dashes = (substring(raw, 5, 1) == b"-") & (substring(raw, 8, 1) == b"-")
    has_valid_ends = (raw >= b"0001") & substring(raw, 10, 1).between(b"0", b"9")
    return when(
        (length(raw) == 10) & has_dashes & has_valid_ends, text.try_cast("date")
    )
