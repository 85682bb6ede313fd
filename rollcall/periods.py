"""Reporting periods and their Sunday-to-Saturday weeks."""

from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH_DAY = date(1970, 1, 1)


def sunday_of(day: date) -> date:
    """Return the Sunday on or before ``day``."""
    return day - DAY * (day.isoweekday() % 7)


def midnight_epoch(day: date, time_zone: str = "UTC") -> int:
    """Return the start of ``day`` in ``time_zone``, in epoch seconds."""
    return int(datetime.combine(day, time.min, ZoneInfo(time_zone)).timestamp())


@dataclass(frozen=True)
class Period:
    """An inclusive date range in one time zone.

    A week starts on each Sunday in the range, so the last week may extend past the end.
    The days before the first Sunday are the *lead-in*: they belong to the period but not to any of its weeks.
    """

    first_day: date
    last_day: date
    time_zone: str = "UTC"

    @property
    def start_epoch(self) -> int:
        """Inclusive start in epoch seconds. At least 1, because devices without a clock log timestamp 0."""
        return max(1, midnight_epoch(self.first_day, self.time_zone))

    @property
    def end_epoch(self) -> int:
        """Exclusive end in epoch seconds."""
        return midnight_epoch(self.last_day + DAY, self.time_zone)

    @property
    def first_sunday(self) -> date:
        return sunday_of(self.first_day + 6 * DAY)

    @property
    def week_count(self) -> int:
        return max(0, (self.last_day - self.first_sunday) // WEEK + 1)

    @property
    def sundays(self) -> list[date]:
        return [self.first_sunday + WEEK * idx for idx in range(self.week_count)]

    def without_lead_in(self) -> "Period":
        return replace(self, first_day=self.first_sunday)


def trailing_period(run_date: date, weeks: int = 15, time_zone: str = "UTC") -> Period:
    """Return the period covering the run date and the ``7 * weeks`` days before it."""
    return Period(run_date - WEEK * weeks, run_date, time_zone)


def year_period(first_year: int, last_year: int, time_zone: str = "UTC") -> Period:
    """Return the period covering the calendar years ``first_year`` to ``last_year``, inclusive."""
    return Period(date(first_year, 1, 1), date(last_year, 12, 31), time_zone)
