"""The run date and the school's reporting rules, shared by every job."""

from dataclasses import dataclass, fields, replace
from datetime import date
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from rollcall.periods import EPOCH_DAY, Period, sunday_of, trailing_period


@dataclass(frozen=True)
class Settings:
    """The date range and row filters for a run. Jobs never read the system clock.

    Attributes:
        run_date: The last day covered.
        weeks: The report's lookback window from the run date, in weeks.
        time_zone: The time zone for day and week boundaries. The session time zone is ignored.
        staff_roles: Role names (exact match) that identify staff.
        tag_roles: Role ids used only as tags. They are mapped to 0 so they never outrank a real role.
        excluded_categories: Track categories excluded from the report.
        excluded_track_types: Track types excluded from the report.
        excluded_tracks: Individual tracks excluded from the report.
        excluded_branch_types: Branch types whose members are not counted.
        unmailed_branch_types: Branch types, as listed in the directory, that receive no email.
        count_lead_in: Whether the report includes the days before the first Sunday.
        sunday_trim: The number of most recent weeks that a Sunday run omits from the progress table.
    """

    run_date: date
    weeks: int = 15
    time_zone: str = "UTC"
    staff_roles: tuple[str, ...] = ("teacher", "mentor", "manager")
    tag_roles: tuple[int, ...] = (24, 25, 28)
    excluded_categories: tuple[int, ...] = (0, 8)
    excluded_track_types: tuple[int, ...] = (0, 3)
    excluded_tracks: tuple[int, ...] = (14,)
    excluded_branch_types: tuple[int, ...] = (1, 9)
    unmailed_branch_types: tuple[int, ...] = (1, 7, 9)
    count_lead_in: bool = True
    sunday_trim: int = 2

    def __post_init__(self) -> None:
        if self.weeks < 1:
            raise ValueError(f"weeks must be at least 1, not {self.weeks}")
        if self.sunday_trim < 0:
            raise ValueError(
                f"sunday_trim must not be negative, not {self.sunday_trim}"
            )
        for field in fields(self):
            value = getattr(self, field.name)
            if isinstance(field.default, tuple) and not isinstance(value, tuple | list):
                raise ValueError(
                    f"{field.name} must be a list of values, not {value!r}"
                )
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"time_zone {self.time_zone!r} is unknown") from None

    @property
    def period(self) -> Period:
        """The date range covered by the weekly report."""
        period = trailing_period(self.run_date, self.weeks, self.time_zone)
        return period if self.count_lead_in else period.without_lead_in()

    @property
    def history(self) -> Period:
        """The full date range up to and including the run date."""
        return Period(EPOCH_DAY, self.run_date, self.time_zone)

    @property
    def current_week(self) -> date:
        """The Sunday of the run date's week, which is usually a partial week."""
        return sunday_of(self.run_date)

    def on(self, run_date: date) -> "Settings":
        """Return a copy of these settings with a different run date."""
        return replace(self, run_date=run_date)


# The last report of the 2023/24 school year. Pinned so that calls using the defaults are reproducible.
DEFAULT_SETTINGS = Settings(run_date=date(2024, 6, 19))
