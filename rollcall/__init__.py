"""Weekly attendance and progress analytics for a school with many branches, on Apache Spark."""

from rollcall.periods import Period, trailing_period, year_period
from rollcall.session import build_session
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import (
    FrameSource,
    JdbcSource,
    JdbcTable,
    ParquetSource,
)
from rollcall.sources.school import School

__all__ = [
    "DEFAULT_SETTINGS",
    "FrameSource",
    "JdbcSource",
    "JdbcTable",
    "ParquetSource",
    "Period",
    "School",
    "Settings",
    "build_session",
    "trailing_period",
    "year_period",
]
