"""The tables of the weekly branch report: fact, summary, trend and progress."""

from rollcall.plans.reports.backfill import report_backfill
from rollcall.plans.reports.fact import activity_fact
from rollcall.plans.reports.progress import (
    member_progress,
    member_progress_sunday,
    progress_changes,
)
from rollcall.plans.reports.summary import branch_summary, pivot_summary
from rollcall.plans.reports.trend import activity_trend, chart_series, track_trends
from rollcall.plans.reports.weekly_active import (
    local_time_weekly_active,
    weekly_active_users,
    year_weekly_active,
)

__all__ = [
    "activity_fact",
    "activity_trend",
    "branch_summary",
    "chart_series",
    "local_time_weekly_active",
    "member_progress",
    "member_progress_sunday",
    "pivot_summary",
    "progress_changes",
    "report_backfill",
    "track_trends",
    "weekly_active_users",
    "year_weekly_active",
]
