"""Branch performance reports: comparisons, staffing, member flow and meeting times."""

from rollcall.plans.branches.comparison import (
    branch_week_anomalies,
    branch_weekly_ranking,
)
from rollcall.plans.branches.flow import rolling_active_members, weekly_member_flow
from rollcall.plans.branches.meetings import meeting_time_profile, peak_concurrency
from rollcall.plans.branches.rollups import attendance_distribution, organisation_rollup
from rollcall.plans.branches.staffing import (
    mentor_coverage,
    staff_activity_as_of,
    staff_participant_ratio,
)

__all__ = [
    "attendance_distribution",
    "branch_week_anomalies",
    "branch_weekly_ranking",
    "meeting_time_profile",
    "mentor_coverage",
    "organisation_rollup",
    "peak_concurrency",
    "rolling_active_members",
    "staff_activity_as_of",
    "staff_participant_ratio",
    "weekly_member_flow",
]
