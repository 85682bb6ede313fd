"""Member-level and cohort-level reports: rosters, activation, engagement and retention."""

from rollcall.plans.members.cohorts import cohort_retention, enrolment_activation
from rollcall.plans.members.habits import attendance_streaks, study_sessions
from rollcall.plans.members.roster import member_roster, role_indicators
from rollcall.plans.members.standing import member_peer_standing, members_to_follow_up

__all__ = [
    "attendance_streaks",
    "cohort_retention",
    "enrolment_activation",
    "member_peer_standing",
    "member_roster",
    "members_to_follow_up",
    "role_indicators",
    "study_sessions",
]
