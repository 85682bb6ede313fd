"""Data quality audits of the source tables and of records excluded by the report's business rules."""

from rollcall.plans.quality.blind_spots import (
    hidden_staff_audit,
    hidden_track_activity,
    progress_omissions,
)
from rollcall.plans.quality.duplicates import (
    duplicate_account_groups,
    weekly_active_people,
)
from rollcall.plans.quality.lateness import late_arrival_profile, summary_restatement
from rollcall.plans.quality.links import orphan_key_audit
from rollcall.plans.quality.validation import activity_validation

__all__ = [
    "activity_validation",
    "duplicate_account_groups",
    "hidden_staff_audit",
    "hidden_track_activity",
    "late_arrival_profile",
    "orphan_key_audit",
    "progress_omissions",
    "summary_restatement",
    "weekly_active_people",
]
