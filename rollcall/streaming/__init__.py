"""Structured Streaming jobs that incrementally update tables as events arrive.

Events can arrive weeks late and must not be dropped, so no job uses a watermark. Final table contents are
independent of arrival order, micro-batch boundaries and restarts. Each job is a :class:`StreamJob`;
the ``stream_*`` functions replay a stored log through a job and return its result.
"""

from rollcall.streaming.alerts import stream_inactivity_alerts
from rollcall.streaming.attendance import stream_daily_top_lesson, stream_weekly_active
from rollcall.streaming.ingest import stream_activity_ingest
from rollcall.streaming.progress import stream_member_progress
from rollcall.streaming.role_activation import stream_role_activation
from rollcall.streaming.sessions import stream_study_sessions

__all__ = [
    "stream_activity_ingest",
    "stream_daily_top_lesson",
    "stream_inactivity_alerts",
    "stream_member_progress",
    "stream_role_activation",
    "stream_study_sessions",
    "stream_weekly_active",
]
