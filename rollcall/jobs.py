"""Registry of batch and streaming jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollcall import streaming
from rollcall.plans import (
    branches,
    curriculum,
    delivery,
    estimates,
    members,
    models,
    quality,
    reports,
    warehouse,
)
from rollcall.sources.directory import directory_json_load
from rollcall.streaming.alerts import InactivityAlerts
from rollcall.streaming.attendance import DailyTopLessons, WeeklyActiveMembers
from rollcall.streaming.ingest import ActivityIngest
from rollcall.streaming.job import StreamJob
from rollcall.streaming.progress import LearnerStandings
from rollcall.streaming.role_activation import RoleActivation
from rollcall.streaming.sessions import TrackSessions

_JOB_MODULES = (
    reports,
    delivery,
    warehouse,
    quality,
    branches,
    members,
    curriculum,
    estimates,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    **{
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    },
    "directory_json_load": directory_json_load,
}

STREAMS: dict[str, type[StreamJob]] = {
    "activity_ingest": ActivityIngest,
    "daily_top_lesson": DailyTopLessons,
    "inactivity_alerts": InactivityAlerts,
    "member_progress": LearnerStandings,
    "role_activation": RoleActivation,
    "study_sessions": TrackSessions,
    "weekly_active": WeeklyActiveMembers,
}
