"""Rosters of all members, including those excluded from the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollcall.functions.dates import cohort_label
from rollcall.functions.text import full_name
from rollcall.operators.attendance import joined_date
from rollcall.operators.catalogue import join_branch_details
from rollcall.operators.events import event_date, usable_events
from rollcall.operators.roles import join_member_roles, staff_flag
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


def member_roster(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every member with display name, enrolment month, branch, staff flag and last active date in any track."""
    school = School(spark, source)
    last_events = (
        usable_events(school, settings)
        .groupBy("user_id")
        .agg(F.max("event_epoch").alias("event_epoch"))
    )
    members = join_member_roles(
        school.table("members").join(last_events, "user_id", "left"), school, settings
    )
    return join_branch_details(members, school, "branch_name").select(
        "user_id",
        full_name(col("first_name"), col("last_name")).alias("full_name"),
        "email",
        cohort_label(joined_date(settings)).alias("joined"),
        "branch_id",
        "branch_name",
        staff_flag(settings),
        event_date(settings).alias("last_active"),
    )


def role_indicators(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    role_names: Sequence[str] = ("teacher", "mentor", "manager", "student", "graduate"),
) -> DataFrame:
    """Return every member's highest role, an ``is_<role>`` flag for each of ``role_names`` and the staff flag."""
    school = School(spark, source)
    flags = (
        col("role_name").eqNullSafe(name).alias(f"is_{name}") for name in role_names
    )
    members = join_member_roles(school.table("members"), school, settings)
    return members.select(
        "user_id", "role_id", "role_name", *flags, staff_flag(settings)
    )
