"""Staffing ratios, staff activity and mentor coverage per branch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    exists,
    explode,
    struct,
    try_divide,
    when,
)

from rollcall.functions.dates import week_start
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import (
    aggregate_day_segments,
    join_home_branch,
    join_members,
    member_weeks,
)
from rollcall.operators.catalogue import join_track_names
from rollcall.operators.events import report_events, usable_events
from rollcall.operators.roles import is_staff, join_member_roles
from rollcall.operators.series import densify_weeks
from rollcall.periods import WEEK
from rollcall.plans.warehouse.role_spans import role_history
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize


def staff_participant_ratio(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count active staff and participants per branch and week to identify understaffing."""
    school = School(spark, source)
    counts = (
        join_member_roles(member_weeks(school, settings), school, settings)
        .groupBy("branch_id", "week_start")
        .agg(
            count_if(is_staff(settings)).alias("staff_users"),
            count_if(~is_staff(settings)).alias("participant_users"),
        )
    )
    staff = col("staff_users")
    participants = col("participant_users")
    return densify_weeks(counts, ["branch_id"], settings.period).select(
        *counts.columns,
        try_divide(participants, staff).alias("participants_per_staff"),
        ((participants > 0) & (staff == 0)).alias("unstaffed"),
    )


def staff_activity_as_of(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare weekly staff activity by role at event time with activity by current role, which the report uses.

    A user's highest role never decreases, so they have at most one validity interval per staff role. These are
    collected into one row per user, which reduces the as-of lookup to an equi-join with the user's daily activity.
    """
    school = School(spark, source)
    epoch = col("event_epoch")
    staff_spans = materialize(
        role_history(spark, source, settings)
        .filter("is_staff")
        .fillna({"valid_to": settings.history.end_epoch})
        .groupBy("user_id")
        .agg(collect_list(struct("valid_from", "valid_to")).alias("spans"))
    )
    was_staff = exists(
        "spans", lambda span: (span["valid_from"] <= epoch) & (epoch < span["valid_to"])
    )
    boundaries = explode(concat("spans.valid_from", "spans.valid_to")).alias("cut")
    user_weeks = (
        aggregate_day_segments(
            usable_events(school, settings),
            staff_spans.select("user_id", boundaries),
            settings,
        )
        .join(staff_spans, "user_id", "left")
        .groupBy("user_id", week_start(col("day")).alias("week_start"))
        .agg(sum_if(was_staff, "records").alias("staff_events"))
    )
    return (
        join_member_roles(join_home_branch(user_weeks, school), school, settings)
        .groupBy("branch_id", "week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(is_staff(settings)).alias("staff_now"),
            count_if(col("staff_events") > 0).alias("staff_then"),
            F.sum("staff_events").alias("staff_then_events"),
        )
    )


def mentor_coverage(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count participants and the staff able to mentor them per branch, track and lesson, for meeting planning.

    Only members active this week or last are included. In each track they opened in those weeks, participants
    are counted at their highest lesson of the period. Staff can mentor in any track up to the highest lesson
    they have ever opened in it.
    """
    school = School(spark, source)
    last_week = settings.current_week - WEEK
    period_lesson = when(
        col("lesson_date") >= settings.period.first_day, col("lesson_no")
    )
    learners = (
        join_track_names(report_events(school, settings, settings.history), school)
        .groupBy("user_id", "track")
        .agg(
            F.max("lesson_no").alias("reach"),
            F.max(period_lesson).alias("at"),
            F.max("lesson_date").alias("last_date"),
        )
        .withColumn("last_seen", F.max("last_date").over(Window.partitionBy("user_id")))
        .filter(col("track").isNotNull() & (col("last_seen") >= last_week))
    )
    lesson_desc_window = Window.partitionBy("branch_id", "track").orderBy(
        desc("lesson_no")
    )
    return (
        join_member_roles(join_members(learners, school, settings), school, settings)
        .withColumn(
            "lesson_no", when(is_staff(settings), col("reach")).otherwise(col("at"))
        )
        .filter(col("lesson_no").isNotNull())
        .groupBy("branch_id", "track", "lesson_no")
        .agg(
            count_if(~is_staff(settings) & (col("last_date") >= last_week)).alias(
                "participants"
            ),
            count_if(is_staff(settings)).alias("helpers"),
        )
        .withColumn("helpers", F.sum("helpers").over(lesson_desc_window))
        .filter(col("participants") > 0)
    )
