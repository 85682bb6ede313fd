"""Audits of members and activity that the report's business rules exclude or misclassify."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    size,
    sort_array,
    when,
)

from rollcall.functions.dates import week_start
from rollcall.operators.attendance import (
    join_members,
    named_top_lessons,
    aggregate_track_days,
    is_daily_top_lesson,
)
from rollcall.operators.catalogue import join_track_names
from rollcall.operators.events import report_events
from rollcall.operators.roles import is_staff, join_role_names, ranked_assignments
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

# Member columns required by the progress table, keyed by the label reported when they are null.
_REQUIRED_MEMBER_FIELDS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "email": "email",
    "joined": "joined_date",
}


def progress_omissions(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return members counted in the summary but fully or partly omitted from the progress table.

    ``missing`` lists the null fields that need to be fixed.
    """
    school = School(spark, source)
    day_counts = (
        named_top_lessons(school, settings)
        .groupBy("user_id")
        .agg(
            count("*").alias("active_days"),
            count_if(col("track").isNull()).alias("unnamed_days"),
        )
    )
    null_field_labels = [
        when(col(column).isNull(), label)
        for label, column in _REQUIRED_MEMBER_FIELDS.items()
    ]
    omitted_days = when(
        coalesce(*null_field_labels).isNotNull(), col("active_days")
    ).otherwise(col("unnamed_days"))
    missing_fields = array_compact(
        array(*null_field_labels, when(col("unnamed_days") > 0, "track"))
    )
    return (
        join_members(day_counts, school, settings)
        .select(
            "user_id",
            "branch_id",
            "active_days",
            omitted_days.alias("omitted_days"),
            missing_fields.alias("missing"),
        )
        .filter(col("omitted_days") > 0)
    )


def hidden_staff_audit(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return staff who are reported as participants because a non-staff role with a higher id takes precedence."""
    school = School(spark, source)
    is_staff_role = is_staff(settings)
    staff_users = (
        join_role_names(ranked_assignments(school, settings), school)
        .groupBy("user_id")
        .agg(
            F.max("role_id").alias("role_id"),
            sort_array(collect_set(when(is_staff_role, col("role_name")))).alias(
                "staff_roles"
            ),
            F.min(when(is_staff_role, col("modified_epoch"))).alias("staff_since"),
        )
        .filter(size("staff_roles") > 0)
    )
    return (
        join_role_names(staff_users, school)
        .filter(~is_staff_role)
        .join(school.table("members"), "user_id")
        .withColumnsRenamed({"role_id": "top_role_id", "role_name": "top_role_name"})
        .select(
            "user_id",
            "branch_id",
            "top_role_id",
            "top_role_name",
            "staff_roles",
            "staff_since",
        )
    )


def hidden_track_activity(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the undercount in each track's weekly members caused by keeping only one lesson per member and day."""
    school = School(spark, source)
    track_days = aggregate_track_days(
        report_events(school, settings, settings.period.without_lead_in())
    ).withColumn("wins", is_daily_top_lesson())
    # The weekday bitmask deduplicates days across tracks that share a name. At most one has the day's top lesson.
    active_days = bit_count(bit_or(expr("shiftleft(1, weekday(lesson_date))")))
    reported_days = count_if("wins")
    # The rows are still sorted by user here, so the join does not need to copy them.
    return (
        join_track_names(join_members(track_days, school, settings), school)
        .filter(col("track").isNotNull())
        .groupBy(
            "user_id",
            "branch_id",
            "track",
            week_start(col("lesson_date")).alias("week_start"),
        )
        .agg(
            (reported_days > 0).alias("reported"),
            (active_days - reported_days).alias("hidden_days"),
        )
        .groupBy("branch_id", "track", "week_start")
        .agg(
            count("*").alias("all_users"),
            count_if("reported").alias("reported_users"),
            count_if(~col("reported")).alias("hidden_users"),
            F.sum("hidden_days").alias("hidden_days"),
        )
    )
