"""The member-day fact table underlying all weekly report metrics, and its weekly rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rollcall.functions.dates import week_index
from rollcall.operators.attendance import join_members, named_top_lessons
from rollcall.operators.catalogue import join_branch_details
from rollcall.operators.roles import join_member_roles
from rollcall.periods import Period
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

FACT_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "email",
    "joined_date",
    "track",
    "lesson_date",
    "lesson_no",
    "branch_id",
    "branch_name",
    "role_id",
    "role_name",
)


def activity_fact(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each member's daily top lesson in the period, with member details, branch, track and highest role.

    Excluded tracks and unnumbered lessons are filtered out before the top lesson is selected.
    """
    school = School(spark, source)
    daily_lessons = join_members(named_top_lessons(school, settings), school, settings)
    daily_lessons = join_member_roles(daily_lessons, school, settings)
    return join_branch_details(daily_lessons, school, "branch_name").select(
        *FACT_COLUMNS
    )


def week_columns(period: Period) -> list[str]:
    """Return the column names used for the period's weeks in wide tables."""
    return [f"week_{idx:02d}" for idx in range(period.week_count)]


def weekly_max_lesson(daily_lessons: DataFrame, period: Period) -> DataFrame:
    """Pivot the highest lesson per user and track name into ``lead_in`` and week columns, null if inactive."""
    indexed_columns = enumerate(["lead_in", *week_columns(period)], start=-1)
    return (
        daily_lessons.withColumn("week_idx", week_index(col("lesson_date"), period))
        .groupBy("user_id", "track")
        .agg(
            *(
                expr(f"max(if(week_idx = {idx}, lesson_no, null)) AS {name}")
                for idx, name in indexed_columns
            )
        )
    )


def build_learner_weeks(school: School, settings: Settings) -> DataFrame:
    """Compute :func:`weekly_max_lesson` for every counted member and join the member details.

    The summary and progress tables both derive from this table, so a run that needs both reads the log once.
    """
    return join_members(
        weekly_max_lesson(named_top_lessons(school, settings), settings.period),
        school,
        settings,
    )
