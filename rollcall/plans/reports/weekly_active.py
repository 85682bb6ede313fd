"""Weekly active member totals per branch, for any period and time zone.

Totals don't depend on the daily top lesson, so these jobs skip that selection and the sort it requires.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add

from rollcall.functions.dates import week_label, week_start
from rollcall.operators.attendance import active_days, join_members, member_weeks
from rollcall.operators.events import report_events
from rollcall.operators.series import densify_weeks
from rollcall.periods import Period, year_period
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


def weekly_active_users(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    period: Period | None = None,
) -> DataFrame:
    """Count distinct active members per branch and week, filling inactive weeks with 0.

    ``period`` defaults to the report period.
    """
    period = period or settings.period
    counts = (
        member_weeks(School(spark, source), settings, period)
        .groupBy("branch_id", "week_start")
        .agg(count("*").alias("active_users"))
    )
    return densify_weeks(counts, ["branch_id"], period).select(
        "branch_id",
        "week_idx",
        "week_start",
        date_add("week_start", 6).alias("week_end"),
        week_label(col("week_start")).alias("week_label"),
        "active_users",
    )


def year_weekly_active(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Count weekly active members over full calendar years, defaulting to the run year and the previous year."""
    first_year, last_year = years or (
        settings.run_date.year - 1,
        settings.run_date.year,
    )
    return weekly_active_users(
        spark, source, settings, year_period(first_year, last_year, settings.time_zone)
    )


def local_time_weekly_active(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    time_zone: str = "Europe/Athens",
) -> DataFrame:
    """Count weekly active members and member-days, using DST-aware midnight boundaries in ``time_zone``."""
    school = School(spark, source)
    local_settings = replace(settings, time_zone=time_zone)
    days_per_week = (
        active_days(report_events(school, local_settings), local_settings)
        .groupBy("user_id", week_start(col("day")).alias("week_start"))
        .count()
    )
    counts = (
        join_members(days_per_week, school, local_settings)
        .groupBy("branch_id", "week_start")
        .agg(count("*").alias("active_users"), F.sum("count").alias("member_days"))
    )
    return densify_weeks(counts, ["branch_id"], local_settings.period).drop("week_idx")
