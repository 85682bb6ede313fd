"""Backfill the key metrics of historical reports in a single pass over the activity log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from rollcall.functions.dates import week_index, week_start
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import join_members, named_top_lessons
from rollcall.operators.series import fit_trend
from rollcall.periods import WEEK, Period
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


def report_backfill(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    runs: int = 27,
) -> DataFrame:
    """Compute branch metrics for ``runs`` weekly reports up to the run date.

    The metrics are active members, member-tracks, member-weeks and trend slope.

    Report periods overlap, but member-day rows are not duplicated per report. A row increments the distinct
    member count only in reports that exclude the member's previous active day, so rows are aggregated
    by the range of reports they contribute to, and only those counts are exploded across reports.
    """
    school = School(spark, source)
    earliest_period = settings.on(settings.run_date - WEEK * (runs - 1)).period
    backfill_period = Period(
        earliest_period.first_day, settings.run_date, settings.time_zone
    )
    report_ranges = _compute_report_ranges(
        named_top_lessons(school, settings, backfill_period), earliest_period
    )
    # Join members last, because joining earlier would require another sort by date.
    day_counts = (
        join_members(report_ranges, school, settings)
        .groupBy("branch_id", *report_ranges.drop("user_id").columns)
        .count()
    )

    run = col("run")
    run_indices = sequence(
        greatest("first_run", lit(0)), least("last_run", lit(runs - 1))
    )
    counts_by_run = day_counts.withColumn("run", explode(run_indices)).withColumn(
        "week_idx", col("opens_week") - run
    )
    weekly_counts = [
        sum_if(col("week_idx") == idx, "count")
        for idx in range(earliest_period.week_count)
    ]
    reports = counts_by_run.groupBy(
        date_add(lit(earliest_period.last_day), run * 7).alias("run_date"), "branch_id"
    ).agg(
        sum_if(run > col("member_seen_until"), "count").alias("active_users"),
        sum_if(run > col("track_seen_until"), "count").alias("member_tracks"),
        array(*weekly_counts).alias("weekly_counts"),
    )
    report_weeks = reports.select(
        struct("run_date", "branch_id", "active_users", "member_tracks").alias(
            "report"
        ),
        posexplode("weekly_counts").alias("week_idx", "active_users"),
    )
    trends = fit_trend(
        report_weeks, ["report"], F.sum("active_users").alias("member_weeks")
    )
    return trends.select("report.*", "member_weeks", "slope")


def _compute_report_ranges(
    daily_lessons: DataFrame, earliest_period: Period
) -> DataFrame:
    """Compute the range of reports that each user-day contributes to, indexed from ``earliest_period``.

    A day falls in reports ``first_run`` through ``last_run``. Its member, or member-track pair, has already
    been counted in reports up to ``*_seen_until``. ``opens_week`` is the week index on the member's first
    active day of that week, and null otherwise.
    """
    lesson_date = col("lesson_date")
    member_window = Window.partitionBy("user_id").orderBy(lesson_date)
    track_window = Window.partitionBy("user_id", "track").orderBy(lesson_date)
    is_same_week = (
        lag(lesson_date).over(member_window) >= week_start(lesson_date)
    ).eqNullSafe(True)
    track_seen_until = lag("last_run", default=-1).over(track_window)
    return (
        daily_lessons.withColumns(
            {
                "first_run": ceil(
                    datediff(lesson_date, lit(earliest_period.last_day)) / 7
                ).cast("int"),
                "last_run": floor(
                    datediff(lesson_date, lit(earliest_period.first_day)) / 7
                ).cast("int"),
            }
        )
        .filter(col("first_run") <= col("last_run"))
        .select(
            "user_id",
            "first_run",
            "last_run",
            lag("last_run", default=-1).over(member_window).alias("member_seen_until"),
            when(~is_same_week, week_index(lesson_date, earliest_period)).alias(
                "opens_week"
            ),
            when(col("track").isNull(), col("last_run"))
            .otherwise(track_seen_until)
            .alias("track_seen_until"),
        )
    )
