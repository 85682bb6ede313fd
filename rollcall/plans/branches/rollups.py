"""Report counts rolled up by organisation level, and the underlying attendance distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    percentile,
    when,
)

from rollcall.functions.dates import week_index
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import join_members, named_top_lessons
from rollcall.operators.catalogue import join_branch_details
from rollcall.operators.series import WHOLE_PERIOD, explode_levels
from rollcall.plans.reports.summary import expand_to_series
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


def organisation_rollup(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact active member and member-day counts per series at school, branch type and branch level.

    ``week_idx`` -1 is the whole period, including the lead-in. Each member belongs to one branch, so members
    are deduplicated only once, at branch level; higher levels sum those counts.
    """
    school = School(spark, source)
    week = col("week_idx")
    week_buckets = when(week >= 0, array(week, lit(WHOLE_PERIOD))).otherwise(
        lit([WHOLE_PERIOD])
    )
    track_weeks = (
        named_top_lessons(school, settings)
        .groupBy(
            "user_id",
            "track",
            week_index(col("lesson_date"), settings.period).alias("week_idx"),
        )
        .agg(count("*").alias("member_days"))
    )
    keys = ["is_total", "series", "week_idx"]
    member_days = F.sum("member_days").alias("member_days")
    by_user = (
        expand_to_series(track_weeks)
        .withColumn("week_idx", explode(week_buckets))
        .groupBy("user_id", *keys)
    )
    branch_counts = (
        join_members(by_user.agg(member_days), school, settings)
        .groupBy("branch_id", *keys)
        .agg(count("*").alias("active_users"), member_days)
    )
    return (
        explode_levels(
            join_branch_details(branch_counts, school, "type_id"),
            type="type_id",
            branch="branch_id",
        )
        .groupBy("level", "unit_id", *keys)
        .agg(F.sum("active_users").alias("active_users"), member_days)
    )


def attendance_distribution(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a histogram of learners by weeks attended per branch and track name, excluding the period's lead-in."""
    school = School(spark, source)
    period = settings.period.without_lead_in()
    learners = (
        named_top_lessons(school, settings, period)
        .filter(col("track").isNotNull())
        .groupBy("user_id", "track")
        .agg(count_distinct(week_index(col("lesson_date"), period)).alias("weeks"))
    )
    histogram = [
        sum_if(col("weeks") == weeks, "count")
        for weeks in range(1, period.week_count + 1)
    ]
    return (
        join_members(learners, school, settings)
        .groupBy("branch_id", "track", "weeks")
        .count()
        .groupBy("branch_id", "track")
        .agg(
            F.sum("count").alias("learners"),
            array(*histogram).alias("histogram"),
            (F.sum(col("weeks") * col("count")) / F.sum("count")).alias("mean_weeks"),
            percentile("weeks", 0.5, col("count")).alias("median_weeks"),
        )
    )
