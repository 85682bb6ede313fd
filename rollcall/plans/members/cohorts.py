"""Activation and retention metrics for monthly enrolment cohorts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    struct,
    trunc,
    zeroifnull,
)

from rollcall.functions.dates import WEEK_SECONDS, cohort_label, in_period
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import (
    active_days,
    aggregate_day_segments,
    joined_date,
)
from rollcall.operators.events import filter_period
from rollcall.operators.partitioning import repartition_by_user
from rollcall.operators.quantiles import (
    percentile_rank,
    upper_median_rank,
    values_at_ranks,
)
from rollcall.periods import Period
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

# The first day of the lesson log. The first weeks of members who joined earlier were not recorded.
LOG_START = date(2023, 9, 3)
RETURN_WINDOW_DAYS = 14


def cohort_retention(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    since: date = LOG_START,
) -> DataFrame:
    """Compute weekly retention per enrolment month, counting weeks from each member's join date.

    Only a member's completed weeks are included, so recent joiners don't bias retention downward.
    """
    school = School(spark, source)
    period = Period(since, settings.run_date, settings.time_zone)
    days_enrolled = datediff(lit(settings.run_date), "joined_date") + 1
    new_members = _get_new_members(school, settings, period).withColumn(
        "weeks_observed", (days_enrolled / 7).cast("int")
    )
    observed_counts = (
        new_members.filter(col("weeks_observed") > 0)
        .groupBy("cohort_month", "weeks_observed")
        .count()
        .withColumn("week_no", explode(sequence(lit(0), col("weeks_observed") - 1)))
        .groupBy("cohort_month", "week_no")
        .agg(F.sum("count").alias("observed_users"))
    )
    active_counts = (
        active_days(filter_period(school.table("activity"), period), settings)
        .join(new_members, "user_id")
        .withColumn("week_no", floor(datediff("day", "joined_date") / 7).cast("int"))
        .filter(col("week_no").between(0, col("weeks_observed") - 1))
        .groupBy("cohort_month", "week_no")
        .agg(count_distinct("user_id").alias("active_users"))
    )
    active_users = zeroifnull("active_users")
    return observed_counts.join(
        active_counts, ["cohort_month", "week_no"], "left"
    ).select(
        "cohort_month",
        cohort_label(col("cohort_month")).alias("cohort"),
        "week_no",
        "observed_users",
        active_users.alias("active_users"),
        (active_users / col("observed_users")).alias("retention"),
    )


def enrolment_activation(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    since: date = LOG_START,
) -> DataFrame:
    """Compute activation counts, time to activation and two-week return counts per branch and enrolment month.

    Activation is a member's first event at or after their join timestamp. ``median_wait`` is exact.
    """
    school = School(spark, source)
    period = Period(since, settings.run_date, settings.time_zone)
    new_members = _get_new_members(school, settings, period)
    wait_seconds = col("wait")
    wait_histogram = materialize(
        new_members.join(
            _get_first_activity(
                filter_period(school.table("activity"), period), new_members, settings
            ),
            "user_id",
            "left",
        )
        .groupBy(
            "branch_id",
            "cohort_month",
            (col("start_epoch") - col("joined_epoch")).alias("wait"),
            "returned",
        )
        .count()
    ).withColumn("intake", struct("branch_id", "cohort_month"))
    aggregates = {
        "joined_users": F.sum("count"),
        "started_users": sum_if(wait_seconds.isNotNull(), "count"),
        "started_in_week": sum_if(wait_seconds < WEEK_SECONDS, "count"),
        "returned_users": sum_if(col("returned"), "count"),
    }
    median_ranks = {"lower": percentile_rank(50), "upper": upper_median_rank()}
    return (
        wait_histogram.groupBy("intake")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .join(
            values_at_ranks(
                wait_histogram.filter(wait_seconds.isNotNull()),
                ["intake"],
                "wait",
                median_ranks,
            ),
            "intake",
            "left",
        )
        .select(
            "intake.*",
            *aggregates,
            ((col("lower") + col("upper")) / 2).alias("median_wait")
        )
    )


def _get_new_members(school: School, settings: Settings, period: Period) -> DataFrame:
    return (
        school.table("members")
        .filter(in_period(col("joined_epoch"), period))
        .select(
            "user_id",
            "branch_id",
            "joined_epoch",
            joined_date(settings).alias("joined_date"),
        )
        .withColumn("cohort_month", trunc("joined_date", "month"))
    )


def _get_first_activity(
    events: DataFrame, new_members: DataFrame, settings: Settings
) -> DataFrame:
    """Return each activated member's ``start_epoch`` and whether they ``returned`` within ``RETURN_WINDOW_DAYS``."""
    enrolment_times = new_members.select("user_id", col("joined_epoch").alias("cut"))
    return (
        repartition_by_user(aggregate_day_segments(events, enrolment_times, settings))
        .join(enrolment_times, "user_id")
        .filter(col("event_epoch") >= col("cut"))
        .withColumn("start_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("user_id")
        .agg(
            F.min("event_epoch").alias("start_epoch"),
            bool_or(datediff("day", "start_day").between(1, RETURN_WINDOW_DAYS)).alias(
                "returned"
            ),
        )
    )
