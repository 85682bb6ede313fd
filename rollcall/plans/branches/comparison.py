"""Compare each branch's weekly activity with other branches and with its own recent history.

The window functions here operate on one row per branch and week, not on member-level rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    lag,
    lit,
    rank,
    transform,
    try_divide,
    when,
)

from rollcall.functions.stats import array_median
from rollcall.operators.attendance import branch_week_counts
from rollcall.operators.catalogue import join_branch_details
from rollcall.operators.series import densify_weeks
from rollcall.periods import DAY, WEEK, Period
from rollcall.plans.reports.weekly_active import weekly_active_users
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

BASELINE_WEEKS = 8
ANOMALY_SPREAD_MULTIPLIER = 3


def branch_weekly_ranking(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each branch's weekly change in active users, four-week average, school share and rank within its type."""
    totals = join_branch_details(
        weekly_active_users(spark, source, settings), School(spark, source), "type_id"
    )
    active_users = col("active_users")
    branch_window = Window.partitionBy("branch_id").orderBy("week_start")
    return totals.select(
        "branch_id",
        "week_start",
        "type_id",
        active_users,
        (active_users - lag(active_users).over(branch_window)).alias("week_change"),
        avg(active_users).over(branch_window.rowsBetween(-3, 0)).alias("avg_4_weeks"),
        try_divide(
            active_users, F.sum(active_users).over(Window.partitionBy("week_start"))
        ).alias("school_share"),
        rank()
        .over(Window.partitionBy("week_start", "type_id").orderBy(active_users.desc()))
        .alias("type_rank"),
    )


def branch_week_anomalies(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    weeks: int = 33,
) -> DataFrame:
    """Flag each of the last ``weeks`` completed weeks as a ``drop``, a ``spike`` or ``normal`` for its branch.

    ``baseline`` is the median of the preceding eight weeks and ``spread`` is their median absolute deviation,
    with a minimum of 1. Unlike mean and variance, these are robust to outliers such as a single holiday.
    """
    first_scored_week = settings.current_week - WEEK * weeks
    period = Period(
        first_scored_week - WEEK * BASELINE_WEEKS,
        settings.current_week - DAY,
        settings.time_zone,
    )
    baseline_window = (
        Window.partitionBy("branch_id")
        .orderBy("week_idx")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    delta = col("active_users") - col("baseline")
    threshold = ANOMALY_SPREAD_MULTIPLIER * col("spread")
    return (
        densify_weeks(
            branch_week_counts(School(spark, source), settings), ["branch_id"], period
        )
        .withColumn("recent", collect_list("active_users").over(baseline_window))
        .filter(col("week_idx") >= BASELINE_WEEKS)
        .withColumn("baseline", array_median(col("recent")))
        .withColumn(
            "distances",
            transform("recent", lambda user_count: F.abs(user_count - col("baseline"))),
        )
        .withColumn("spread", greatest(array_median(col("distances")), lit(1.0)))
        .withColumn(
            "flag",
            when(delta < -threshold, "drop")
            .when(delta > threshold, "spike")
            .otherwise("normal"),
        )
        .select("branch_id", "week_start", "active_users", "baseline", "spread", "flag")
    )
