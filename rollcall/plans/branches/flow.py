"""Member acquisition, retention, churn and reactivation over each branch's full history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import active_days, active_weeks, join_home_branch
from rollcall.operators.events import usable_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

ROLLING_DAYS = (1, 7, 28)


def weekly_member_flow(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new, retained and returned members per branch and week, plus those who lapsed since the previous week."""
    school = School(spark, source)
    week = col("week")
    user_window = Window.partitionBy("user_id").orderBy(week)
    prev_week = lag(week).over(user_window)
    next_week = lead(week).over(user_window)
    user_weeks = active_weeks(usable_events(school, settings), settings).withColumns(
        {
            "arrival": when(prev_week.isNull(), "new")
            .when(prev_week == week - 1, "retained")
            .otherwise("returned"),
            "lapses": ~next_week.eqNullSafe(week + 1),
        }
    )
    # Count members in their active week, and again as lapsed in the next week if they are inactive then.
    lapsed_week = when(col("lapses"), date_add("week_start", 7))
    status_entries = array(
        struct("week_start", col("arrival").alias("kind")),
        struct(lapsed_week.alias("week_start"), lit("lapsed").alias("kind")),
    )
    kinds = ("new", "retained", "returned", "lapsed")
    return (
        join_home_branch(user_weeks, school)
        .groupBy("branch_id", "week_start", "arrival", "lapses")
        .count()
        .select("branch_id", "count", inline(status_entries))
        .filter(col("week_start") <= settings.current_week)
        .groupBy("branch_id", "week_start")
        .agg(
            sum_if(col("kind") != "lapsed", "count").alias("active_users"),
            *(
                sum_if(col("kind") == kind, "count").alias(f"{kind}_users")
                for kind in kinds
            ),
        )
    )


def rolling_active_members(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day distinct active member counts per branch and day.

    Each active day covers the interval up to the member's next one, so no member is counted twice and no
    distinct count is needed. Intervals with the same start and length are aggregated before being exploded.
    """
    school, day = School(spark, source), col("day")
    next_active_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    days_through_run_date = datediff(lit(settings.run_date), day) + 1
    user_days = active_days(usable_events(school, settings), settings).withColumn(
        "reach",
        least(
            datediff(next_active_day, day),
            days_through_run_date,
            lit(max(ROLLING_DAYS)),
        ),
    )
    return (
        join_home_branch(user_days, school)
        .groupBy("branch_id", "day", "reach")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy("branch_id", date_add(day, col("age")).alias("as_of"))
        .agg(
            *(
                sum_if(col("age") < days, "count").alias(f"active_{days}")
                for days in ROLLING_DAYS
            )
        )
        .withColumn("stickiness", col("active_7") / col("active_28"))
    )
