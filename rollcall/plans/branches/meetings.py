"""Study time patterns and peak member concurrency per branch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    when,
)

from rollcall.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_to_date,
    to_local_seconds,
    next_midnight,
)
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import join_home_branch
from rollcall.operators.events import event_date, usable_events
from rollcall.operators.partitioning import repartition_by_user
from rollcall.operators.sessions import aggregate_slot_spans
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

# Midnight falls on a 15-minute boundary in every time zone, so a slot of this length never spans two days.
PRESENCE_SECONDS = 900


def meeting_time_profile(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count visits per branch, weekday (0 = Sunday) and hour. A visit is a clock hour in which a member was active."""
    school = School(spark, source)
    second_of_day = pmod(
        to_local_seconds(col("event_epoch"), settings.time_zone), DAY_SECONDS
    )
    visits = (
        usable_events(school, settings)
        .withColumns(
            {
                "day": event_date(settings),
                "hour_of_day": (second_of_day / HOUR_SECONDS).cast("int"),
            }
        )
        .select("user_id", "day", "hour_of_day")
        .distinct()
    )
    user_slots = (
        repartition_by_user(visits)
        .groupBy("user_id", (dayofweek("day") - 1).alias("weekday"), "hour_of_day")
        .count()
    )
    branch_window = Window.partitionBy("branch_id")
    return (
        join_home_branch(user_slots, school)
        .groupBy("branch_id", "weekday", "hour_of_day")
        .agg(F.sum("count").alias("visits"), count("*").alias("users"))
        .withColumn("branch_share", col("visits") / F.sum("visits").over(branch_window))
        .withColumn(
            "is_peak",
            row_number().over(
                branch_window.orderBy(desc("visits"), "weekday", "hour_of_day")
            )
            == 1,
        )
    )


def peak_concurrency(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute peak concurrent members per branch and day, for room and staff planning.

    A member is present for 15 minutes after each event, capped at midnight. Arrivals and departures are
    pre-aggregated per second, so the running total covers at most 86,401 rows a day even for the largest branch.
    """
    school = School(spark, source)
    concurrent_users = col("present")
    branch_day_window = Window.partitionBy("branch_id", "event_date").orderBy("epoch")
    return (
        join_home_branch(
            _presence_intervals(usable_events(school, settings), settings.time_zone),
            school,
        )
        .withColumn("change", explode(lit([1, -1])))
        .withColumn(
            "epoch", when(col("change") == 1, col("arrives")).otherwise(col("leaves"))
        )
        .filter(col("epoch").isNotNull())
        .groupBy("branch_id", "event_date", "epoch")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "present": F.sum("change").over(
                    branch_day_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "seconds": lead("epoch").over(branch_day_window) - col("epoch"),
            }
        )
        .groupBy("branch_id", "event_date", concurrent_users)
        .agg(F.min("epoch").alias("first_epoch"), F.sum("seconds").alias("seconds"))
        .groupBy("branch_id", "event_date")
        .agg(
            F.max(concurrent_users).alias("peak_users"),
            max_by("first_epoch", concurrent_users).alias("peak_epoch"),
            F.sum(concurrent_users * col("seconds")).alias("present_seconds"),
            sum_if(concurrent_users > 0, "seconds").alias("busy_seconds"),
        )
    )


def _presence_intervals(events: DataFrame, time_zone: str) -> DataFrame:
    """Return arrival and departure epochs per user and slot; each is null where presence continues across slots."""
    start = col("start_epoch")
    end = col("end_epoch")
    user_day_window = Window.partitionBy("user_id", "event_date").orderBy(start)
    overlaps_previous = start - lag(end).over(user_day_window) <= PRESENCE_SECONDS
    overlaps_next = lead(start).over(user_day_window) - end <= PRESENCE_SECONDS
    departure = least(end + PRESENCE_SECONDS, next_midnight(end, time_zone))
    return (
        aggregate_slot_spans(events, ["user_id"], PRESENCE_SECONDS)
        .repartition("user_id")
        .withColumn("event_date", epoch_to_date(start, time_zone))
        .select(
            "user_id",
            "event_date",
            when(overlaps_previous, None).otherwise(start).alias("arrives"),
            when(overlaps_next, None).otherwise(departure).alias("leaves"),
        )
    )
