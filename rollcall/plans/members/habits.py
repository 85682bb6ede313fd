"""Weekly attendance streaks and study sessions per user."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lag,
    max_by,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from rollcall.operators.attendance import active_weeks
from rollcall.operators.events import usable_events
from rollcall.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize,
    is_session_start,
    time_slot,
)
from rollcall.periods import WEEK
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


def attendance_streaks(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each user's streaks of consecutive active weeks, including the longest gap and the current streak.

    A streak is current if it includes this week or the previous one, since this week is still incomplete.
    """
    week = col("week")
    streak_length = col("length")
    user_window = Window.partitionBy("user_id").orderBy(week)
    streaks = (
        active_weeks(usable_events(School(spark, source), settings), settings)
        .withColumns(
            {
                "streak": week - row_number().over(user_window),
                "pause": week - lag(week).over(user_window) - 1,
            }
        )
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("length"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.max("pause").alias("pause"),
        )
    )
    is_current = col("last_week") >= settings.current_week - WEEK
    return streaks.groupBy("user_id").agg(
        F.sum(streak_length).alias("active_weeks"),
        count("*").alias("streaks"),
        F.max(streak_length).alias("longest_streak"),
        F.min(struct(-streak_length, "first_week"))["first_week"].alias(
            "longest_start"
        ),
        zeroifnull(F.max("pause")).cast("bigint").alias("longest_pause"),
        F.max(when(is_current, streak_length).otherwise(0)).alias("current_streak"),
    )


def study_sessions(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return each user's sessions with start and end times and distinct event, track and page counts.

    A session ends after more than ``gap_seconds`` of inactivity.

    The log is scanned once and pre-aggregated to one row per user and time slot before partitioning by user.
    Even for a heavily skewed account, the data per task is bounded by the number of slots and the catalogue size.
    """
    slots = sessionize(
        _aggregate_time_slots(
            usable_events(School(spark, source), settings), gap_seconds
        ),
        ["user_id"],
        gap_seconds,
    )
    session_window = Window.partitionBy("user_id", "session_no")

    def count_distinct_ids(array_col: str) -> Column:
        return size(
            array_compact(
                array_distinct(flatten(collect_list(array_col).over(session_window)))
            )
        ).cast("bigint")

    # Every slot carries the session-level aggregates, so keep only the first slot of each session.
    return (
        slots.select(
            "user_id",
            "session_no",
            "start_epoch",
            F.max("end_epoch").over(session_window).alias("end_epoch"),
            F.sum("events").over(session_window).alias("events"),
            count_distinct_ids("tracks").alias("track_count"),
            count_distinct_ids("pages").alias("page_count"),
            "first_lesson_id",
            max_by("last_lesson_id", "start_epoch")
            .over(session_window)
            .alias("last_lesson_id"),
            "pause",
        )
        .filter(is_session_start(gap_seconds))
        .withColumnRenamed("pause", "pause_seconds")
    )


def _aggregate_time_slots(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Aggregate events per user and time slot, deduplicating on epoch second, page and track."""
    distinct_events = col("distinct")
    start_epoch = col("start_epoch")
    first_events = F.filter(
        distinct_events, lambda event: event["event_epoch"] == start_epoch
    )
    return (
        events.groupBy("user_id", time_slot(slot_seconds))
        .agg(
            collect_set(struct("event_epoch", "lesson_id", "track_id")).alias(
                "distinct"
            )
        )
        .withColumn("start_epoch", array_min(distinct_events["event_epoch"]))
        .select(
            "user_id",
            start_epoch,
            array_max(distinct_events["event_epoch"]).alias("end_epoch"),
            size(distinct_events).alias("events"),
            array_distinct(distinct_events["track_id"]).alias("tracks"),
            array_distinct(distinct_events["lesson_id"]).alias("pages"),
            array_min(first_events["lesson_id"]).alias("first_lesson_id"),
            array_max(distinct_events)["lesson_id"].alias("last_lesson_id"),
        )
    )
