"""Streaming jobs that maintain the weekly report's attendance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, struct

from rollcall.functions.dates import week_label, week_start
from rollcall.operators.attendance import join_members
from rollcall.operators.catalogue import join_track_names
from rollcall.operators.events import report_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import cached
from rollcall.streaming.job import TableLayout, StreamJob


def stream_daily_top_lesson(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log through :class:`DailyTopLessons` and return the result."""
    return DailyTopLessons(spark, source, settings, folder).replay()


def stream_weekly_active(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log through :class:`WeeklyActiveMembers` and return the result."""
    return WeeklyActiveMembers(spark, source, settings, folder).replay()


class DailyTopLessons(StreamJob):
    """Maintain each member's highest lesson per day of the reporting period. Late events update earlier days.

    The state is one small row per user and day in the period. Only changed rows are joined to members.
    """

    layouts = {
        "days": TableLayout(
            "user_id bigint, lesson_date date, branch_id bigint, track_id bigint, track string, lesson_no int, "
            "last_epoch bigint, week_start date",
            partition_by=["week_start"],
            key=["user_id", "lesson_date"],
        )
    }

    def transform(self, stream_source: School) -> DataFrame:
        sort_key = struct(
            bitwise_not("lesson_no").alias("rank"), "track_id", "lesson_no"
        )
        return (
            report_events(stream_source, self.settings)
            .groupBy("user_id", "lesson_date")
            .agg(F.min(sort_key).alias("top"), F.max("event_epoch").alias("last_epoch"))
            .select(
                "user_id", "lesson_date", "top.track_id", "top.lesson_no", "last_epoch"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_track_names(
            join_members(batch_df, self.school, self.settings), self.school
        )
        self.tables["days"].add(
            enriched_df.withColumn("week_start", week_start(col("lesson_date")))
        )

    def result(self) -> DataFrame:
        return self.tables["days"].read().drop("week_start")


class WeeklyActiveMembers(StreamJob):
    """Maintain an exact count of active members per branch and week of the reporting period.

    Each (user, week) pair is stored once, and each batch appends count increments for its new pairs.
    Both writes are idempotent and counts are written first, so a partially applied batch finds the same pairs on retry.
    """

    layouts = {
        "seen": TableLayout(
            "user_id bigint, week_start date, bucket int",
            partition_by=["week_start", "bucket"],
        ),
        "counts": TableLayout(
            "branch_id bigint, newcomers bigint, week_start date",
            partition_by=["week_start"],
        ),
    }

    def transform(self, stream_source: School) -> DataFrame:
        events = report_events(
            stream_source, self.settings, self.settings.period.without_lead_in()
        )
        return events.select(
            "user_id", week_start(col("lesson_date")).alias("week_start")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = self.tables["seen"]
        counts_table = self.tables["counts"]
        with cached(self.with_bucket(batch_df.distinct())) as user_weeks, cached(
            seen_table.unseen(user_weeks)
        ) as new_df:
            members = join_members(new_df, self.school, self.settings)
            counts_table.add(
                members.groupBy("branch_id", "week_start").agg(
                    count("*").alias("newcomers")
                ),
                batch_id,
            )
            seen_table.add(new_df, batch_id)

    def result(self) -> DataFrame:
        label = week_label(col("week_start")).alias("week_label")
        counts = self.tables["counts"].read()
        return counts.groupBy("branch_id", "week_start", label).agg(
            F.sum("newcomers").alias("active_users")
        )
