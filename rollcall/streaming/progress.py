"""Streaming job that maintains each learner's progress per track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, collect_set, size, struct

from rollcall.functions.dates import week_start
from rollcall.operators.events import event_date, lesson_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.streaming.job import TableLayout, StreamJob


def stream_member_progress(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log through :class:`LearnerStandings` and return the result."""
    return LearnerStandings(spark, source, settings, folder).replay()


class LearnerStandings(StreamJob):
    """Maintain active weeks, the highest lesson and when it was reached, and the latest lesson per user and track.

    The state is one row per user and track. Only its set of active weeks grows, by at most one date per week.
    """

    layouts = {
        "learners": TableLayout(
            "user_id bigint, track_id bigint, first_epoch bigint, last_epoch bigint, active_weeks bigint, "
            "max_lesson int, reached_epoch bigint, last_lesson int, bucket int",
            partition_by=["bucket"],
            key=["user_id", "track_id"],
        )
    }

    def transform(self, stream_source: School) -> DataFrame:
        epoch = col("event_epoch")
        lesson_no = col("lesson_no")
        return (
            lesson_events(stream_source, self.settings)
            .groupBy("user_id", "track_id")
            .agg(
                F.min(epoch).alias("first_epoch"),
                F.max(epoch).alias("last_epoch"),
                size(collect_set(week_start(event_date(self.settings))))
                .cast("bigint")
                .alias("active_weeks"),
                F.max(lesson_no).alias("max_lesson"),
                F.min(struct(bitwise_not(lesson_no), epoch))["event_epoch"].alias(
                    "reached_epoch"
                ),
                F.max(struct(epoch, lesson_no))["lesson_no"].alias("last_lesson"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables["learners"].add(self.with_bucket(batch_df))

    def result(self) -> DataFrame:
        return self.tables["learners"].read().drop("bucket")
