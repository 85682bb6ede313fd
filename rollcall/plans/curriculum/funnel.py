"""Lesson drop-off and pacing metrics for each track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, when

from rollcall.functions.dates import WEEK_SECONDS
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import distinct_per_user
from rollcall.operators.events import lesson_events
from rollcall.operators.quantiles import percentile_rank, values_at_ranks
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

_LEARNER_KEY = ["user_id", "track_id"]
_LESSON_KEY = ["track_id", "lesson_no"]


def lesson_funnel(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the learners who opened, reached or passed, skipped, or stopped at each lesson of each track."""
    lesson_no = col("lesson_no")
    reached_users = col("reached_users")
    events = lesson_events(School(spark, source), settings)
    track_window = Window.partitionBy("track_id")
    return (
        distinct_per_user(events, lesson_no, "lesson_no", ["track_id"])
        .withColumn(
            "stops_here",
            lesson_no == F.max(lesson_no).over(Window.partitionBy(*_LEARNER_KEY)),
        )
        .groupBy(*_LESSON_KEY)
        .agg(
            count("*").alias("opened_users"),
            count_if("stops_here").alias("stopped_users"),
        )
        .withColumn(
            "reached_users",
            F.sum("stopped_users").over(track_window.orderBy(lesson_no.desc())),
        )
        .select(
            *_LESSON_KEY,
            "opened_users",
            reached_users,
            (reached_users - col("opened_users")).alias("skipped_users"),
            "stopped_users",
            (reached_users / F.sum("stopped_users").over(track_window)).alias(
                "reach_rate"
            ),
        )
    )


def lesson_pace(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the seconds between first opening a lesson and first opening the next, with exact quantiles.

    Learners who opened the next lesson first are excluded for that pair of lessons.
    """
    learner_window = Window.partitionBy(*_LEARNER_KEY).orderBy("lesson_no")
    seconds = col("seconds")
    next_is_adjacent = lead("lesson_no").over(learner_window) - 1 == col("lesson_no")
    duration_counts = materialize(
        lesson_events(School(spark, source), settings)
        .groupBy(*_LEARNER_KEY, "lesson_no")
        .agg(F.min("event_epoch").alias("opened"))
        .withColumn(
            "seconds",
            when(next_is_adjacent, lead("opened").over(learner_window) - col("opened")),
        )
        .filter(seconds >= 0)
        .groupBy(*_LESSON_KEY, seconds)
        .count()
    )
    lesson_stats = duration_counts.groupBy(*_LESSON_KEY).agg(
        F.sum("count").alias("learners"),
        (F.sum(seconds.cast("double") * col("count")) / F.sum("count")).alias(
            "mean_seconds"
        ),
        sum_if(seconds > 2 * WEEK_SECONDS, "count").alias("over_two_weeks"),
    )
    ranks = {"p50_seconds": percentile_rank(50), "p90_seconds": percentile_rank(90)}
    return lesson_stats.join(
        values_at_ranks(duration_counts, _LESSON_KEY, "seconds", ranks), _LESSON_KEY
    ).select(*_LESSON_KEY, "learners", "mean_seconds", *ranks, "over_two_weeks")
