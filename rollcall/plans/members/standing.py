"""Learner rankings and follow-up flags for the reporting period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from rollcall.functions.dates import week_start
from rollcall.operators.attendance import join_members, named_top_lessons
from rollcall.periods import WEEK
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

RECENT_FULL_WEEKS = 3
REGULAR_WEEKS = 3
STALLED_WEEKS = 2


def members_to_follow_up(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag regular attendees who became inactive (``absent``) and active members making no progress (``stalled``).

    The recent period is the current week and the three before it. Absent members were active in the track in
    at least three earlier weeks and have no recent activity in any track. Stalled members were active in the
    track in at least two recent weeks without reaching a higher lesson.
    """
    school = School(spark, source)
    lesson_no = col("lesson_no")
    recent_start = settings.current_week - WEEK * RECENT_FULL_WEEKS
    is_recent = col("week_start") >= recent_start
    learners = (
        named_top_lessons(school, settings)
        .groupBy("user_id", "track", week_start(col("lesson_date")).alias("week_start"))
        .agg(
            F.max(lesson_no).alias("lesson_no"), F.max("lesson_date").alias("last_date")
        )
        .groupBy("user_id", "track")
        .agg(
            count_if(~is_recent).alias("earlier_weeks"),
            count_if(is_recent).alias("recent_weeks"),
            F.max(when(~is_recent, lesson_no)).alias("earlier_lesson"),
            F.max("last_date").alias("last_date"),
            F.max(lesson_no).alias("max_lesson"),
        )
    )
    last_seen = F.max("last_date").over(Window.partitionBy("user_id"))
    is_absent = (col("earlier_weeks") >= REGULAR_WEEKS) & (last_seen < recent_start)
    is_stalled = (col("recent_weeks") >= STALLED_WEEKS) & (
        col("max_lesson") == col("earlier_lesson")
    )
    flagged = learners.withColumn(
        "reason", when(is_absent, "absent").when(is_stalled, "stalled")
    )
    return join_members(
        flagged.dropna(subset=["track", "reason"]), school, settings
    ).select("branch_id", "user_id", "track", "reason", "last_date", "max_lesson")


def member_peer_standing(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank learners per branch and track by highest lesson, then active days, and add their school-wide percentile.

    Ranking does not sort individual learners. Ranks are cumulative sums over a score histogram, bounded by
    lessons times days, and are joined back, so ranking a large branch or track costs no more than a small one.
    """
    school = School(spark, source)
    score_keys = ["branch_id", "track", "max_lesson", "active_days"]
    learners = (
        named_top_lessons(school, settings)
        .filter(col("track").isNotNull())
        .groupBy("user_id", "track")
        .agg(F.max("lesson_no").alias("max_lesson"), count("*").alias("active_days"))
    )
    learners = materialize(
        join_members(learners, school, settings).select("user_id", *score_keys)
    )

    rank_window = Window.partitionBy("track", "branch_id").orderBy(
        desc("max_lesson"), desc("active_days")
    )
    track_window = Window.partitionBy("track")
    user_count = F.sum("count")
    ranking_cols = {
        "branch_rank": user_count.over(rank_window) - col("count") + 1,
        "track_users": user_count.over(track_window),
        "school_percentile": user_count.over(track_window.orderBy("max_lesson"))
        / user_count.over(track_window),
    }
    ranked_scores = materialize(
        learners.groupBy(*score_keys)
        .count()
        .repartition("track")
        .withColumns(ranking_cols)
    )
    return learners.join(ranked_scores, score_keys).select(
        "branch_id", "user_id", "track", "max_lesson", "active_days", *ranking_cols
    )
