"""Learner survival curves and completion probabilities per track."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lead,
    lit,
    product,
    try_divide,
    zeroifnull,
)

from rollcall.functions.dates import week_number
from rollcall.operators.events import event_date, lesson_events, usable_events
from rollcall.operators.graphs import propagate_values
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

# A learner who has not opened a track for this many days is considered churned from it.
DROPOUT_AFTER_DAYS = 28


def track_survival(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each track's Kaplan-Meier survival curve in weeks. Learners who are still active are censored."""
    day = event_date(settings)
    at_risk = col("at_risk")
    window = Window.partitionBy("track_id")
    duration = col("duration_weeks")
    return (
        usable_events(School(spark, source), settings)
        .filter(col("track_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .groupBy(
            "track_id",
            (datediff("last_day", "first_day") / 7).cast("int").alias("duration_weeks"),
        )
        .agg(
            count("*").alias("learners"),
            count_if(_is_churned(settings)).alias("left_users"),
        )
        .select(
            "track_id",
            duration,
            F.sum("learners").over(window.orderBy(duration.desc())).alias("at_risk"),
            "left_users",
            (col("learners") - col("left_users")).alias("censored_users"),
        )
        .withColumn(
            "survival",
            product((at_risk - col("left_users")) / at_risk).over(
                window.orderBy(duration)
            ),
        )
    )


def track_completion_odds(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    attended_weeks: int = 15,
) -> DataFrame:
    """Estimate the probability of completing a track from each lesson within ``attended_weeks`` more active weeks.

    Transitions between successive active weeks form a Markov chain per track, with two absorbing states:
    the last lesson and churn. Probabilities propagate backwards from the last lesson, one week per iteration.
    """
    lesson_no = col("lesson_no")
    lesson_key = ["track_id", "lesson_no"]
    transitions = materialize(
        _count_weekly_transitions(
            lesson_events(School(spark, source), settings), settings
        )
        .withColumn(
            "is_end", lesson_no == F.max(lesson_no).over(Window.partitionBy("track_id"))
        )
        .withColumn(
            "share",
            try_divide("moves", F.sum("moves").over(Window.partitionBy(*lesson_key))),
        )
    )
    end_nodes = (
        transitions.filter("is_end")
        .select("track_id", lesson_no.alias("node"))
        .distinct()
    )
    reversed_edges = transitions.filter(
        ~col("is_end") & col("next_no").isNotNull()
    ).select(
        "track_id", col("next_no").alias("node"), lesson_no.alias("target"), "share"
    )
    edges = materialize(
        reversed_edges.unionByName(
            end_nodes.withColumns({"target": col("node"), "share": lit(1.0)})
        )
    )
    probabilities = propagate_values(
        end_nodes.withColumn("value", lit(1.0)), edges, attended_weeks, ["track_id"]
    )
    return (
        transitions.groupBy(*lesson_key)
        .agg(F.sum("moves").alias("moves"))
        .join(probabilities.withColumnRenamed("node", "lesson_no"), lesson_key, "left")
        .select(*lesson_key, "moves", zeroifnull("value").alias("finish_odds"))
    )


def _is_churned(settings: Settings) -> Column:
    return datediff(lit(settings.run_date), "last_day") >= DROPOUT_AFTER_DAYS


def _count_weekly_transitions(events: DataFrame, settings: Settings) -> DataFrame:
    """Count transitions (``moves``) from each week's highest ``lesson_no`` to ``next_no``, which is null for churn."""
    learner_window = Window.partitionBy("user_id", "track_id").orderBy("week")
    return (
        events.groupBy(
            "user_id", "track_id", week_number(event_date(settings)).alias("week")
        )
        .agg(
            F.max("lesson_no").alias("lesson_no"),
            F.max(event_date(settings)).alias("last_day"),
        )
        .withColumn("next_no", lead("lesson_no").over(learner_window))
        .groupBy("track_id", "lesson_no", "next_no")
        .agg(
            count_if(col("next_no").isNotNull() | _is_churned(settings)).alias("moves")
        )
    )
