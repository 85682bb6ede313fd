"""Path analysis of the order in which learners open lessons and start tracks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, when, zeroifnull

from rollcall.functions.dates import DAY_SECONDS
from rollcall.operators.events import lesson_events, usable_events
from rollcall.operators.graphs import page_rank
from rollcall.operators.ordering import count_transitions
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize


def lesson_transitions(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count transitions between lessons within a track and classify them as ``next``, ``skip`` or ``back``."""
    transitions = count_transitions(
        lesson_events(School(spark, source), settings), ["track_id"], "lesson_no"
    )
    from_no = col("previous")
    to_no = col("current")
    return transitions.select(
        "track_id",
        from_no.alias("from_no"),
        to_no.alias("to_no"),
        "moves",
        "users",
        (
            col("moves") / F.sum("moves").over(Window.partitionBy("track_id", from_no))
        ).alias("share"),
        when(to_no < from_no, "back")
        .when(to_no - 1 == from_no, "next")
        .otherwise("skip")
        .alias("kind"),
    )


def track_sequels(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which track learners start next after each track, and how soon, for scheduling follow-up courses.

    ``share`` is relative to all learners of the first track. ``in_parallel`` counts those who remained
    active in the first track after starting the next.
    """
    window = Window.partitionBy("user_id").orderBy("began", "track_id")
    return (
        lesson_events(School(spark, source), settings)
        .groupBy("user_id", "track_id")
        .agg(F.min("event_epoch").alias("began"), F.max("event_epoch").alias("ended"))
        .withColumns(
            {
                "next_track_id": lead("track_id").over(window),
                "next_began": lead("began").over(window),
            }
        )
        .groupBy("track_id", "next_track_id")
        .agg(
            count("*").alias("learners"),
            count_if(col("ended") > col("next_began")).alias("in_parallel"),
            (avg(col("next_began") - col("began")) / DAY_SECONDS).alias(
                "mean_days_later"
            ),
        )
        .withColumn(
            "share",
            col("learners") / F.sum("learners").over(Window.partitionBy("track_id")),
        )
        .filter(col("next_track_id").isNotNull())
    )


def lesson_centrality(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    iterations: int = 20,
) -> DataFrame:
    """Compute each lesson page's weighted PageRank in the transition graph, to prioritise page maintenance.

    Each edge is weighted by the distinct users who made that transition, so a highly active account counts once.
    """
    school = School(spark, source)
    lessons = school.table("lessons")
    events = usable_events(school, settings).join(
        school.lookup(lessons, "lessons"), "lesson_id", "left_semi"
    )
    transitions = count_transitions(events, [], "lesson_id")
    edges = materialize(
        transitions.select("previous", "current", "users").toDF(
            "node", "target", "weight"
        )
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        page_rank(lessons.select(col("lesson_id").alias("node")), edges, iterations)
        .join(in_weights, "node", "left")
        .select(
            col("node").alias("lesson_id"),
            "score",
            zeroifnull("in_weight").alias("in_weight"),
        )
    )
