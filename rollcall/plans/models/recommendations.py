"""Next-track recommendations for learners."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from rollcall.operators.catalogue import collect_tracks, join_tracks
from rollcall.operators.events import usable_events
from rollcall.periods import WEEK, midnight_epoch
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

# Candidate strengths for the popularity prior, as pseudo-counts of track transitions. The prior dominates
# for rarely taken tracks. One strength is selected by backtesting.
PRIOR_STRENGTHS = (1, 10, 100, 1_000, 10_000)

# The period after a cutoff used to evaluate whether a recommended track was taken.
_VALIDATION_WINDOW = 10 * WEEK


def track_recommendations(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: date | None = None,
    places: int = 3,
) -> DataFrame:
    """Recommend each learner's top ``places`` offered tracks not taken before ``cutoff``, flagging those taken later.

    ``score`` is the mean affinity of the learner's tracks to the candidate. It is computed once per
    distinct set of tracks, not once per learner. The cutoff defaults to ten weeks before the current week.
    The popularity prior's strength maximises the per-learner hit rate over the ten weeks before the cutoff.
    """
    school, cutoff = (
        School(spark, source),
        cutoff or settings.current_week - _VALIDATION_WINDOW,
    )
    track_starts = materialize(
        join_tracks(usable_events(school, settings), school, settings)
        .groupBy("user_id", "track_id")
        .agg(F.min("event_epoch").alias("started"))
    )
    backtest_epoch, cutoff_epoch = (
        midnight_epoch(day, settings.time_zone)
        for day in (cutoff - _VALIDATION_WINDOW, cutoff)
    )
    backtest = _recommend(
        track_starts.filter(col("started") < cutoff_epoch),
        backtest_epoch,
        PRIOR_STRENGTHS,
        places,
    )
    hits_by_prior = dict(
        backtest.filter("taken")
        .groupBy("prior")
        .agg(count_distinct("user_id"))
        .collect()
    )
    best_prior = max(PRIOR_STRENGTHS, key=lambda prior: hits_by_prior.get(prior, 0))
    return _recommend(track_starts, cutoff_epoch, [best_prior], places).drop("prior")


def _recommend(
    track_starts: DataFrame, cutoff_epoch: int, priors: Sequence[int], places: int
) -> DataFrame:
    """Generate recommendations for each ``prior`` from the tracks started before ``cutoff_epoch``."""
    is_before_cutoff = col("started") < cutoff_epoch
    learners = track_starts.groupBy("user_id").agg(
        sort_array(collect_list(when(is_before_cutoff, col("track_id")))).alias(
            "history"
        ),
        collect_list(when(~is_before_cutoff, col("track_id"))).alias("later"),
    )
    rank_window = Window.partitionBy("history", "prior").orderBy(
        desc("score"), "candidate"
    )
    top_candidates = materialize(
        learners.select("history")
        .distinct()
        .withColumn("track_id", explode("history"))
        .join(
            materialize(
                compute_track_affinities(track_starts.filter(is_before_cutoff), priors)
            ),
            "track_id",
        )
        .filter(~array_contains("history", col("candidate")))
        .groupBy("history", "prior", "candidate")
        .agg(F.round(avg("affinity"), 12).alias("score"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    was_taken = array_contains("later", col("candidate"))
    return learners.join(top_candidates, "history").select(
        "prior",
        "user_id",
        "place",
        col("candidate").alias("track_id"),
        "score",
        was_taken.alias("taken"),
    )


def compute_track_affinities(
    track_starts: DataFrame, priors: Sequence[int]
) -> DataFrame:
    """Compute, per ``prior``, the smoothed probability that a track adjacent to ``track_id`` is ``candidate``.

    Tracks are adjacent if a learner started them consecutively, in either order. Only adjacent tracks are
    paired, so the cost is linear in the number of learners.
    """
    user_window = Window.partitionBy("user_id").orderBy("started", "track_id")
    neighbours = array(
        lag("track_id").over(user_window), lead("track_id").over(user_window)
    )
    transition_counts = (
        track_starts.withColumn("neighbours", neighbours)
        .select("track_id", explode("neighbours").alias("candidate"))
        .groupBy("track_id", "candidate")
        .count()
    )
    track_popularity = track_starts.groupBy("track_id").agg(
        count("*").alias("learners")
    )
    catalogue = collect_tracks(
        track_popularity, struct(col("track_id").alias("candidate"), "learners")
    )
    track_window = Window.partitionBy("track_id", "prior")
    prior = col("prior")
    weight = zeroifnull("count") + prior * col("learners") / F.sum("learners").over(
        track_window
    )
    total_weight = zeroifnull(F.sum("count").over(track_window)) + prior
    return (
        track_popularity.select("track_id", catalogue.alias("catalogue"))
        .select("track_id", inline("catalogue"))
        .join(transition_counts, ["track_id", "candidate"], "left")
        .withColumn("prior", explode(lit(list(priors))))
        .select(
            prior, "track_id", "candidate", (weight / total_weight).alias("affinity")
        )
    )
