"""Approximate distinct user counts from sketches that can be merged without rescanning the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from rollcall.functions.dates import week_index
from rollcall.operators.attendance import member_weeks
from rollcall.operators.catalogue import collect_tracks
from rollcall.operators.events import usable_events
from rollcall.operators.series import WHOLE_PERIOD, explode_levels
from rollcall.periods import Period
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize, create_scratch_path
from rollcall.storage.tables import SnapshotTable

# HLL and theta sketches both use 2**14 entries, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def approx_active_rollup(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Store a HyperLogLog sketch per branch and week, and estimate active members from the stored sketches."""
    period = settings.period.without_lead_in()
    sketch_table = member_sketch_table(
        spark, folder or create_scratch_path(spark, "sketches")
    )
    sketch_table.replace(
        member_weeks(School(spark, source), settings, period)
        .groupBy("branch_id", "week_start")
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    return roll_up_sketches(sketch_table.read(), period)


def member_sketch_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the table of sketches by branch and week. Each is capped at about 16 KB regardless of cardinality."""
    return SnapshotTable(
        spark, folder, "branch_id bigint, week_start date, sketch binary"
    )


def roll_up_sketches(sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct members at branch and school level, per week and for the whole ``period`` (week -1)."""
    week_indices = array(week_index(col("week_start"), period), lit(WHOLE_PERIOD))
    return (
        explode_levels(
            sketches.filter(
                col("week_start").between(period.first_day, period.last_day)
            ),
            branch="branch_id",
        )
        .withColumn("week_idx", explode(week_indices))
        .groupBy("level", "unit_id", "week_idx")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def approx_track_overlap(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the union size, intersection size and Jaccard similarity of learners for each pair of catalogue tracks.

    Events are aggregated into one theta sketch per track, so pairs are built from sketches, not learner-level rows.
    """
    school = School(spark, source)
    track_sketches = materialize(
        usable_events(school, settings)
        .join(school.lookup(school.table("tracks"), "tracks"), "track_id", "left_semi")
        .groupBy("track_id")
        .agg(theta_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    track_ids = collect_tracks(track_sketches, col("track_id"))
    union_estimate = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", HLL_LG_CONFIG_K)
    )
    intersection_estimate = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        track_sketches.toDF("track_a", "sketch_a")
        .withColumn("partners", track_ids)
        .withColumn("track_b", explode("partners"))
        .filter(col("track_a") < col("track_b"))
        .join(track_sketches.toDF("track_b", "sketch_b"), "track_b")
        .withColumn("approx_either", union_estimate)
        .select(
            "track_a",
            "track_b",
            "approx_either",
            least(intersection_estimate, "approx_either").alias("approx_both"),
        )
        .withColumn("jaccard", col("approx_both") / col("approx_either"))
    )
