"""Validate the activity log: each row is either counted by the report or quarantined with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from rollcall.functions.dates import in_period, is_valid_epoch
from rollcall.operators.catalogue import is_counted_branch, is_offered_track
from rollcall.operators.skew import salted_join
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize, create_scratch_path
from rollcall.storage.versions import VersionedFolder

COUNTED = "counted"


def activity_validation(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Split the log into counted and quarantined events, and return event and user counts per outcome.

    The ``quarantined=false`` and ``quarantined=true`` partitions are written in a single pass and
    atomically replace the previous version.
    """
    validated_events = validate_activity(School(spark, source), settings).withColumn(
        "quarantined", col("outcome") != COUNTED
    )
    with VersionedFolder(
        spark, folder or create_scratch_path(spark, "validation")
    ).new_version() as path:
        validated_events.write.partitionBy("quarantined").parquet(path)
    stored_events = spark.read.schema(f"{SCHEMAS['activity']}, outcome string").parquet(
        path
    )
    return stored_events.groupBy("outcome").agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )


def validate_activity(school: School, settings: Settings) -> DataFrame:
    """Return every activity row with an added ``outcome`` column set by the first matching validation rule.

    Rules are checked in order: event time, member and branch, track, then lesson.
    Rows with an invalid or out-of-period event time skip the joins.
    """
    activity = school.table("activity")
    epoch = col("event_epoch")
    is_in_period = in_period(epoch, settings.period)
    rejected_by_time = activity.filter(epoch.isNull() | ~is_in_period).withColumn(
        "outcome", when(is_valid_epoch(epoch), "outside_period").otherwise("bad_time")
    )

    tracks = school.table("tracks").select(
        "track_id", is_offered_track(settings).alias("offered")
    )
    lessons = school.table("lessons").select(
        "lesson_id", col("lesson_no").isNotNull().alias("numbered")
    )
    outcome = (
        when(col("member_outcome").isNull(), "unknown_member")
        .when(col("member_outcome") != COUNTED, col("member_outcome"))
        .when(col("offered").isNull(), "unknown_track")
        .when(~col("offered"), "excluded_track")
        .when(col("numbered").isNull(), "unknown_lesson")
        .when(~col("numbered"), "unnumbered_lesson")
        .otherwise(COUNTED)
    )
    return (
        salted_join(
            activity.filter(is_in_period),
            materialize(_validate_members(school, settings)),
            "user_id",
            "left",
        )
        .join(school.lookup(tracks, "tracks"), "track_id", "left")
        .join(school.lookup(lessons, "lessons"), "lesson_id", "left")
        .select(*activity.columns, outcome.alias("outcome"))
        .unionByName(rejected_by_time)
    )


def _validate_members(school: School, settings: Settings) -> DataFrame:
    branches = school.table("branches").select(
        "branch_id", "type_id", is_counted_branch(settings).alias("counts")
    )
    branch_types = school.table("branch_types").select(
        "type_id", lit(True).alias("type_known")
    )
    outcome = (
        when(col("counts").isNull(), "unknown_branch")
        .when(col("type_known").isNull(), "unknown_branch_type")
        .when(~col("counts"), "excluded_branch")
        .otherwise(COUNTED)
    )
    return (
        school.table("members")
        .join(school.lookup(branches, "branches"), "branch_id", "left")
        .join(school.lookup(branch_types, "branch_types"), "type_id", "left")
        .select("user_id", outcome.alias("member_outcome"))
    )
