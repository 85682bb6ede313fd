"""Deduplicate the activity log and partition it by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from rollcall.functions.dates import epoch_to_utc_date
from rollcall.operators.events import EVENT_KEY_COLUMNS
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.school import School
from rollcall.storage.scratch import create_scratch_path
from rollcall.storage.tables import SnapshotTable


def activity_compaction(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Write the full deduplicated log and return statistics on stored events and removed duplicates per UTC day."""
    table = compacted_log_table(spark, folder or create_scratch_path(spark, "events"))
    table.replace(deduplicate_events(School(spark, source).table("activity")))
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            F.sum(col("copies") - 1).alias("copies_removed"),
            count_distinct("user_id").alias("users"),
            F.max("logged_epoch").alias("last_logged"),
        )
    )


def compacted_log_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the compacted log table, partitioned by ``event_date`` to allow partition pruning by period.

    Events with a null date are stored in a separate partition.
    """
    schema = f"{SCHEMAS['activity']}, copies bigint, event_date date"
    return SnapshotTable(spark, folder, schema, partition_by=["event_date"])


def deduplicate_events(activity: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest ``logged_epoch``, number of ``copies`` and ``event_date``."""
    return (
        activity.groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.min("logged_epoch").alias("logged_epoch"), count("*").alias("copies"))
        .withColumn("event_date", epoch_to_utc_date(col("event_epoch")))
    )
