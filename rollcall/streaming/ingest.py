"""Stream the lesson log into a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from rollcall.functions.dates import epoch_to_utc_date, week_start
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.school import School
from rollcall.storage.scratch import cached
from rollcall.streaming.job import TableLayout, StreamJob

STORED = "stored"

# Invalid rows may lack both a timestamp and a user ID, so the quarantine table is partitioned by batch ID range.
_BATCHES_PER_VOLUME = 256


def stream_activity_ingest(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log through :class:`ActivityIngest` and return row and user counts per outcome and day."""
    return ActivityIngest(spark, source, settings, folder).replay()


class ActivityIngest(StreamJob):
    """Deduplicate and store valid events of any date, and quarantine every invalid row.

    Each batch is deduplicated against the stored partitions it touches, however late a duplicate arrives.
    Deduplicating in the state store instead would require keeping the entire log there.
    """

    layouts = {
        "events": TableLayout(
            "user_id bigint, track_id bigint, event_epoch bigint, lesson_id bigint, week_start date, bucket int",
            partition_by=["week_start", "bucket"],
        ),
        "quarantine": TableLayout(
            f"{SCHEMAS['activity']}, event_date date, outcome string, volume int",
            partition_by=["volume"],
        ),
    }

    def transform(self, stream_source: School) -> DataFrame:
        outcome = (
            when(col("event_date").isNull(), "bad_time")
            .when(col("user_id").isNull(), "no_user")
            .when(col("track_id").isNull(), "no_track")
            .when(col("lesson_id").isNull(), "no_lesson")
            .otherwise(STORED)
        )
        return _with_event_date(stream_source.table("activity")).withColumn(
            "outcome", outcome
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self.tables["events"]
        quarantine_partition = batch_id // _BATCHES_PER_VOLUME
        with cached(batch_df) as df:
            valid_df = df.filter(col("outcome") == STORED).withColumn(
                "week_start", week_start(col("event_date"))
            )
            invalid_df = df.filter(col("outcome") != STORED).withColumn(
                "volume", lit(quarantine_partition)
            )
            events.add(
                events.unseen(
                    self.with_bucket(valid_df).select(*events.columns).distinct()
                ),
                batch_id,
            )
            self.tables["quarantine"].add(invalid_df, batch_id)

    def result(self) -> DataFrame:
        """Count stored and quarantined rows and their distinct users per outcome and UTC day."""
        events = _with_event_date(self.tables["events"].read()).withColumn(
            "outcome", lit(STORED)
        )
        return (
            events.unionByName(
                self.tables["quarantine"].read(), allowMissingColumns=True
            )
            .groupBy("outcome", "event_date")
            .agg(count("*").alias("records"), count_distinct("user_id").alias("users"))
        )


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", epoch_to_utc_date(col("event_epoch")))
