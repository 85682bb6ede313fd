"""Incremental sessionization of study events by user and track."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, struct, when

from rollcall.functions.dates import epoch_to_date, week_start, weeks_spanned
from rollcall.operators.events import usable_events
from rollcall.operators.sessions import (
    SESSION_GAP_SECONDS,
    sessionize,
    aggregate_slot_spans,
)
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import cached
from rollcall.storage.tables import TOMBSTONE_COLUMN
from rollcall.streaming.job import TableLayout, StreamJob

_LEARNER_KEY = ["user_id", "track_id"]


def stream_study_sessions(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the activity log through :class:`TrackSessions` and return the result."""
    return TrackSessions(spark, source, settings, folder).replay()


class TrackSessions(StreamJob):
    """Maintain each learner's sessions, including open ones. A late event can extend a session or merge two.

    Spark's session windows require a watermark and would drop late events. Here the stored table is the
    only state: each micro-batch is merged with nearby stored sessions and replaces the affected ones.
    A session is written to every UTC week in which an event could extend it (almost always just one), so the
    lookup for an event reads a single partition.
    """

    layouts = {
        "sessions": TableLayout(
            "user_id bigint, track_id bigint, start_epoch bigint, end_epoch bigint, records bigint, "
            "week_start date, bucket int",
            partition_by=["week_start", "bucket"],
            key=[*_LEARNER_KEY, "start_epoch", "end_epoch"],
        )
    }

    def transform(self, live: School) -> DataFrame:
        return (
            usable_events(live, self.settings)
            .filter(col("track_id").isNotNull())
            .select(*_LEARNER_KEY, "event_epoch")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sessions = self.tables["sessions"]
        gap = SESSION_GAP_SECONDS
        with cached(
            aggregate_slot_spans(batch, _LEARNER_KEY, gap).drop("slot")
        ) as new_spans:
            lookup_keys = self.with_bucket(new_spans).withColumn(
                "week_start", _span_start_week()
            )
            candidates = sessions.read(sessions.partitions_of(lookup_keys)).join(
                lookup_keys, [*_LEARNER_KEY, "week_start"], "left_semi"
            )
            stored_spans = (
                candidates.select(*new_spans.columns)
                .distinct()
                .withColumn("is_stored", lit(True))
            )
            spans = new_spans.withColumn("is_stored", lit(False)).unionByName(
                stored_spans
            )
            changes = self.with_bucket(
                _compute_session_changes(sessionize(spans, _LEARNER_KEY, gap))
            )
            partition_weeks = weeks_spanned(
                col("start_epoch") - gap, col("end_epoch") + gap
            )
            sessions.add(
                changes.withColumn("week_start", explode(partition_weeks)), batch_id
            )

    def result(self) -> DataFrame:
        return (
            self.tables["sessions"]
            .read()
            .filter(col("week_start") == _span_start_week())
            .drop("week_start", "bucket")
        )


def _span_start_week() -> Column:
    """Return the UTC week in which a span starts. A slot never crosses a week boundary."""
    return week_start(epoch_to_date(col("start_epoch")))


def _compute_session_changes(spans: DataFrame) -> DataFrame:
    """Return an upsert for each session with a new span, and a tombstone for each stored row whose bounds changed."""
    start = col("start_epoch")
    end = col("end_epoch")
    session_window = Window.partitionBy(*_LEARNER_KEY, "session_no").orderBy(
        "is_stored"
    )
    unbounded_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = struct(
        F.min(start).over(unbounded_window).alias("start_epoch"),
        F.max(end).over(unbounded_window).alias("end_epoch"),
        F.sum("records").over(unbounded_window).alias("records"),
    )
    spans = spans.withColumns(
        {"merged": merged, "position": row_number().over(session_window)}
    )
    is_first_new_span = ~col("is_stored") & (col("position") == 1)
    is_superseded = col("is_stored") & (
        (start != col("merged.start_epoch")) | (end != col("merged.end_epoch"))
    )
    row = when(col("is_stored"), struct(start, end, "records")).otherwise(col("merged"))
    return (
        spans.filter(is_first_new_span | is_superseded)
        .withColumn("row", row)
        .select(*_LEARNER_KEY, "row.*", col("is_stored").alias(TOMBSTONE_COLUMN))
    )
