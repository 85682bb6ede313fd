"""Sessionize user events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

SESSION_GAP_SECONDS = 1800


def time_slot(slot_seconds: int) -> Column:
    """Return the index of the event's fixed-length time bucket, as ``slot``."""
    return floor(col("event_epoch") / slot_seconds).alias("slot")


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], slot_seconds: int
) -> DataFrame:
    """Aggregate each slot's events into one span with ``start_epoch``, ``end_epoch`` and ``records``.

    No gap within a slot exceeds the slot length, so session boundaries for that gap threshold are preserved.
    Each key has at most one row per slot, regardless of its event count.
    """
    return events.groupBy(*keys, time_slot(slot_seconds)).agg(
        F.min("event_epoch").alias("start_epoch"),
        F.max("event_epoch").alias("end_epoch"),
        count("*").alias("records"),
    )


def is_session_start(gap_seconds: int) -> Column:
    """Return whether the row starts a session, based on ``pause`` (seconds since the previous activity)."""
    return col("pause").isNull() | (col("pause") > gap_seconds)


def sessionize(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add a one-based ``session_no`` and the preceding ``pause`` to time spans, which may overlap."""
    window = Window.partitionBy(*keys).orderBy("start_epoch")
    latest_end = F.max("end_epoch").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("pause", col("start_epoch") - latest_end).withColumn(
        "session_no",
        F.sum(is_session_start(gap_seconds).cast("int")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
