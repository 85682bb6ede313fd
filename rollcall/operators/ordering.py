"""Row numbering and transition detection for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from rollcall.functions.dates import DAY_SECONDS
from rollcall.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame, group_key: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add zero-based row numbers within each non-null group. ``order_by`` must not produce ties.

    The input is materialized first so that sampling in :func:`add_row_numbers_materialized` doesn't recompute it.
    """
    return add_row_numbers_materialized(
        materialize(df), group_key, order_by, output_column
    )


def add_row_numbers_materialized(
    df: DataFrame, group_key: str, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Like :func:`add_row_numbers`, for input that is cheap to read twice, such as a select on a materialized table.

    Range partitioning spreads a large group over many partitions. A row's number is its position
    in its partition plus the group's row count in earlier partitions. The partitions are materialized
    because their bounds are sampled and both consumers must see the same ones.
    """
    partitioned = materialize(
        df.repartitionByRange(group_key, *order_by)
        .sortWithinPartitions(group_key, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(group_key).orderBy("slice")
    ) - col("size")
    offsets = materialize(
        partitioned.groupBy(group_key, "slice")
        .agg(count("*").alias("size"), F.min("place").alias("first_place"))
        .select(
            group_key, "slice", (preceding_count - col("first_place")).alias("shift")
        )
    )
    return partitioned.join(offsets, [group_key, "slice"]).select(
        *df.columns, (col("place") + col("shift")).alias(output_column)
    )


def find_transitions(
    events: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each change of ``value_column`` between consecutive events, as ``user_id, *keys, previous, current``.

    Events are ordered per user and ``keys`` by time, then by the non-null ``value_column``. They are read once
    and sorted per day to spread a hot user over many tasks; transitions between days are added afterwards.
    """
    group_keys = ["user_id", *keys]
    deduplicated = events.select(
        *group_keys, "event_epoch", col(value_column).alias("current")
    ).distinct()
    # The within-day and cross-day pairs both reuse this shuffle.
    by_day = deduplicated.withColumn(
        "day", floor(col("event_epoch") / DAY_SECONDS)
    ).repartition(*group_keys, "day")
    day_window = Window.partitionBy(*group_keys, "day").orderBy(
        "event_epoch", "current"
    )
    within_day_pairs = by_day.select(
        *group_keys, lag("current").over(day_window).alias("previous"), "current"
    )
    pairs = within_day_pairs.unionByName(_pair_consecutive_days(by_day, group_keys))
    return pairs.filter(col("previous") != col("current"))


def count_transitions(
    events: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Count transitions (``moves``) and distinct ``users`` per ``keys``, ``previous`` and ``current`` value."""
    return (
        find_transitions(events, keys, value_column)
        .groupBy(*keys, "previous", "current")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )


def _pair_consecutive_days(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair the first event of each day with the last event of the previous active day."""
    event = struct("event_epoch", "current")
    day_bounds = events.groupBy(*keys, "day").agg(
        F.min(event).alias("opening"), F.max(event).alias("closing")
    )
    previous = lag("closing.current").over(Window.partitionBy(*keys).orderBy("day"))
    return day_bounds.select(*keys, previous.alias("previous"), "opening.current")
