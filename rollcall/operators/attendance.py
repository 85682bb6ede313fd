"""Aggregate the lesson log into daily or weekly activity per member.

Each aggregation has two stages. The first groups by user *and* time bucket with map-side combining,
which reduces a hot user's events before the shuffle. The remaining rows per user are bounded by
the date range, regardless of log size. The second stage repartitions those rows by user, and
all downstream windows, aggregates and joins on the user reuse that shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    getbit,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from rollcall.functions.dates import (
    MAX_EPOCH,
    epoch_to_date,
    is_valid_epoch,
    week_number,
    week_number_to_sunday,
)
from rollcall.operators.catalogue import join_branches, join_track_names
from rollcall.operators.events import event_date, report_events, usable_events
from rollcall.operators.partitioning import repartition_by_user
from rollcall.periods import Period
from rollcall.settings import Settings
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

_WORD_BITS = 64


def distinct_per_user(
    events: DataFrame, value: Column, output_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of an integer column per user and ``keys``, partitioned by user.

    Adjacent values, such as days, are packed into 64-bit bitmaps to reduce the size of both shuffles.
    """
    bitmaps = (
        events.withColumn(output_column, value)
        .groupBy(
            "user_id", *keys, col(output_column).bitwiseAND(-_WORD_BITS).alias("base")
        )
        .agg(
            bit_or(expr(f"shiftleft(1L, {output_column} & {_WORD_BITS - 1})")).alias(
                "bits"
            )
        )
        .repartition("user_id")
    )
    return (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        .filter(getbit("bits", "bit") == 1)
        .select("user_id", *keys, (col("base") + col("bit")).alias(output_column))
    )


def active_days(
    events: DataFrame, settings: Settings, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``user_id``, ``keys`` and ``day`` with at least one event."""
    days = distinct_per_user(events, unix_date(event_date(settings)), "day", keys)
    return days.withColumn("day", date_from_unix_date("day"))


def active_weeks(events: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per ``user_id`` and active week, with the sequential ``week`` number and ``week_start``."""
    weeks = distinct_per_user(events, week_number(event_date(settings)), "week")
    return weeks.withColumn("week_start", week_number_to_sunday(col("week")))


def aggregate_day_segments(
    events: DataFrame, cutoffs: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate events into segments per user and ``day``, with the first ``event_epoch`` and a ``records`` count.

    A segment's events are all before, or all at or after, each of its user's ``cut`` timestamps, so segments can
    replace events in an as-of join. Most segments cover a whole day. The few days split by a cutoff are read
    again and aggregated per second.
    """
    keys = ["user_id", "day"]
    cutoff = col("cut")
    record_count = count("*").alias("records")
    dated_events = events.select(
        "user_id", event_date(settings).alias("day"), "event_epoch"
    )
    epoch_bounds = F.min("event_epoch").alias("event_epoch"), F.max(
        "event_epoch"
    ).alias("last_epoch")
    per_day = materialize(dated_events.groupBy(*keys).agg(*epoch_bounds, record_count))
    split_days = materialize(
        per_day.join(
            cutoffs.filter(is_valid_epoch(cutoff)).withColumn(
                "day", epoch_to_date(cutoff, settings.time_zone)
            ),
            keys,
        )
        .filter((col("event_epoch") < cutoff) & (cutoff <= col("last_epoch")))
        .select(*keys)
    )
    per_second = (
        dated_events.join(split_days, keys, "left_semi")
        .groupBy(*dated_events.columns)
        .agg(record_count)
    )
    return (
        per_day.join(split_days, keys, "left_anti")
        .drop("last_epoch")
        .unionByName(per_second)
    )


def aggregate_track_days(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the highest ``lesson_no`` per user, ``lesson_date`` and track, partitioned by user."""
    grouped = events.groupBy("user_id", "lesson_date", "track_id")
    return repartition_by_user(
        grouped.agg(F.max("lesson_no").alias("lesson_no"), *extra_aggregates)
    )


def max_lesson_no_at_period_end(period: Period) -> Column:
    """Return the highest lesson logged by the end of the period, as an aggregate for :func:`aggregate_track_days`."""
    logged = col("logged_epoch")
    return F.max(
        when(logged.isNull() | (logged < period.end_epoch), col("lesson_no"))
    ).alias("sent_lesson_no")


def is_daily_top_lesson() -> Column:
    """Return whether an :func:`aggregate_track_days` row has the day's highest lesson; lowest track id breaks ties."""
    return row_number().over(_top_lesson_window()) == 1


def is_daily_top_lesson_at_period_end() -> Column:
    """Like :func:`is_daily_top_lesson`, but ranked by :func:`max_lesson_no_at_period_end`, reusing the same sort.

    A day with only late-arriving events has no top lesson.
    """
    day_window = _top_lesson_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_key = struct(
        "sent_lesson_no", bitwise_not("track_id").alias("lowest_track_last")
    )
    return col("sent_lesson_no").isNotNull() & (
        rank_key == F.max(rank_key).over(day_window)
    )


def _top_lesson_window() -> WindowSpec:
    return Window.partitionBy("user_id", "lesson_date").orderBy(
        desc("lesson_no"), "track_id"
    )


def daily_top_lesson(events: DataFrame) -> DataFrame:
    """Return the highest lesson per user and day across all tracks. Other tracks on that day are dropped."""
    return (
        aggregate_track_days(events)
        .withColumn("wins", is_daily_top_lesson())
        .filter("wins")
        .drop("wins")
    )


def named_top_lessons(
    school: School, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Return the daily top lessons of the report events, with each track's display name."""
    return join_track_names(
        daily_top_lesson(report_events(school, settings, period)), school
    )


def joined_date(settings: Settings) -> Column:
    """Return the member's enrolment date, or null if the timestamp is out of range."""
    joined_epoch = col("joined_epoch")
    return when(
        joined_epoch.between(0, MAX_EPOCH),
        epoch_to_date(joined_epoch, settings.time_zone),
    )


def join_members(df: DataFrame, school: School, settings: Settings) -> DataFrame:
    """Keep rows for members included in the report, and add their details and ``joined_date``.

    A member's entire history is attributed to their current branch.
    """
    members = join_branches(school.table("members"), school, settings)
    return df.join(members.withColumn("joined_date", joined_date(settings)), "user_id")


def join_home_branch(df: DataFrame, school: School) -> DataFrame:
    """Keep rows for members with a non-null ``branch_id`` and add that column, even if the branch is unknown."""
    member_branches = (
        school.table("members")
        .filter(col("branch_id").isNotNull())
        .select("user_id", "branch_id")
    )
    return df.join(member_branches, "user_id")


def member_weeks(
    school: School, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Return one row per counted member and week with a report event, including the lead-in week."""
    return join_members(
        active_weeks(report_events(school, settings, period), settings),
        school,
        settings,
    )


def branch_week_counts(school: School, settings: Settings) -> DataFrame:
    """Count ``active_users`` per ``branch_id`` and ``week_start`` from valid events, regardless of track."""
    user_weeks = join_home_branch(
        active_weeks(usable_events(school, settings), settings), school
    )
    return user_weeks.groupBy("branch_id", "week_start").agg(
        count("*").alias("active_users")
    )
