"""Three filtered views of the lesson log, used as job inputs.

* *Valid* events have a user and a valid timestamp no later than the run date.
* *Lesson* events also have a track and a numbered lesson.
* *Report* events fall within the reporting period and belong to an offered track.

None of the views shuffles, and all support streaming DataFrames. Members are joined only after a job has
aggregated the log, because a single shared account can skew it heavily.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from rollcall.functions.dates import epoch_to_date, in_period
from rollcall.operators.catalogue import join_lessons, join_tracks
from rollcall.periods import Period, midnight_epoch
from rollcall.settings import Settings
from rollcall.sources.school import School

# Deduplication key. The log has no event id, so rows that match on these columns are the same event.
EVENT_KEY_COLUMNS = ("user_id", "track_id", "event_epoch", "lesson_id")


def event_date(settings: Settings) -> Column:
    """Return the event date in the school's time zone."""
    return epoch_to_date(col("event_epoch"), settings.time_zone)


def filter_period(activity: DataFrame, period: Period) -> DataFrame:
    """Keep events from signed-in users within the period.

    Prunes partitions if the log is partitioned by ``event_date`` (the UTC date), as the compacted log is.
    """
    if "event_date" in activity.columns:
        first_day, last_day = (
            epoch_to_date(lit(epoch))
            for epoch in (period.start_epoch, period.end_epoch - 1)
        )
        activity = activity.filter(col("event_date").between(first_day, last_day))
    return activity.filter(
        in_period(col("event_epoch"), period) & col("user_id").isNotNull()
    )


def usable_events(school: School, settings: Settings) -> DataFrame:
    return filter_period(school.table("activity"), settings.history)


def lesson_events(school: School, settings: Settings) -> DataFrame:
    return join_lessons(
        usable_events(school, settings).filter(col("track_id").isNotNull()), school
    )


def report_events(
    school: School, settings: Settings, period: Period | None = None
) -> DataFrame:
    """Return report events with ``lesson_no`` and ``lesson_date``. ``period`` defaults to ``settings.period``."""
    events = filter_period(school.table("activity"), period or settings.period)
    return join_lessons(join_tracks(events, school, settings), school).withColumn(
        "lesson_date", event_date(settings)
    )


def filter_branch_and_track(
    df: DataFrame, branch_id: int | None = None, track: str | None = None
) -> DataFrame:
    """Filter a report table by branch, track name or both."""
    if branch_id is not None:
        df = df.filter(col("branch_id") == branch_id)
    if track is not None:
        df = df.filter(col("track") == track)
    return df


def filter_school_to_branch(school: School, branch_id: int) -> School:
    """Return the school restricted to one branch's members.

    If the filtered members table is small enough to broadcast, other users' events are dropped at the scan.
    Otherwise they are dropped by the members join, after the log has been aggregated.
    """
    members = filter_branch_and_track(school.table("members"), branch_id)
    branch = school.with_table("members", members)
    if not branch.is_small("members"):
        return branch
    return branch.with_table(
        "activity",
        school.table("activity").join(broadcast(members), "user_id", "left_semi"),
    )


def split_by_arrival_date(
    log: DataFrame, arrival_column: str, start_dates: Sequence[date]
) -> list[DataFrame]:
    """Split a log into batches by the UTC date of ``arrival_column``. Every row belongs to exactly one batch.

    Each of the ascending ``start_dates`` begins a new batch. The first batch holds earlier and null arrival times.
    """
    arrival_epoch = col(arrival_column)
    boundaries = [midnight_epoch(day) for day in start_dates]
    return [
        log.filter(arrival_epoch.isNull() | (arrival_epoch < boundaries[0])),
        *(
            log.filter((arrival_epoch >= start) & (arrival_epoch < end))
            for start, end in pairwise(boundaries)
        ),
        log.filter(arrival_epoch >= boundaries[-1]),
    ]
