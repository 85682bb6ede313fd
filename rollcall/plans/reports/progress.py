"""Weekly lesson progress per member and track."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    isnull,
    size,
    when,
)

from rollcall.functions.dates import cohort_label
from rollcall.functions.text import full_name
from rollcall.operators.attendance import (
    join_members,
    max_lesson_no_at_period_end,
    aggregate_track_days,
    is_daily_top_lesson,
    is_daily_top_lesson_at_period_end,
)
from rollcall.operators.catalogue import join_track_names
from rollcall.operators.events import report_events
from rollcall.operators.ordering import add_row_numbers_materialized
from rollcall.operators.roles import join_member_roles, staff_flag
from rollcall.periods import WEEK
from rollcall.plans.reports.fact import build_learner_weeks, week_columns
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

IDENTIFYING_COLUMNS = ("first_name", "last_name", "email", "joined_date", "track")


def member_progress(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekly and overall highest lessons and the number of weeks attended per member and track name.

    The lead-in has no column but counts as an extra week. ``row_idx`` numbers a branch's rows by user and track.
    """
    return build_progress_table(
        materialize_learners(School(spark, source), settings), settings
    )


def member_progress_sunday(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the progress table for a run on the Sunday of the run date's week, with trailing weeks hidden."""
    return member_progress(spark, source, settings.on(settings.current_week))


def progress_changes(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the progress rows whose highest lesson has changed since last week's report.

    ``change`` is ``new``, ``advanced``, ``gone``, or ``lower`` if the previous highest lesson is now outside
    the period. Last week's report is rebuilt from the events logged by then, so late-arriving progress also
    counts as a change. Both reports are computed in a single pass over the log.
    """
    school = School(spark, source)
    lesson_date = col("lesson_date")
    previous_period = settings.on(settings.run_date - WEEK).period
    current_period = settings.period
    events = report_events(
        school, settings, replace(current_period, first_day=previous_period.first_day)
    )
    track_days = aggregate_track_days(
        events, max_lesson_no_at_period_end(previous_period)
    ).select(
        "user_id",
        "track_id",
        when(
            is_daily_top_lesson_at_period_end()
            & (lesson_date <= previous_period.last_day),
            col("sent_lesson_no"),
        ).alias("lesson_before"),
        when(
            is_daily_top_lesson() & (lesson_date >= current_period.first_day),
            col("lesson_no"),
        ).alias("lesson_now"),
    )
    learners = (
        join_track_names(track_days, school)
        .groupBy("user_id", "track")
        .agg(*(F.max(name).alias(name) for name in ("lesson_before", "lesson_now")))
    )
    before = col("lesson_before")
    after = col("lesson_now")
    change_type = (
        when(before.isNull(), "new")
        .when(after.isNull(), "gone")
        .when(after > before, "advanced")
    )
    return filter_identified(
        join_members(learners.filter(~before.eqNullSafe(after)), school, settings)
    ).select(
        "branch_id",
        "user_id",
        "track",
        before,
        after,
        change_type.otherwise("lower").alias("change"),
    )


def visible_week_columns(settings: Settings) -> list[str]:
    """Return the progress table's week columns. A Sunday run spans an extra week and hides the trailing weeks."""
    weeks = week_columns(settings.period)
    hidden_count = (
        settings.sunday_trim if settings.run_date == settings.current_week else 0
    )
    return weeks[: max(0, len(weeks) - hidden_count)]


def filter_identified(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any identifying column. These rows still count in the summary."""
    return df.dropna(subset=list(IDENTIFYING_COLUMNS))


def materialize_learners(school: School, settings: Settings) -> DataFrame:
    """Materialize :func:`build_learner_weeks` with the ``staff`` flag for reuse by the summary and progress tables."""
    learners = build_learner_weeks(school, settings)
    with_roles = join_member_roles(learners, school, settings, staff_only=True)
    return materialize(with_roles.select(*learners.columns, staff_flag(settings)))


def build_progress_table(learners: DataFrame, settings: Settings) -> DataFrame:
    """Build the progress table from the output of :func:`materialize_learners`.

    Hidden weeks still count towards ``attendance`` and ``max_lesson``.
    """
    all_weeks = ["lead_in", *week_columns(settings.period)]
    progress = filter_identified(learners).select(
        "branch_id",
        "user_id",
        *IDENTIFYING_COLUMNS,
        "staff",
        size(array_remove(array(*map(isnull, all_weeks)), True))
        .cast("long")
        .alias("attendance"),
        array_max(array(*all_weeks)).alias("max_lesson"),
        *visible_week_columns(settings),
    )
    return add_row_numbers_materialized(
        progress, "branch_id", ["user_id", "track"], "row_idx"
    ).select(
        "branch_id",
        "user_id",
        "row_idx",
        full_name(col("first_name"), col("last_name")).alias("full_name"),
        "staff",
        "email",
        cohort_label(col("joined_date")).alias("joined"),
        "track",
        "attendance",
        "max_lesson",
        *visible_week_columns(settings),
    )
