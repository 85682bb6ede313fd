"""Event arrival latency and the impact of late-arriving events on previously sent reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    col,
    count_if,
    date_add,
    expr,
    getbit,
    lit,
    posexplode,
    struct,
)

from rollcall.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    WEEK_SECONDS,
    epoch_to_date,
    is_valid_epoch,
    week_index,
    week_start,
)
from rollcall.functions.stats import sum_if
from rollcall.operators.attendance import (
    join_members,
    max_lesson_no_at_period_end,
    aggregate_track_days,
    is_daily_top_lesson,
    is_daily_top_lesson_at_period_end,
)
from rollcall.operators.catalogue import join_track_names
from rollcall.operators.events import report_events
from rollcall.operators.quantiles import percentile_rank, values_at_ranks
from rollcall.periods import WEEK, Period
from rollcall.plans.reports.summary import expand_to_series
from rollcall.plans.warehouse.compaction import deduplicate_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

_WEEKS_PER_BITMASK = 16


def late_arrival_profile(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the delay in seconds from event time to first arrival, with exact quantiles per week of the full log.

    Use this to decide how long a report should wait for late events. ``missed_week`` counts events
    first logged in a later week.
    """
    event_epoch = col("event_epoch")
    logged_epoch = col("logged_epoch")
    delay = col("delay")
    event_week, logged_week = (
        week_start(epoch_to_date(epoch, settings.time_zone))
        for epoch in (event_epoch, logged_epoch)
    )
    valid_events = (
        School(spark, source)
        .table("activity")
        .filter(is_valid_epoch(event_epoch) & is_valid_epoch(logged_epoch))
    )
    delay_counts = materialize(
        deduplicate_events(valid_events)
        .withColumns(
            {
                "week_start": event_week,
                "delay": logged_epoch - event_epoch,
                "missed": logged_week > event_week,
            }
        )
        .groupBy("week_start", "delay", "missed")
        .count()
    )
    metrics = {
        "events": F.sum("count"),
        "early": sum_if(delay < 0, "count"),
        "over_hour": sum_if(delay > HOUR_SECONDS, "count"),
        "over_day": sum_if(delay > DAY_SECONDS, "count"),
        "over_week": sum_if(delay > WEEK_SECONDS, "count"),
        "missed_week": sum_if(col("missed"), "count"),
    }
    ranks = {
        "delay_p50": percentile_rank(50),
        "delay_p99": percentile_rank(99),
        "max_delay": percentile_rank(100),
    }
    weekly_metrics = delay_counts.groupBy("week_start").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return weekly_metrics.join(
        values_at_ranks(delay_counts, ["week_start"], "delay", ranks), "week_start"
    )


def summary_restatement(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare last week's summary as sent with a restated version that includes late-arriving events.

    Totals never decrease, but a track's count can if a late event in another track becomes the daily top lesson.
    Both versions are computed in a single pass over the log.
    """
    school = School(spark, source)
    previous_settings = settings.on(settings.run_date - WEEK)
    period = previous_settings.period.without_lead_in()
    track_days = aggregate_track_days(
        report_events(school, previous_settings, period),
        max_lesson_no_at_period_end(period),
    ).select(
        "user_id",
        "track_id",
        week_index(col("lesson_date"), period).alias("week_idx"),
        is_daily_top_lesson_at_period_end().alias("sent"),
        is_daily_top_lesson().alias("final"),
    )
    # The rows are still sorted by user, so the join does not need to copy them.
    top_lessons = join_members(
        track_days.filter(col("sent") | col("final")), school, previous_settings
    )
    counts = _count_members(
        expand_to_series(join_track_names(top_lessons, school)),
        ["sent", "final"],
        period,
    )
    return counts.withColumn("difference", col("final_users") - col("sent_users"))


def _count_members(
    member_days: DataFrame, versions: Sequence[str], period: Period
) -> DataFrame:
    """Count distinct members per branch, series and week for each flag in ``versions``, as ``<version>_users``.

    Active weeks are packed into bitmasks, so a task holds one row per member, series and bitmask
    instead of one per active week.
    """
    series_keys = ["branch_id", "is_total", "series"]
    bit = col("week_idx") % _WEEKS_PER_BITMASK
    count_columns = {version: f"{version}_users" for version in versions}
    weekly_counts = (
        struct(
            *(
                count_if(getbit(version, lit(bit_idx)) == 1).alias(name)
                for version, name in count_columns.items()
            )
        )
        for bit_idx in range(_WEEKS_PER_BITMASK)
    )
    week_start_date = date_add(lit(period.first_sunday), (col("base") + col("bit")) * 7)
    return (
        member_days.withColumns({"bit": bit, "base": col("week_idx") - bit})
        .groupBy("user_id", *series_keys, "base")
        .agg(
            *(
                bit_or(expr(f"shiftleft(int({version}), bit)")).alias(version)
                for version in versions
            )
        )
        .groupBy(*series_keys, "base")
        .agg(array(*weekly_counts).alias("weeks"))
        .select(*series_keys, "base", posexplode("weeks").alias("bit", "users"))
        .select(*series_keys, week_start_date.alias("week_start"), "users.*")
        .filter(array_max(array(*count_columns.values())) > 0)
    )
