"""Weekly active members per branch, in total and by track."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    when,
)

from rollcall.functions.dates import week_label
from rollcall.periods import Period
from rollcall.plans.reports.fact import build_learner_weeks, week_columns
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

TOTAL_SERIES = "Total participants+staff"


def branch_summary(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct active members per branch, series and week, filling inactive weeks with 0.

    Series 0 is the total, including staff, followed by the track names in code-point order. A member
    can be in several tracks and a track name can be null, so track counts need not sum to the total.
    """
    return unpivot_summary(pivot_summary(spark, source, settings), settings.period)


def pivot_summary(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary in wide format, with one row per branch and series and one column per week."""
    return count_members_by_series(
        build_learner_weeks(School(spark, source), settings), settings.period
    )


def expand_to_series(df: DataFrame) -> DataFrame:
    """Explode each row into the total series and its ``track`` series, if not null. Adds ``is_total, series``."""
    return (
        df.withColumn("is_total", explode(lit([True, False])))
        .withColumn(
            "series", when(col("is_total"), TOTAL_SERIES).otherwise(col("track"))
        )
        .filter(col("series").isNotNull())
    )


def count_members_by_series(learners: DataFrame, period: Period) -> DataFrame:
    """Aggregate :func:`build_learner_weeks` output to one row per branch and series, with weekly member counts."""
    weeks = week_columns(period)
    series_window = Window.partitionBy("branch_id").orderBy(desc("is_total"), "series")
    return (
        expand_to_series(learners)
        .groupBy("user_id", "branch_id", "is_total", "series")
        .agg(*(expr(f"max({week}) AS {week}") for week in weeks))
        .groupBy("branch_id", "is_total", "series")
        .agg(*(expr(f"count({week}) AS {week}") for week in weeks))
        .select(
            "branch_id",
            (row_number().over(series_window) - 1).alias("series_idx"),
            "is_total",
            "series",
            *weeks,
        )
    )


def unpivot_summary(wide_summary: DataFrame, period: Period) -> DataFrame:
    """Unpivot :func:`count_members_by_series` output to one row per branch, series and week."""
    series_keys = ["branch_id", "series_idx", "is_total", "series"]
    week_start_date = date_add(lit(period.first_sunday), col("week_idx") * 7)
    weekly_counts = wide_summary.select(
        *series_keys,
        posexplode(array(*week_columns(period))).alias("week_idx", "active_users"),
    )
    return weekly_counts.select(
        *series_keys,
        "week_idx",
        week_start_date.alias("week_start"),
        week_label(week_start_date).alias("week_label"),
        "active_users",
    )
