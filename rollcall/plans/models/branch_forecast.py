"""Forecast of weekly active members per branch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    lit,
    percentile,
    posexplode,
    zeroifnull,
)

from rollcall.functions.stats import array_median
from rollcall.operators.attendance import branch_week_counts
from rollcall.operators.series import densify_weeks
from rollcall.periods import DAY, WEEK, Period
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

LEVEL_WINDOW_WEEKS = 4
TRAINING_WEEKS = 12
NUM_BACKTESTS = 12

# Candidate exponents for the growth factor, from 0 (no growth) to 1 (undamped). One is selected by backtesting.
DAMPING_FACTORS = (0.0, 0.25, 0.5, 0.75, 1.0)


def weekly_active_forecast(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    horizon: int = 4,
) -> DataFrame:
    """Forecast each branch's last ``horizon`` complete weeks from earlier weeks, with their mean as the ``baseline``.

    A forecast is the branch's level (its trailing four-week median) times the damped growth factor for that
    lead time. Growth is pooled across branches, since small branches are too noisy to fit individually:
    it is the factor that minimises absolute error over the twelve weeks before the forecast origin.
    The damping factor minimises error over the latest ``NUM_BACKTESTS`` forecasts fully observed by the cutoff.
    """
    cutoff = settings.current_week - WEEK * horizon
    history_weeks = max(
        settings.weeks,
        NUM_BACKTESTS + TRAINING_WEEKS + 2 * horizon + LEVEL_WINDOW_WEEKS,
    )
    period = Period(
        cutoff - WEEK * history_weeks, settings.current_week - DAY, settings.time_zone
    )
    branch_window = Window.partitionBy("branch_id")
    week_idx = col("week_idx")
    weekly_counts = (
        branch_week_counts(School(spark, source), settings)
        .withColumn("has_history", F.min("week_start").over(branch_window) < cutoff)
        .filter("has_history")
        .drop("has_history")
    )

    ordered_window = branch_window.orderBy(week_idx)
    user_counts = collect_list("active_users")
    origins = densify_weeks(weekly_counts, ["branch_id"], period).select(
        "branch_id",
        week_idx,
        array_median(
            user_counts.over(ordered_window.rowsBetween(-LEVEL_WINDOW_WEEKS, -1))
        ).alias("level"),
        avg("active_users")
        .over(ordered_window.rowsBetween(-settings.weeks, -1))
        .alias("baseline"),
        user_counts.over(ordered_window.rowsBetween(0, horizon - 1)).alias("outcomes"),
    )
    examples = materialize(
        origins.select("*", posexplode("outcomes").alias("ahead", "actual_users")).drop(
            "outcomes"
        )
    )

    level, origin = col("level"), col("origin")
    backtest_origins = [
        history_weeks - horizon - offset for offset in range(NUM_BACKTESTS)
    ]
    growth_factors = (
        examples.withColumn("origin", explode(lit([*backtest_origins, history_weeks])))
        .filter(
            (week_idx + col("ahead")).between(origin - TRAINING_WEEKS, origin - 1)
            & (level > 0)
        )
        .groupBy(origin.alias("week_idx"), "ahead")
        .agg(
            percentile(F.round(col("actual_users") / level, 3), 0.5, ceil(level)).alias(
                "growth"
            )
        )
    )
    examples = examples.join(materialize(growth_factors), ["week_idx", "ahead"], "left")
    forecasts = [
        level * F.pow(coalesce("growth", lit(1.0)), damping)
        for damping in DAMPING_FACTORS
    ]
    error_exprs = (
        F.round(zeroifnull(F.sum(F.abs(forecast - col("actual_users")))), 3)
        for forecast in forecasts
    )
    errors = list(
        examples.filter(week_idx.isin(backtest_origins)).agg(*error_exprs).first()
    )
    return examples.filter(week_idx == history_weeks).select(
        "branch_id",
        date_add(lit(cutoff), col("ahead") * 7).alias("week_start"),
        "actual_users",
        "baseline",
        forecasts[errors.index(min(errors))].alias("forecast"),
    )
