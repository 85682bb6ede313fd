"""Linear trends fitted to weekly counts. Inactive weeks and the partial final week have full weight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regr_r2, when

from rollcall.operators.series import fit_trend, trend_values
from rollcall.plans.reports.summary import branch_summary
from rollcall.plans.reports.weekly_active import weekly_active_users
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike

TREND_SERIES = "Trendline (Total P+S)"


def activity_trend(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a linear trend to each branch's weekly totals and sum them as ``member_weeks``."""
    totals = weekly_active_users(spark, source, settings)
    return fit_trend(totals, ["branch_id"], F.sum("active_users").alias("member_weeks"))


def track_trends(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a linear trend per branch and track and label its direction. ``r_squared`` is null for a constant series."""
    track_counts = (
        branch_summary(spark, source, settings)
        .filter(~col("is_total"))
        .withColumnRenamed("series", "track")
    )
    has_variance = F.min("active_users") < F.max("active_users")
    r_squared = when(has_variance, regr_r2("active_users", "week_idx")).alias(
        "r_squared"
    )
    direction = (
        when(col("slope") > 0, "up").when(col("slope") < 0, "down").otherwise("flat")
    )
    return fit_trend(track_counts, ["branch_id", "track"], r_squared).withColumn(
        "direction", direction
    )


def chart_series(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each branch's chart data: a ``bar`` per track and week, the ``total`` line and its ``trend``."""
    return build_chart_points(branch_summary(spark, source, settings))


def build_chart_points(summary: DataFrame) -> DataFrame:
    """Convert the summary to chart data, with one point per count and an additional fitted point per total."""
    is_total = col("is_total")
    is_fitted = col("fitted")
    return (
        summary.withColumn("trend", trend_values(["branch_id", "series_idx"]))
        .withColumn(
            "fitted",
            explode(when(is_total, lit([False, True])).otherwise(lit([False]))),
        )
        .select(
            "branch_id",
            when(is_fitted, "trend")
            .when(is_total, "total")
            .otherwise("bar")
            .alias("kind"),
            when(is_fitted, TREND_SERIES).otherwise(col("series")).alias("series"),
            "week_idx",
            "week_label",
            when(is_fitted, col("trend"))
            .otherwise(col("active_users").cast("double"))
            .alias("value"),
        )
    )
