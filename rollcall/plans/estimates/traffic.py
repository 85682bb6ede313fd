"""Approximate event statistics: heavy-hitter accounts and quantiles of the time between events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
)

from rollcall.functions.dates import week_start
from rollcall.operators.events import event_date, usable_events
from rollcall.operators.ordering import find_transitions
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School

GAP_PERCENTILES = (25, 50, 75, 90, 99)
_PERCENTILE_ACCURACY = 1_000

# An account is a heavy hitter if it produces more than 1 / HEAVY_HITTER_DIVISOR of a week's events.
HEAVY_HITTER_DIVISOR = 500
# At this size, the sketch never undercounts, and overcounts by less than 0.05% of the week's events.
_MAX_TRACKED_ACCOUNTS = 6_000


def approx_heavy_accounts(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accounts with more than 0.2% of a week's events, which are likely shared or scripted.

    Each task keeps a frequent-items sketch per week, which avoids shuffling per-user rows.
    There are no false negatives.
    """
    top_k = call_function(
        "approx_top_k",
        col("user_id"),
        lit(2 * HEAVY_HITTER_DIVISOR),
        lit(_MAX_TRACKED_ACCOUNTS),
    )
    return (
        usable_events(School(spark, source), settings)
        .groupBy(week_start(event_date(settings)).alias("week_start"))
        .agg(top_k.alias("top"), count("*").alias("week_events"))
        .select(
            "week_start", inline("top").alias("user_id", "approx_events"), "week_events"
        )
        .filter(col("approx_events") * HEAVY_HITTER_DIVISOR > col("week_events"))
    )


def approx_return_gap_quantiles(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate per-track quantiles of the seconds between a learner's events, to tune session and reminder thresholds.

    Each quantile is an observed gap with a rank error of at most 0.1 percentage points.
    """
    events = usable_events(School(spark, source), settings).filter(
        col("track_id").isNotNull()
    )
    gap = col("current") - col("previous")
    probabilities = [percent / 100 for percent in GAP_PERCENTILES]
    return (
        find_transitions(events, ["track_id"], "event_epoch")
        .groupBy("track_id")
        .agg(
            count("*").alias("gaps"),
            percentile_approx(gap, probabilities, _PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "track_id", "gaps", posexplode("quantiles").alias("position", "gap_seconds")
        )
        .select(
            "track_id",
            get(lit(list(GAP_PERCENTILES)), "position").alias("pct"),
            "gaps",
            "gap_seconds",
        )
    )
