"""Weekly time series: fill in missing weeks and fit trend lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regr_intercept,
    regr_slope,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rollcall.functions.dates import week_spine
from rollcall.functions.stats import round_for_report
from rollcall.periods import Period

# Sentinel ``week_idx`` for rollup rows that cover all weeks.
WHOLE_PERIOD = -1


def densify_weeks(counts: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Return one row per series and week of the period, adding ``week_idx`` and zero-filling missing weeks.

    ``counts`` has one row per ``keys`` and ``week_start``; all its other columns are counts. A series with
    data only outside the period's weeks is all zeros. At most one entry per week is collected for a series.
    """
    measures = [name for name in counts.columns if name not in (*keys, "week_start")]
    is_in_period = col("week_start").between(period.first_sunday, period.last_day)
    entry = when(is_in_period, struct("week_start", struct(*measures)))
    week_counts = try_element_at("by_week", "week_start")
    return (
        counts.groupBy(*keys)
        .agg(map_from_entries(collect_list(entry)).alias("by_week"))
        .select(
            *keys,
            "by_week",
            posexplode(week_spine(period)).alias("week_idx", "week_start"),
        )
        .select(
            *keys,
            "week_idx",
            "week_start",
            *(zeroifnull(week_counts[name]).alias(name) for name in measures),
        )
    )


def fit_trend(
    series: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Fit the least-squares ``slope`` and ``intercept`` of ``active_users`` on ``week_idx``; null for a single week."""
    return series.groupBy(*keys).agg(
        round_for_report(regr_slope("active_users", "week_idx")).alias("slope"),
        round_for_report(regr_intercept("active_users", "week_idx")).alias("intercept"),
        *extra_aggregates,
    )


def trend_values(keys: Sequence[str]) -> Column:
    """Return the fitted value of the series' least-squares line at the row's week."""
    series_window = Window.partitionBy(*keys)
    slope = regr_slope("active_users", "week_idx").over(series_window)
    intercept = regr_intercept("active_users", "week_idx").over(series_window)
    return round_for_report(intercept + slope * col("week_idx"))


def explode_levels(df: DataFrame, **unit_columns: str) -> DataFrame:
    """Explode each row into the ``school`` level (unit 0) and each named level, adding ``level`` and ``unit_id``."""
    units = {"school": lit(0).cast("bigint")} | {
        level: col(column) for level, column in unit_columns.items()
    }
    levels = (
        struct(lit(level).alias("level"), unit.alias("unit_id"))
        for level, unit in units.items()
    )
    return df.select("*", inline(array(*levels)))
