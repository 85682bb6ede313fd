"""Exact quantiles of durations, without collecting all of a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from rollcall.storage.scratch import materialize

# 32-bit durations fall into at most 2**17 buckets of at most 2**15 distinct values each.
_BUCKET_BITS = 15


def percentile_rank(percentile: int) -> Column:
    """Return the rank of ``percentile`` within a group, using the nearest-rank method."""
    return expr(f"(group_size * {percentile} + 99) div 100")


def upper_median_rank() -> Column:
    """Return the rank of the upper median. Use ``percentile_rank(50)`` for the lower median."""
    return expr("group_size div 2 + 1")


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group, with a column holding the value at each named, one-based rank.

    ``counts`` holds the ``count`` of each integer in ``value_column`` per group, and is read twice.
    A coarse histogram finds the bucket containing each rank; only those buckets are then sorted.
    Null keys are grouped like any other key.
    """
    bucketed = counts.select(
        struct(*keys).alias("group"),
        shiftright(value_column, _BUCKET_BITS).alias("bucket"),
        value_column,
        "count",
    )
    group_window = Window.partitionBy("group")
    targets = array(
        *(
            struct(lit(name).alias("target"), rank.alias("rank"))
            for name, rank in ranks.items()
        )
    )
    target_buckets = materialize(
        bucketed.groupBy("group", "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("bucket"))
                - col("size"),
                "group_size": F.sum("size").over(group_window),
            }
        )
        .select("group", "bucket", "size", "before", inline(targets))
        .withColumn("rank", col("rank") - col("before"))
        .filter(col("rank").between(1, col("size")))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group", "target").orderBy(value_column)
    )
    return (
        bucketed.join(target_buckets, ["group", "bucket"])
        .repartition("group")
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("rank"))
        .groupBy("group")
        .agg(
            *(
                F.min(when(col("target") == name, col(value_column))).alias(name)
                for name in ranks
            )
        )
        .select("group.*", *ranks)
    )
