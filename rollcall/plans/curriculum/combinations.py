"""Frequent itemset mining for tracks that are often taken together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, product, size, sort_array

from rollcall.operators.catalogue import join_track_names
from rollcall.operators.events import usable_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize


def track_combinations(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    inverse_min_support: int = 500,
) -> DataFrame:
    """Find sets of two or more track names with at least two users and support of at least ``1 / inverse_min_support``.

    ``lift`` is the ratio of observed support to that expected by chance. FP-growth merges identical baskets
    into prefix trees before the shuffle and never enumerates the subsets of a user's basket.
    """
    school = School(spark, source)
    learners = usable_events(school, settings).select("user_id", "track_id").distinct()
    baskets = materialize(
        join_track_names(learners, school)
        .filter(col("track").isNotNull())
        .groupBy("user_id")
        .agg(collect_set("track").alias("items"))
        .select("items")
    )
    basket_count = max(2, baskets.count())
    min_users = max(2, math.ceil(basket_count / inverse_min_support))
    # FPGrowth rounds minSupport up to a whole user count; subtract 0.5 so float error cannot shift the threshold.
    fp_growth = FPGrowth(minSupport=(min_users - 0.5) / basket_count)
    frequent_itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.select(
            sort_array("items").alias("track_set"),
            size("items").alias("set_size"),
            col("freq").alias("users"),
            (col("freq") / basket_count).alias("support"),
        )
    )
    track_support = frequent_itemsets.filter(col("set_size") == 1).select(
        col("track_set")[0].alias("track"), col("support").alias("single_support")
    )
    return (
        frequent_itemsets.filter(col("set_size") > 1)
        .withColumn("track", explode("track_set"))
        .join(track_support, "track")
        .groupBy(*frequent_itemsets.columns)
        .agg((col("support") / product("single_support")).alias("lift"))
    )
