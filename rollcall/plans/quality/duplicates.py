"""Entity resolution for likely duplicate accounts, which inflate member counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    when,
)

from rollcall.functions.text import normalize_for_comparison
from rollcall.operators.attendance import member_weeks
from rollcall.operators.graphs import connected_components
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize


def duplicate_account_groups(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group accounts that are transitively linked by a shared email address or a shared name and branch.

    ``group_id`` is the group's minimum user id. To avoid pairwise comparisons, each account links to the
    minimum user id with the same match key, so even a key shared by millions costs one row per account.
    """
    links = materialize(_link_to_min_accounts(School(spark, source).table("members")))
    components = connected_components(
        links.filter(col("high") > col("low")).select("high", "low")
    )
    grouped_accounts = links.join(components, col("low") == col("node"), "left").select(
        "user_id", "branch_id", coalesce("root", "low").alias("group_id")
    )
    group_sizes = grouped_accounts.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("branch_id").alias("branch_count"),
    )
    # Materialize the aggregate before joining so that a skewed group can be split across tasks.
    return grouped_accounts.join(materialize(group_sizes), "group_id").select(
        "user_id", "group_id", "group_size", "branch_count"
    )


def weekly_active_people(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count weekly active users per branch, both as reported and after deduplicating accounts."""
    duplicate_groups = duplicate_account_groups(spark, source, settings)
    return (
        member_weeks(School(spark, source), settings, settings.period.without_lead_in())
        .join(duplicate_groups, "user_id", "left")
        .groupBy("branch_id", "week_start")
        .agg(
            count("*").alias("active_users"),
            (count("group_id") - count_distinct("group_id")).alias("extra_accounts"),
        )
        .withColumn("active_people", col("active_users") - col("extra_accounts"))
    )


def _link_to_min_accounts(members: DataFrame) -> DataFrame:
    """Link members to the minimum user id of each match key they share, returned as ``low`` and ``high``."""
    email, first_name, last_name = (
        normalize_for_comparison(col(name))
        for name in ("email", "first_name", "last_name")
    )
    email_key = when(
        email.contains("@") & ~email.endswith(".invalid"), concat(lit("@"), email)
    )
    # Length-prefix the first name so that the key is unambiguous whatever characters the names contain.
    name_key = concat(
        col("branch_id").cast("string"),
        lit(":"),
        length(first_name),
        lit(":"),
        first_name,
        last_name,
    )
    match_keys = members.select(
        "user_id", "branch_id", explode(array(email_key, name_key)).alias("trait")
    )
    match_keys = match_keys.filter(col("trait").isNotNull())
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("user_id").alias("leader"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    return (
        match_keys.join(materialize(shared_keys), "trait")
        .groupBy("user_id", "branch_id")
        .agg(F.min("leader").alias("low"), F.max("leader").alias("high"))
    )
