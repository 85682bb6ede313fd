"""Purge the history of deleted accounts from the stored snapshot."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, trunc

from rollcall.functions.dates import epoch_to_utc_date
from rollcall.functions.stats import sum_if
from rollcall.operators.skew import salted_join
from rollcall.plans.warehouse.extract import open_snapshot, write_snapshot
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import ParquetSource, SourceLike
from rollcall.sources.schemas import DATABASE_TABLES
from rollcall.storage.parallel import run_concurrently
from rollcall.storage.scratch import materialize, create_scratch_folder
from rollcall.storage.versions import VersionedFolder

# Maps each member history table to its timestamp column.
HISTORY_TIME_COLUMNS = {"activity": "event_epoch", "role_assignments": "modified_epoch"}

_TABLE_MONTH_KEY = ["table_name", "month_start"]


def deleted_member_purge(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create a scratch snapshot, purge deleted accounts' history from all its files and return the purge counts.

    This job has no folder parameter because it only deletes files it has just written. To purge a persistent
    snapshot, use ``rollcall purge``.
    """
    scratch_folder = create_scratch_folder(spark, "purge")
    write_snapshot(spark, source, scratch_folder.path)
    counts = purge_snapshot(spark, scratch_folder.path)
    for path in VersionedFolder(spark, scratch_folder.path).superseded():
        scratch_folder.discard(path)
    return counts


def purge_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the snapshot in ``folder`` without the rows of users missing from its ``members`` table.

    Returns purged and retained row and user counts per table and UTC month, also stored in the new version as
    ``purge_counts``. The purge is complete only after the owner deletes the folder's ``superseded`` versions.
    """
    old_snapshot = open_snapshot(spark, folder)
    members = old_snapshot.scan_table(spark, "members")
    purged_counts = materialize(
        _count_rows_by_user_month(spark, old_snapshot)
        .dropna(subset="user_id")
        .join(members, "user_id", "left_anti")
    )
    # There are few deleted accounts, so this is usually broadcast, which avoids shuffling the log.
    deleted_users = materialize(
        purged_counts.select("user_id", lit(True).alias("is_erased")).distinct()
    )

    def rewrite_table(name: str, path: str) -> None:
        df = old_snapshot.scan_table(spark, name)
        if name in HISTORY_TIME_COLUMNS:
            df = (
                salted_join(df, deleted_users, "user_id", "left")
                .filter(col("is_erased").isNull())
                .select(df.columns)
            )
        df.write.parquet(path)

    with VersionedFolder(spark, folder).new_version() as version_path:
        new_snapshot = ParquetSource(version_path)
        run_concurrently(
            spark,
            [
                partial(rewrite_table, name, new_snapshot.path(name))
                for name in DATABASE_TABLES
            ],
        )
        _summarize_purge(
            purged_counts, _count_rows_by_user_month(spark, new_snapshot)
        ).write.parquet(new_snapshot.path("purge_counts"))
    return spark.read.parquet(new_snapshot.path("purge_counts"))


def _count_rows_by_user_month(
    spark: SparkSession, snapshot: ParquetSource
) -> DataFrame:
    month_exprs = {
        name: trunc(epoch_to_utc_date(col(time_column)), "month")
        for name, time_column in HISTORY_TIME_COLUMNS.items()
    }
    history_dfs = (
        snapshot.scan_table(spark, name).select(lit(name), month_exprs[name], "user_id")
        for name in HISTORY_TIME_COLUMNS
    )
    return (
        reduce(DataFrame.union, history_dfs)
        .toDF(*_TABLE_MONTH_KEY, "user_id")
        .groupBy(*_TABLE_MONTH_KEY, "user_id")
        .count()
    )


def _summarize_purge(purged_counts: DataFrame, retained_counts: DataFrame) -> DataFrame:
    is_erased = col("is_erased")
    return (
        purged_counts.withColumn("is_erased", lit(True))
        .unionByName(retained_counts.withColumn("is_erased", lit(False)))
        .groupBy(*_TABLE_MONTH_KEY)
        .agg(
            sum_if(is_erased, "count").alias("erased_rows"),
            count_if(is_erased).alias("erased_users"),
            sum_if(~is_erased, "count").alias("kept_rows"),
            count_if(~is_erased & col("user_id").isNotNull()).alias("kept_users"),
        )
    )
