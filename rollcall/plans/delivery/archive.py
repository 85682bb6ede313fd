"""A queryable history of every run's summary and progress tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from rollcall.functions.stats import sum_if
from rollcall.periods import WEEK
from rollcall.plans.reports.progress import (
    build_progress_table,
    visible_week_columns,
    materialize_learners,
)
from rollcall.plans.reports.summary import count_members_by_series, unpivot_summary
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.folders import list_names
from rollcall.storage.parallel import run_concurrently
from rollcall.storage.scratch import create_scratch_path
from rollcall.storage.tables import empty_table
from rollcall.storage.versions import VersionedFolder

# The progress table stores weeks in a single array column because the number of weeks varies by run.
ARCHIVED_TABLES = {
    "summary": (
        "series_idx int, is_total boolean, series string, week_idx int, week_start date, week_label string, "
        "active_users bigint, branch_id bigint"
    ),
    "progress": (
        "user_id bigint, row_idx bigint, full_name string, staff string, email string, joined string, "
        "track string, attendance bigint, max_lesson int, weeks array<int>, branch_id bigint"
    ),
}


class ReportArchive:
    """Report tables stored under ``run_date=<date>/version=<n>/<table>/branch_id=<id>`` for partition pruning."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def archive_snapshot(self, source: SourceLike, settings: Settings) -> None:
        """Archive one run, atomically replacing both tables for its run date. Other dates are unaffected."""
        school = School(self.spark, source)
        week_columns = visible_week_columns(settings)
        learners = materialize_learners(school, settings)

        def write_summary(path: str) -> None:
            summary = count_members_by_series(learners, settings.period)
            _write_by_branch(
                unpivot_summary(summary, settings.period), f"{path}/summary"
            )

        def write_progress(path: str) -> None:
            progress = build_progress_table(learners, settings)
            progress = progress.withColumn(
                "weeks", array(*week_columns).cast("array<int>")
            )
            _write_by_branch(progress.drop(*week_columns), f"{path}/progress")

        with self._versions(settings.run_date).new_version() as path:
            run_concurrently(
                self.spark,
                [partial(write_summary, path), partial(write_progress, path)],
            )

    def run_dates(self) -> list[date]:
        """Return the run dates that have a committed version."""
        partition_names = [
            name
            for name in list_names(self.spark, self.folder)
            if name.startswith("run_date=")
        ]
        dates = [
            date.fromisoformat(name.removeprefix("run_date="))
            for name in partition_names
        ]
        return [run_date for run_date in dates if self._versions(run_date).committed()]

    def read(self, table: str, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read ``summary`` or ``progress`` for the given run dates (all by default), adding a ``run_date`` column."""
        schema = ARCHIVED_TABLES[table]
        snapshots = (
            self.spark.read.schema(schema)
            .parquet(f"{self._versions(run_date).current()}/{table}")
            .withColumn("run_date", lit(run_date))
            for run_date in (self.run_dates() if run_dates is None else run_dates)
        )
        return reduce(
            DataFrame.unionByName,
            snapshots,
            empty_table(self.spark, f"run_date date, {schema}"),
        )

    def _versions(self, run_date: date) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/run_date={run_date}")


def report_archive(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Archive the given runs sequentially and return size metrics for every archived report.

    Defaults to last week's run, this week's run and an idempotent rerun of this week's.
    """
    archive = ReportArchive(spark, folder or create_scratch_path(spark, "archive"))
    for run_date in run_dates or (
        settings.run_date - WEEK,
        settings.run_date,
        settings.run_date,
    ):
        archive.archive_snapshot(source, settings.on(run_date))

    report_key = ["run_date", "branch_id"]
    summary_stats = (
        archive.read("summary")
        .groupBy(*report_key)
        .agg(
            count_if(col("week_idx") == 0).alias("series_count"),
            count("*").alias("summary_cells"),
            sum_if(col("is_total"), "active_users").alias("member_weeks"),
        )
    )
    progress_stats = (
        archive.read("progress")
        .groupBy(*report_key)
        .agg(
            count("*").alias("progress_rows"),
            F.sum("attendance").alias("attendance_sum"),
        )
    )
    return summary_stats.join(progress_stats, report_key, "left").fillna(
        {"progress_rows": 0, "attendance_sum": 0}
    )


def _write_by_branch(df: DataFrame, path: str) -> None:
    df.hint("rebalance", "branch_id").write.partitionBy("branch_id").parquet(path)
