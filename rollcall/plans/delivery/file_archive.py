"""Look up archived branch files by archive key and find those that exceed a retention limit."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    rank,
    when,
    zeroifnull,
)

from rollcall.periods import WEEK
from rollcall.plans.delivery.run_checks import compute_file_totals, list_stored_files
from rollcall.plans.delivery.weekly_run import ReportFolders, run_weekly_report
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sinks.branch_files import read_csv_records
from rollcall.sinks.publishing import COMMIT_RECORD_SCHEMA, get_commit_records_path
from rollcall.sources.connectors import SourceLike
from rollcall.storage.folders import list_names, list_partition_values
from rollcall.storage.parallel import run_concurrently
from rollcall.storage.scratch import (
    materialize,
    create_scratch_path,
    create_scratch_folder,
)
from rollcall.storage.tables import empty_table
from rollcall.storage.versions import VersionedFolder

# Report types, in attachment order.
REPORT_KINDS = ["summary", "chart", "progress"]

_REPORT_KEY = ["run_date", "branch_id"]


class FileArchive:
    """Reader for the files archived by weekly runs. It does not depend on the source tables or the output copies."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def files(self) -> DataFrame:
        """Return each report's current files as ``run_date, branch_id, kind, archive_key, file_name, path, segments``."""
        schema = f"{COMMIT_RECORD_SCHEMA}, run_date date, version int"
        paths = [
            get_commit_records_path(version.path)
            for date_folder in self._dates().values()
            for version in date_folder.live()
        ]
        reader = self.spark.read.schema(schema).options(
            basePath=self.folder, mode="FAILFAST"
        )
        commit_records = (
            reader.json(paths) if paths else empty_table(self.spark, schema)
        )
        version_rank = rank().over(
            Window.partitionBy(*_REPORT_KEY).orderBy(desc("version"))
        )
        latest_files = (
            commit_records.withColumn("age", version_rank)
            .filter(col("age") == 1)
            .select(*_REPORT_KEY, inline("files"))
        )
        kind = get(lit(REPORT_KINDS), "position").alias("kind")
        path = col("archive_path").alias("path")
        return latest_files.select(
            *_REPORT_KEY, kind, "archive_key", "file_name", path, "segments"
        )

    def find(self, keys: DataFrame) -> DataFrame:
        """Return files whose ``archive_key`` exactly matches one of ``keys``, with the count per key in ``matches``.

        Branches with the same name have the same archive keys. Unknown keys return no rows.
        """
        matched_files = self.files().join(keys, "archive_key", "left_semi")
        return matched_files.withColumn(
            "matches", F.count("*").over(Window.partitionBy("archive_key"))
        )

    def expired(self, limit: int) -> list[str]:
        """Return the paths to delete so that each branch retains only its latest ``limit`` run dates.

        All versions of an expired date are included, even superseded ones. Commit records precede their data
        files, so deleting in order never leaves a dangling record. The caller is responsible for the deletion.
        """
        if limit < 1:
            raise ValueError(
                f"An archive must keep at least one report per branch, not {limit}"
            )
        paths, newer_report_counts = [], defaultdict(int)
        for _, date_folder in sorted(self._dates().items(), reverse=True):
            branches_at_limit = {
                branch
                for branch, count in newer_report_counts.items()
                if count >= limit
            }
            for folder in (
                date_folder.version(number).path
                for number in date_folder.written_numbers()
            ):
                paths += [
                    f"{get_commit_records_path(folder)}/{branch}.json"
                    for branch in self._recorded(folder)
                    if branch in branches_at_limit
                ]
                stored_branches = list_partition_values(self.spark, folder, "branch_id")
                paths += [
                    f"{folder}/branch_id={branch}"
                    for branch in stored_branches
                    if branch in branches_at_limit
                ]
            for branch in {
                branch
                for version in date_folder.live()
                for branch in self._recorded(version.path)
            }:
                newer_report_counts[branch] += 1
        return paths

    def _dates(self) -> dict[str, VersionedFolder]:
        run_dates = list_partition_values(self.spark, self.folder, "run_date")
        return {
            run_date: VersionedFolder(self.spark, f"{self.folder}/run_date={run_date}")
            for run_date in run_dates
        }

    def _recorded(self, version_path: str) -> list[str]:
        file_names = list_names(self.spark, get_commit_records_path(version_path))
        return [
            name.removesuffix(".json") for name in file_names if name.endswith(".json")
        ]


def archive_file_lookup(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Run last week's and this week's reports, then look up each file by archive key and count its data rows."""
    folders = ReportFolders.under(folder or create_scratch_path(spark, "weekly-runs"))
    weekly_settings = (settings.on(settings.run_date - WEEK), settings)
    previous_run, current_run = run_concurrently(
        spark,
        [
            partial(run_weekly_report, spark, source, run_settings, folders)
            for run_settings in weekly_settings
        ],
    )
    keys = (
        previous_run.manifest()
        .union(current_run.manifest())
        .select(explode("archive_keys").alias("archive_key"))
    )

    matched_files = FileArchive(spark, folders.archive).find(keys)
    group_columns = [*_REPORT_KEY, "kind", "archive_key", "matches"]
    records = read_csv_records(
        matched_files.select(
            *group_columns, "path", "segments", col("path").alias("place")
        )
    )
    return records.groupBy(*group_columns, col("place").alias("path")).agg(
        (F.count("*") - 1).alias("records")
    )


def archive_retention(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 2,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Build a scratch archive, apply a retention limit, and return each report's status and remaining totals.

    The default run dates, in write order, are four weeks ago, today and eight weeks ago. The job takes no folder
    argument because it only deletes files it has just written. For a real archive, see ``rollcall expired``.
    """
    scratch_folder = create_scratch_folder(spark, "retention")
    folders = ReportFolders.under(scratch_folder.path)
    for run_date in run_dates or [
        settings.run_date - WEEK * weeks_ago for weeks_ago in (4, 0, 8)
    ]:
        run_weekly_report(spark, source, settings.on(run_date), folders)
    archive = FileArchive(spark, folders.archive)
    all_reports = materialize(archive.files().select(*_REPORT_KEY).distinct())
    for path in archive.expired(limit):
        scratch_folder.discard(path)

    retained_files = materialize(archive.files())
    stored_counts = (
        list_stored_files(spark, folders.archive)
        .groupBy(*_REPORT_KEY)
        .agg(F.count("*").alias("files_left"))
    )
    committed_counts = retained_files.groupBy(*_REPORT_KEY).agg(
        F.count("*").alias("files_listed")
    )
    return (
        all_reports.join(stored_counts, _REPORT_KEY, "left")
        .join(committed_counts, _REPORT_KEY, "left")
        .join(compute_file_totals(retained_files, _REPORT_KEY), _REPORT_KEY, "left")
        .select(
            *_REPORT_KEY,
            when(col("files_listed").isNull(), "expired")
            .otherwise("kept")
            .alias("status"),
            *(zeroifnull(name).alias(name) for name in ("files_left", "files_listed")),
            "progress_rows",
            "member_weeks",
        )
    )
