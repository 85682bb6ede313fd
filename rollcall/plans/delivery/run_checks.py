"""Run the weekly report in each of its modes and compute control totals from the output files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    when,
    zeroifnull,
)

from rollcall.functions.stats import sum_if
from rollcall.operators.series import fit_trend
from rollcall.plans.delivery.manifest import get_directory_recipients
from rollcall.plans.delivery.sheets import (
    CHART_COLUMNS,
    CHART_DATA_FILE,
    PROGRESS_FILE,
    PROGRESS_HEADERS,
    SUMMARY_FILE,
)
from rollcall.plans.delivery.weekly_run import (
    ReportFolders,
    ReportRun,
    run_weekly_report,
)
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sinks.branch_files import read_csv_records
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.folders import create_marker
from rollcall.storage.scratch import create_scratch_path

TEST_RECIPIENT = "qa@example.org"


def weekly_report_all_branches(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Run the weekly report and return message and file control totals for each reported branch."""
    run = run_weekly_report(spark, source, settings, _resolve_folders(spark, folder))
    return compute_control_totals(run).drop("attempt")


def weekly_report_test_recipient(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    recipient: str = TEST_RECIPIENT,
) -> DataFrame:
    """Run the weekly report for a test recipient and return its messages with their files' row counts."""
    run = run_weekly_report(
        spark, source, settings, _resolve_folders(spark, folder), recipient=recipient
    )
    return (
        run.manifest()
        .join(compute_file_totals(run.files()), "branch_id")
        .select(
            "branch_id",
            "recipient",
            "subject",
            "attachments",
            "summary_rows",
            "progress_rows",
        )
    )


def single_branch_report(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    branch_id: int = 12,
    recipient: str = TEST_RECIPIENT,
) -> DataFrame:
    """Run one branch's report, bypassing the directory, and return its summary counts with the total's trend."""
    run = run_weekly_report(
        spark,
        source,
        settings,
        _resolve_folders(spark, folder),
        recipient=recipient,
        branch_id=branch_id,
    )
    counts = _records(run.files(), [SUMMARY_FILE]).select(
        "branch_id",
        (col("record_no") - 1).cast("int").alias("series_idx"),
        get("cells", 0).alias("series"),
        posexplode(_summary_counts()).alias("week_idx", "active_users"),
    )
    chart_fields = {
        name: get("cells", position) for position, name in enumerate(CHART_COLUMNS)
    }
    trend = (
        _records(run.files(), [CHART_DATA_FILE])
        .filter(chart_fields["kind"] == "trend")
        .select(
            "branch_id",
            lit(0).alias("series_idx"),
            chart_fields["week_idx"].try_cast("int").alias("week_idx"),
            chart_fields["value"].try_cast("double").alias("trend"),
        )
    )
    return (
        counts.join(trend, ["branch_id", "series_idx", "week_idx"], "left")
        .join(run.manifest(), "branch_id")
        .join(
            _records(run.files(), [PROGRESS_FILE]).groupBy("branch_id").count(),
            "branch_id",
            "left",
        )
        .select(
            *counts.columns,
            "trend",
            "recipient",
            "subject",
            zeroifnull("count").alias("progress_rows"),
        )
    )


def report_run_resume(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Simulate a restart by stopping the weekly run after its first branch and resuming it twice.

    ``attempt`` identifies the attempt that completed each branch. The second resume is a no-op.
    """
    folders = _resolve_folders(spark, folder)
    run_weekly_report(spark, source, settings, folders, stop_after=1)
    run_weekly_report(spark, source, settings, folders, resume=True)
    run = run_weekly_report(spark, source, settings, folders, resume=True)
    return compute_control_totals(run).select(
        "branch_id",
        "messages",
        "summary_rows",
        "progress_rows",
        "member_weeks",
        "archived_files",
        "attempt",
    )


def report_branch_failures(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate write failures in a scratch run by blocking the first and last branches' progress file paths.

    Returns the ``status``, output totals and run log details for each eligible branch in the directory.
    """
    folders = _resolve_folders(spark, None)
    prepared_run = run_weekly_report(spark, source, settings, folders, stop_after=0)
    pending_ids = prepared_run.incomplete_branches()
    for branch_id in {*pending_ids[:1], *pending_ids[-1:]}:
        create_marker(
            spark,
            f"{prepared_run.output.path}/branch_id={branch_id}/{PROGRESS_FILE}/_in_the_way",
        )
    run = run_weekly_report(spark, source, settings, folders, resume=True)

    directory_branches = (
        get_directory_recipients(School(spark, source), settings)
        .select("branch_id")
        .distinct()
    )
    return (
        directory_branches.join(_compute_message_totals(run), "branch_id", "left")
        .join(_count_archived_files(run), "branch_id", "left")
        .join(run.log(), "branch_id", "left")
        .select(
            "branch_id",
            when(col("messages") > 0, "complete")
            .otherwise(col("status"))
            .alias("status"),
            *(zeroifnull(name).alias(name) for name in ("messages", "archived_files")),
            "summary_rows",
            "progress_rows",
            "member_weeks",
            col("cause").isNotNull().alias("logged"),
            "cause",
        )
    )


def compute_control_totals(run: ReportRun) -> DataFrame:
    """Compute control totals for each completed branch from the manifest, CSV files and archive."""
    return (
        _compute_message_totals(run)
        .join(_count_archived_files(run), "branch_id", "left")
        .fillna({"archived_files": 0})
    )


def compute_file_totals(
    files: DataFrame, keys: Sequence[str] = ("branch_id",)
) -> DataFrame:
    """Aggregate each report's CSV files in a single pass. Only the total row is exploded by week, to fit the trend."""
    file_name = col("file_name")
    weekly_totals = when(
        (file_name == SUMMARY_FILE) & (col("record_no") == 1), _summary_counts()
    )
    attendance = get("cells", list(PROGRESS_HEADERS).index("attendance")).try_cast(
        "bigint"
    )
    records = _records(
        files, [SUMMARY_FILE, PROGRESS_FILE, CHART_DATA_FILE], keys
    ).select("*", posexplode_outer(weekly_totals).alias("week_idx", "active_users"))
    aggregations = {
        "summary_rows": F.max(when(file_name == SUMMARY_FILE, col("record_no"))),
        "progress_rows": count_if(file_name == PROGRESS_FILE),
        "member_weeks": F.sum("active_users"),
        "attendance_sum": sum_if(file_name == PROGRESS_FILE, attendance),
        "chart_points": count_if(file_name == CHART_DATA_FILE),
    }
    totals_with_trend = fit_trend(
        records, keys, *(expr.alias(name) for name, expr in aggregations.items())
    )
    return totals_with_trend.select(*keys, *aggregations, "slope")


def list_stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``run_date`` and ``branch_id`` of every branch file under ``folder``, including uncommitted files."""
    path_pattern = r"/run_date=([0-9-]+)/version=[0-9]+/branch_id=(-?[0-9]+)/[^/]+\z"
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.filter(col("path").rlike(path_pattern)).select(
        regexp_extract("path", path_pattern, 1).try_cast("date").alias("run_date"),
        regexp_extract("path", path_pattern, 2).try_cast("bigint").alias("branch_id"),
    )


def _resolve_folders(spark: SparkSession, folder: str | None) -> ReportFolders:
    return ReportFolders.under(folder or create_scratch_path(spark, "weekly-run"))


def _records(
    files: DataFrame, file_names: Sequence[str], keys: Sequence[str] = ("branch_id",)
) -> DataFrame:
    """Read the CSV records from the files named in ``file_names``, skipping header rows."""
    selected_files = files.filter(col("file_name").isin(*file_names)).select(
        *keys, "file_name", "path", "segments"
    )
    return read_csv_records(selected_files).filter(col("record_no") > 0)


def _summary_counts() -> Column:
    return F.slice("cells", 2, size("cells") - 1).try_cast("array<bigint>")


def _compute_message_totals(run: ReportRun) -> DataFrame:
    return (
        run.manifest()
        .groupBy("branch_id", "attempt")
        .agg(
            count("*").alias("messages"),
            sort_array(collect_list("recipient")).alias("recipients"),
        )
        .join(compute_file_totals(run.files()), "branch_id")
    )


def _count_archived_files(run: ReportRun) -> DataFrame:
    return (
        list_stored_files(run.spark, run.archive.path)
        .groupBy("branch_id")
        .agg(count("*").alias("archived_files"))
    )
