"""Export the report tables as spreadsheet-ready CSV files, one per branch and table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, explode, lit, row_number, when

from rollcall.functions.dates import week_label
from rollcall.functions.text import format_csv_row, escape_csv_field
from rollcall.plans.reports.fact import week_columns
from rollcall.plans.reports.progress import (
    build_progress_table,
    visible_week_columns,
    materialize_learners,
)
from rollcall.plans.reports.summary import pivot_summary
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sinks.branch_files import encode_lines, read_csv_records, write_by_branch
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import create_scratch_path

SUMMARY_FILE = "summary.csv"
PROGRESS_FILE = "progress.csv"
CHART_DATA_FILE = "chart.csv"

CHART_COLUMNS = ("kind", "series", "week_idx", "week_label", "value")

# Maps the progress table's leading columns to their CSV header labels.
PROGRESS_HEADERS = {
    "row_idx": "",
    "full_name": "full name",
    "staff": "staff",
    "email": "email",
    "joined": "joined",
    "track": "track",
    "attendance": "attendance in last {weeks} weeks",
    "max_lesson": "Max lesson entered",
}
_FREE_TEXT_COLUMNS = ("series", "full_name", "email", "track")


def summary_csv_export(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Write every active branch's summary to ``branch_id=<id>/summary.csv``, and read the records back."""
    lines = build_summary_lines(pivot_summary(spark, source, settings), settings)
    return _export_and_read_back(
        lines, folder or create_scratch_path(spark, "summaries")
    )


def progress_csv_export(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Write every active branch's progress to ``branch_id=<id>/progress.csv``, and read the records back.

    The files hold no user ids. A branch none of whose members can be identified gets just the header.
    """
    learners = materialize_learners(School(spark, source), settings)
    lines = build_progress_lines(
        build_progress_table(learners, settings), learners, settings
    )
    return _export_and_read_back(
        lines, folder or create_scratch_path(spark, "progress")
    )


def build_summary_lines(summary: DataFrame, settings: Settings) -> DataFrame:
    """Build numbered CSV lines for the summary files, with one row per series and one column per week."""
    week_cols = week_columns(settings.period)
    header = format_csv_row([lit(""), *_week_headers(settings, len(week_cols))])
    return _build_lines_with_header(
        summary,
        SUMMARY_FILE,
        "series_idx",
        header,
        _format_csv_line(["series", *week_cols]),
    )


def build_chart_lines(points: DataFrame) -> DataFrame:
    """Build numbered CSV lines for the chart data files. Expects one point per branch, series and week."""
    branch_window = Window.partitionBy("branch_id").orderBy(
        "kind", "series", "week_idx"
    )
    indexed_points = points.withColumn(
        "point_idx", row_number().over(branch_window) - 1
    )
    return _build_lines_with_header(
        indexed_points,
        CHART_DATA_FILE,
        "point_idx",
        lit(",".join(CHART_COLUMNS)),
        _format_csv_line(CHART_COLUMNS),
    )


def build_progress_lines(
    progress: DataFrame, branches: DataFrame, settings: Settings
) -> DataFrame:
    """Build numbered CSV lines for the progress files, with a header for every ``branch_id`` in ``branches``."""
    week_cols = visible_week_columns(settings)
    header_labels = [
        lit(label.format(weeks=settings.weeks)) for label in PROGRESS_HEADERS.values()
    ]
    header = format_csv_row([*header_labels, *_week_headers(settings, len(week_cols))])
    header_lines = (
        branches.select("branch_id")
        .distinct()
        .withColumns({"record_no": lit(0), "line": header})
    )
    data_lines = progress.select(
        "branch_id",
        (col("row_idx") + 1).alias("record_no"),
        _format_csv_line([*PROGRESS_HEADERS, *week_cols]).alias("line"),
    )
    return data_lines.unionByName(header_lines).withColumn(
        "file_name", lit(PROGRESS_FILE)
    )


def _format_csv_line(columns: Sequence[str]) -> Column:
    return format_csv_row(
        escape_csv_field(col(name)) if name in _FREE_TEXT_COLUMNS else col(name)
        for name in columns
    )


def _week_headers(settings: Settings, num_weeks: int) -> list[Column]:
    return [
        week_label(lit(week_start))
        for week_start in settings.period.sundays[:num_weeks]
    ]


def _build_lines_with_header(
    df: DataFrame, file_name: str, index_col: str, header: Column, line: Column
) -> DataFrame:
    """Build CSV lines from rows indexed from 0 within each branch. Row 0 is exploded to also emit the header."""
    record_numbers = when(col(index_col) == 0, lit([0, 1])).otherwise(
        array(col(index_col) + 1)
    )
    return df.withColumn(
        "record_no", explode(record_numbers.cast("array<bigint>"))
    ).select(
        "branch_id",
        lit(file_name).alias("file_name"),
        "record_no",
        when(col("record_no") == 0, header).otherwise(line).alias("line"),
    )


def _export_and_read_back(lines: DataFrame, folder: str) -> DataFrame:
    return read_csv_records(write_by_branch(encode_lines(lines), folder)).drop(
        "file_name"
    )
