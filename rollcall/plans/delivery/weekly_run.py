"""Weekly report pipeline: build each branch's files, messages and archive copies from the source tables.

A run has two phases. The *prepare* phase scans the event log once and stages every branch's files and messages.
The *publish* phase writes the files to their final paths and adds a commit record as soon as a branch is complete.
The manifest is derived from the commit records, so an interrupted run resumes by publishing the remaining
branches from the same staged data, without rescanning the event log.

Each run writes to its own new version folder in both the output and the archive. These versions supersede
earlier ones for the same run date once every branch has been attempted.
"""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, map_from_arrays

from rollcall.operators.events import filter_school_to_branch
from rollcall.plans.delivery.charts import CHART_IMAGE_FILE, render_chart_images
from rollcall.plans.delivery.manifest import (
    DEFAULT_TEMPLATES,
    MESSAGE_SCHEMA,
    MessageTemplates,
    compose_messages,
    get_directory_recipients,
    match_recipients_to_branches,
    create_single_recipient,
)
from rollcall.plans.delivery.sheets import (
    CHART_DATA_FILE,
    PROGRESS_FILE,
    SUMMARY_FILE,
    build_chart_lines,
    build_progress_lines,
    build_summary_lines,
)
from rollcall.plans.reports.progress import build_progress_table, materialize_learners
from rollcall.plans.reports.summary import count_members_by_series, unpivot_summary
from rollcall.plans.reports.trend import build_chart_points
from rollcall.settings import Settings
from rollcall.sinks.branch_files import PARTS_SCHEMA, encode_lines, stage_records
from rollcall.sinks.publishing import (
    COMMIT_RECORD_SCHEMA,
    publish_branches,
    get_commit_records_path,
)
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.folders import create_folder, create_marker, list_names
from rollcall.storage.parallel import run_concurrently
from rollcall.storage.scratch import materialize
from rollcall.storage.versions import FULL_TAG, VersionedFolder

logger = logging.getLogger(__name__)

LOG_SCHEMA = "time timestamp, branch_id bigint, status string, cause string"
FAILED, NO_ACTIVITY = "failed", "no_activity"

# Index of each file in a message's attachment list.
_ATTACHMENT_POSITIONS = {
    SUMMARY_FILE: 0,
    CHART_IMAGE_FILE: 1,
    CHART_DATA_FILE: 1,
    PROGRESS_FILE: 2,
}


class InvalidRunOptionsError(ValueError):
    """Raised for invalid run options, before anything is written."""


@dataclass(frozen=True)
class ReportFolders:
    """Output and archive paths for report runs."""

    output: str
    archive: str

    @classmethod
    def under(cls, root: str) -> "ReportFolders":
        return cls(output=f"{root}/reports", archive=f"{root}/archive")

    def of_run(
        self, run_date: date, recipient: str | None = None, branch_id: int | None = None
    ) -> "ReportFolders":
        """Return the partition paths for a run date. Test runs get separate output paths to isolate their messages."""
        output_path = self.output
        if recipient is not None:
            output_path += f"/trials/{quote(recipient, safe='@')}/{'all' if branch_id is None else branch_id}"
        return ReportFolders(
            f"{output_path}/run_date={run_date}", f"{self.archive}/run_date={run_date}"
        )


class ReportRun:
    """The latest prepared run in the folders returned by :meth:`ReportFolders.of_run`.

    Attributes:
        output: The output version. Its ``path`` contains one ``branch_id=<id>`` partition per published branch.
        archive: The corresponding archive version.
        failures: Error messages by branch ID for writes that failed in the latest :meth:`publish` call.
    """

    def __init__(self, spark: SparkSession, folders: ReportFolders) -> None:
        self.spark = spark
        self.folders = folders
        self.failures: dict[int, str] = {}
        output_folder = VersionedFolder(spark, folders.output)
        prepared_versions = [
            number
            for number in output_folder.written_numbers()
            if _get_archive_version(spark, output_folder.version(number).path)
        ]
        if not prepared_versions:
            raise FileNotFoundError(f"No run has been prepared in {folders.output}")
        self.output = output_folder.version(prepared_versions[-1])
        self.archive = VersionedFolder(spark, folders.archive).version(
            *_get_archive_version(spark, self.output.path)
        )
        self._state = _get_state_path(self.output.path)

    def manifest(self) -> DataFrame:
        """Return the messages for completed branches. ``files`` is index-aligned with ``attachments`` and ``archive_keys``."""
        return self._messages().join(self._records(), "branch_id")

    def files(self) -> DataFrame:
        """Return one row per published file, with its output ``path`` and its ``archive_path``."""
        return self._records().select("branch_id", inline("files"))

    def log(self) -> DataFrame:
        """Read the run log, which has one entry per inactive branch and one per failed attempt to write a branch."""
        return self.spark.read.schema(LOG_SCHEMA).json(f"{self._state}/log")

    def incomplete_branches(self) -> list[int]:
        """Return the IDs of staged branches that have no commit record yet, in ascending order."""
        commit_files = set(
            list_names(self.spark, get_commit_records_path(self.archive.path))
        )
        return sorted(
            branch_id
            for branch_id in self._archive_keys
            if f"{branch_id}.json" not in commit_files
        )

    def publish(self, stop_after: int | None = None) -> None:
        """Attempt to publish the incomplete branches, limited to the first ``stop_after`` if set."""
        incomplete_ids = self.incomplete_branches()
        logger.info(
            "%d branches are waiting to be published to %s",
            len(incomplete_ids),
            self.output.path,
        )
        ids_to_publish = incomplete_ids[:stop_after]
        self.failures = self._attempt(ids_to_publish) if ids_to_publish else {}
        if ids_to_publish == incomplete_ids:
            VersionedFolder(self.spark, self.folders.archive).commit(self.archive)
            VersionedFolder(self.spark, self.folders.output).commit(self.output)

    def _attempt(self, branch_ids: list[int]) -> dict[int, str]:
        attempt = len(list_names(self.spark, f"{self._state}/attempts")) + 1
        create_marker(self.spark, f"{self._state}/attempts/{attempt}")
        position = map_from_arrays(
            lit([*_ATTACHMENT_POSITIONS]), lit([*_ATTACHMENT_POSITIONS.values()])
        )[col("file_name")]
        parts = self.spark.read.schema(PARTS_SCHEMA).parquet(
            f"{self._state}/parts", recursiveFileLookup=True
        )
        parts = parts.filter(col("branch_id").isin(branch_ids)).withColumn(
            "position", position
        )
        failed_branches = publish_branches(
            parts, self._archive_keys, self.output.path, self.archive.path, attempt
        )
        failures = dict(sorted(failed_branches.collect()))
        for branch_id, cause in failures.items():
            logger.error(
                "The report of branch %s could not be written: %s", branch_id, cause
            )
        _write_run_log(self.spark, self._state, attempt, FAILED, failures)
        return failures

    @cached_property
    def _archive_keys(self) -> dict[int, list[str]]:
        """Archive keys (date-prefixed attachment names) by branch ID."""
        return dict(self._messages().select("branch_id", "archive_keys").collect())

    def _messages(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self._state}/messages")

    def _records(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_RECORD_SCHEMA).json(
            get_commit_records_path(self.archive.path), mode="FAILFAST"
        )


def run_weekly_report(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings,
    folders: ReportFolders,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
    *,
    recipient: str | None = None,
    branch_id: int | None = None,
    draw_charts: bool = False,
    resume: bool = False,
    stop_after: int | None = None,
) -> ReportRun:
    """Write and archive the summary, chart and progress files for each reported branch, and build the manifest.

    A rerun for the same date supersedes the previous run. Write failures are logged and recorded in the result's
    ``failures`` without stopping other branches. No email is sent; see ``dispatch_reports``.

    Args:
        recipient: Make this a test run, using this address for every message.
        branch_id: Report only this branch, even if it is not in the directory. Other branches' archived files
            are unaffected. Requires ``recipient``.
        draw_charts: Render charts as images instead of writing their data as CSV.
        resume: Resume the latest run for the date instead of replacing it. Completed branches are skipped.
        stop_after: Maximum number of branches to attempt in this call, e.g. to inspect them before resuming.
    """
    if branch_id is not None and recipient is None:
        raise InvalidRunOptionsError("A report for a single branch needs a recipient")
    if recipient is not None and "@" not in recipient:
        raise InvalidRunOptionsError(
            f"The recipient {recipient!r} is not a mail address"
        )
    if stop_after is not None and stop_after < 0:
        raise InvalidRunOptionsError(f"A run cannot stop after {stop_after} branches")
    folders = folders.of_run(settings.run_date, recipient, branch_id)
    output_folder = VersionedFolder(spark, folders.output)
    new_version = output_folder.next_version()

    if not (
        resume
        and _get_archive_version(
            spark, output_folder.version(new_version.number - 1).path
        )
    ):
        school = School(spark, source)
        state_path = _get_state_path(new_version.path)
        create_folder(spark, state_path)
        if branch_id is None:
            recipients = get_directory_recipients(school, settings, recipient)
        else:
            school = filter_school_to_branch(school, branch_id)
            recipients = create_single_recipient(spark, branch_id, recipient)
        _stage_run(state_path, school, settings, recipients, templates, draw_charts)
        archive_version = VersionedFolder(spark, folders.archive).next_version(
            FULL_TAG if branch_id is None else "one-branch"
        )
        create_folder(spark, get_commit_records_path(archive_version.path))
        create_marker(
            spark,
            f"{state_path}/archive/{archive_version.number}.{archive_version.tag}",
        )

    run = ReportRun(spark, folders)
    run.publish(stop_after)
    return run


def _get_state_path(output_path: str) -> str:
    return f"{output_path}/_run"


def _get_archive_version(
    spark: SparkSession, output_path: str
) -> tuple[int, str] | None:
    """Return a run's archive version number and tag, or ``None`` if the run has not been prepared."""
    markers = (
        name.split(".")
        for name in list_names(spark, f"{_get_state_path(output_path)}/archive")
    )
    return next(((int(number), tag) for number, tag in markers), None)


def _write_run_log(
    spark: SparkSession,
    state_path: str,
    attempt: int,
    status: str,
    causes: Mapping[int, str],
) -> None:
    now = datetime.now(UTC).isoformat(timespec="seconds")
    entries = (
        {"time": now, "branch_id": branch_id, "status": status, "cause": cause}
        for branch_id, cause in causes.items()
    )
    create_marker(
        spark,
        f"{state_path}/log/{attempt}.json",
        "".join(f"{json.dumps(entry)}\n" for entry in entries),
    )


def _stage_run(
    state_path: str,
    school: School,
    settings: Settings,
    recipients: DataFrame,
    templates: MessageTemplates,
    draw_charts: bool,
) -> None:
    """Stage messages and file parts in ``state_path`` for the recipients' active branches, and log the inactive ones."""
    spark = school.spark
    learners = materialize_learners(school, settings)

    def filter_to_recipient_branches(df: DataFrame) -> DataFrame:
        return df.join(recipients, "branch_id", "left_semi")

    def stage_parts(records: DataFrame, report_kind: str) -> None:
        stage_records(records, f"{state_path}/staged").write.parquet(
            f"{state_path}/parts/{report_kind}"
        )

    def stage_progress() -> None:
        progress = build_progress_table(
            filter_to_recipient_branches(learners), settings
        )
        stage_parts(
            encode_lines(
                build_progress_lines(
                    progress, filter_to_recipient_branches(learners), settings
                )
            ),
            "progress",
        )

    def stage_summaries(summary: DataFrame) -> None:
        stage_parts(encode_lines(build_summary_lines(summary, settings)), "summary")

    def stage_charts(summary: DataFrame) -> None:
        points = build_chart_points(unpivot_summary(summary, settings.period))
        stage_parts(
            (
                render_chart_images(points, settings)
                if draw_charts
                else encode_lines(build_chart_lines(points))
            ),
            "chart",
        )

    def stage_messages(summary: DataFrame) -> None:
        matched_recipients, inactive_ids = match_recipients_to_branches(
            recipients, summary.filter("is_total")
        )
        _write_run_log(
            spark,
            state_path,
            0,
            NO_ACTIVITY,
            dict.fromkeys(inactive_ids, "No counted activity in the period"),
        )
        compose_messages(matched_recipients, school, settings, templates).write.parquet(
            f"{state_path}/messages"
        )

    def stage_summary_outputs() -> None:
        summary = materialize(
            count_members_by_series(
                filter_to_recipient_branches(learners), settings.period
            )
        )
        run_concurrently(
            spark,
            [
                partial(step, summary)
                for step in (stage_charts, stage_messages, stage_summaries)
            ],
        )

    run_concurrently(spark, [stage_progress, stage_summary_outputs])
