"""Email the reports from a completed run to the branches."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    md5,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    to_json,
    zip_with,
)

from rollcall.plans.delivery.weekly_run import (
    ReportFolders,
    ReportRun,
    run_weekly_report,
)
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sinks.mail import OUTCOME_SCHEMA, Mailer, OutboxTransport, send_messages
from rollcall.sources.connectors import SourceLike
from rollcall.storage.folders import qualify_path
from rollcall.storage.scratch import create_scratch_path
from rollcall.storage.tables import SnapshotTable

logger = logging.getLogger(__name__)


def report_mail_dispatch(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    mailer: Mailer | None = None,
) -> DataFrame:
    """Run the weekly report with rendered charts, email it, and return each message's delivery status.

    Without a ``mailer``, messages are written to ``<folder>/outbox`` instead of being sent.
    """
    folder = folder or create_scratch_path(spark, "mail")
    run = run_weekly_report(
        spark, source, settings, ReportFolders.under(folder), draw_charts=True
    )
    return dispatch_reports(
        run, mailer or Mailer(OutboxTransport(qualify_path(spark, f"{folder}/outbox")))
    )


def dispatch_reports(run: ReportRun, mailer: Mailer) -> DataFrame:
    """Send the messages in a run's manifest. A failed send is logged and doesn't stop the others.

    Dispatching the same run date again skips messages that were already sent.
    """
    message_key = ["branch_id", "recipient", "subject", "period"]
    occurrence_number = row_number().over(
        Window.partitionBy(*message_key).orderBy("body")
    )
    # Use the stored file's extension so that CSV chart data is not attached as an image.
    attachment_names = zip_with(
        "attachments",
        "files.file_name",
        lambda display_name, file_name: regexp_replace(
            display_name, r"[^.]+\z", substring_index(file_name, ".", -1)
        ),
    )
    messages = run.manifest().select(
        md5(to_json(struct(*message_key, occurrence_number.alias("repeat_no")))).alias(
            "message_id"
        ),
        *message_key,
        "body",
        attachment_names.alias("attachments"),
        col("files.path").alias("paths"),
    )
    outcomes_table = SnapshotTable(
        run.spark, f"{run.folders.output}/_mail/outcomes", OUTCOME_SCHEMA
    )
    outcomes_table.replace(
        send_messages(messages, mailer, f"{run.folders.output}/_mail/receipts")
    )
    for failure in (
        outcomes_table.read().filter(col("status") == "failed").toLocalIterator()
    ):
        logger.error(
            "The report of branch %s was not sent: %s", failure.branch_id, failure.error
        )
    return outcomes_table.read()
