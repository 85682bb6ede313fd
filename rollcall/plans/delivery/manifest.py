"""Build the delivery manifest and check report coverage for each branch."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    transform,
    when,
    zeroifnull,
)

from rollcall.functions.text import fill_template
from rollcall.operators.attendance import join_members
from rollcall.operators.catalogue import join_branch_details
from rollcall.operators.events import report_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.directory import entry_status, filter_directory
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

logger = logging.getLogger(__name__)

MESSAGE_SCHEMA = (
    "branch_id bigint, recipient string, subject string, period string, body string, "
    "attachments array<string>, archive_keys array<string>"
)

# Display name templates for the summary, chart and progress attachments.
ATTACHMENT_NAMES = (
    "Branch report for {branch}.csv",
    "{branch} branch summary graph.png",
    "{branch} branch member activity.csv",
)
UNNAMED_BRANCH = "None"


@dataclass(frozen=True)
class MessageTemplates:
    """Subject and HTML body templates for the weekly email. Both support ``{branch}`` and ``{period}``."""

    subject: str = "Weekly report for {branch}"
    body: str = (
        "<p>Attached are your branch's attendance and progress figures for {period}.</p>"
        "<p>Members who have moved appear under their present branch, with all their activity.</p>"
    )


DEFAULT_TEMPLATES = MessageTemplates()


def delivery_manifest(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    templates: MessageTemplates = DEFAULT_TEMPLATES,
    recipient: str | None = None,
) -> DataFrame:
    """Build one message per eligible directory entry with an active branch. Entries for inactive branches are logged.

    If set, ``recipient`` overrides the directory address on every message.
    """
    school = School(spark, source)
    recipients, _ = match_recipients_to_branches(
        get_directory_recipients(school, settings, recipient),
        _active_branches(school, settings),
    )
    return compose_messages(recipients, school, settings, templates)


def report_coverage(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the status of every branch in the database or directory: reported, or the reason it is excluded.

    ``name_differs`` flags branch name mismatches between the two sources.
    """
    school = School(spark, source)
    directory_stats = (
        school.table("branch_directory")
        .filter(col("id").isNotNull())
        .groupBy(col("id").alias("branch_id"))
        .agg(
            count("*").alias("entries"),
            count_if(entry_status(settings) == "kept").alias("kept_entries"),
            F.min("branch_name").alias("least_name"),
            F.max("branch_name").alias("greatest_name"),
        )
    )
    branches = school.table("branches").select(
        "branch_id", "branch_name", lit(True).alias("known")
    )
    status = (
        when(col("entries").isNull(), "unlisted")
        .when(col("kept_entries") == 0, "filtered")
        .when(col("known").isNull(), "unknown_branch")
        .when(col("active_users").isNull(), "no_activity")
        .otherwise("reported")
    )
    name_differs = (col("branch_name") != col("least_name")) | (
        col("branch_name") != col("greatest_name")
    )
    return (
        branches.join(_active_branches(school, settings), "branch_id", "left")
        .join(directory_stats, "branch_id", "full")
        .select(
            "branch_id",
            *(
                zeroifnull(name).alias(name)
                for name in ("entries", "kept_entries", "active_users")
            ),
            status.alias("status"),
            name_differs.eqNullSafe(True).alias("name_differs"),
        )
    )


def get_directory_recipients(
    school: School, settings: Settings, recipient: str | None = None
) -> DataFrame:
    """Return the entries that pass the directory filter as ``branch_id, listed_name, recipient``."""
    return filter_directory(school.table("branch_directory"), settings).select(
        col("id").alias("branch_id"),
        col("branch_name").alias("listed_name"),
        coalesce(lit(recipient), "branch_email").alias("recipient"),
    )


def create_single_recipient(
    spark: SparkSession, branch_id: int, recipient: str
) -> DataFrame:
    """Create one recipient row without a directory lookup, using the branch ID as the branch name."""
    return spark.range(1).select(
        lit(branch_id).cast("bigint").alias("branch_id"),
        lit(str(branch_id)).alias("listed_name"),
        lit(recipient).alias("recipient"),
    )


def match_recipients_to_branches(
    recipients: DataFrame, active_branches: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Return the recipients with an active branch and the unmatched branch IDs, which are also logged.

    ``active_branches`` must have one row per branch.
    """
    activity_flags = active_branches.select(
        "branch_id", lit(True).alias("has_activity")
    )
    joined = materialize(recipients.join(activity_flags, "branch_id", "left"))
    inactive_rows = (
        joined.filter(col("has_activity").isNull())
        .select("branch_id", "listed_name")
        .collect()
    )
    for branch_id, listed_name in inactive_rows:
        logger.warning(
            "Branch %s (%r) has no activity and gets no report", branch_id, listed_name
        )
    return joined.filter("has_activity").drop("has_activity"), sorted(
        {branch_id for branch_id, _ in inactive_rows}
    )


def build_attachment_names(branch_name: Column) -> Column:
    """Build an array of the three attachment names for a branch."""
    display_name = coalesce(branch_name, lit(UNNAMED_BRANCH))
    return array(
        *(fill_template(template, branch=display_name) for template in ATTACHMENT_NAMES)
    )


def compose_messages(
    recipients: DataFrame,
    school: School,
    settings: Settings,
    templates: MessageTemplates,
) -> DataFrame:
    """Build one message per recipient row.

    The subject and body use the directory's branch name; attachment names use the database's.
    """
    period_label = lit(
        f"{settings.period.last_day:%d.%m.%Y} - {settings.period.first_day:%d.%m.%Y}"
    )
    template_fields = {"branch": col("listed_name"), "period": period_label}
    attachments = build_attachment_names(col("branch_name"))
    return join_branch_details(recipients, school, "branch_name").select(
        "branch_id",
        "recipient",
        fill_template(templates.subject, **template_fields).alias("subject"),
        period_label.alias("period"),
        fill_template(templates.body, **template_fields).alias("body"),
        attachments.alias("attachments"),
        transform(
            attachments, lambda name: concat(lit(f"{settings.run_date} "), name)
        ).alias("archive_keys"),
    )


def _active_branches(school: School, settings: Settings) -> DataFrame:
    active_users = report_events(school, settings).select("user_id").distinct()
    return (
        join_members(active_users, school, settings)
        .groupBy("branch_id")
        .agg(count("*").alias("active_users"))
    )
