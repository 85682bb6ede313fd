"""Report delivery to branches: file exports, charts, email, archiving and weekly run orchestration."""

from rollcall.plans.delivery.archive import report_archive
from rollcall.plans.delivery.charts import branch_chart_images
from rollcall.plans.delivery.dispatch import report_mail_dispatch
from rollcall.plans.delivery.file_archive import archive_file_lookup, archive_retention
from rollcall.plans.delivery.manifest import delivery_manifest, report_coverage
from rollcall.plans.delivery.run_checks import (
    report_branch_failures,
    report_run_resume,
    single_branch_report,
    weekly_report_all_branches,
    weekly_report_test_recipient,
)
from rollcall.plans.delivery.sheets import progress_csv_export, summary_csv_export

__all__ = [
    "archive_file_lookup",
    "archive_retention",
    "branch_chart_images",
    "delivery_manifest",
    "progress_csv_export",
    "report_archive",
    "report_branch_failures",
    "report_coverage",
    "report_mail_dispatch",
    "report_run_resume",
    "single_branch_report",
    "summary_csv_export",
    "weekly_report_all_branches",
    "weekly_report_test_recipient",
]
