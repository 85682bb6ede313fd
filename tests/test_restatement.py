"""Tests that last week's originally sent and restated counts reconcile with the branch summary."""

from dataclasses import replace

from pyspark.sql.functions import col

from rollcall import DEFAULT_SETTINGS, School
from rollcall.periods import WEEK
from rollcall.plans.quality import summary_restatement
from rollcall.plans.reports import branch_summary
from tests.comparing import to_sorted_rows


def test_sent_and_final_counts_match_branch_summary_over_long_period(spark, awkward):
    school = School(spark, awkward)
    settings = replace(DEFAULT_SETTINGS, weeks=70)
    previous_settings = settings.on(settings.run_date - WEEK)
    logged_epoch = col("logged_epoch")
    on_time_df = school.table("activity").filter(
        logged_epoch.isNull() | (logged_epoch < previous_settings.period.end_epoch)
    )
    restated_df = summary_restatement(spark, awkward, settings)
    key_columns = ["branch_id", "is_total", "series", "week_start"]
    for count_column, source in {
        "sent_users": school.with_table("activity", on_time_df).source,
        "final_users": awkward,
    }.items():
        summary_df = branch_summary(spark, source, previous_settings).filter(
            "active_users > 0"
        )
        expected = to_sorted_rows(summary_df.select(*key_columns, "active_users"))
        assert (
            expected
            and to_sorted_rows(
                restated_df.filter(col(count_column) > 0).select(
                    *key_columns, count_column
                )
            )
            == expected
        )
