"""Tests that results in UTC+3 match results in UTC with all timestamps shifted forward three hours."""

from dataclasses import replace

import pytest

from rollcall import DEFAULT_SETTINGS
from rollcall.jobs import JOBS
from rollcall.sources.schemas import SCHEMAS
from rollcall.sql_specs import spec_sql
from tests.comparing import assert_results_equal, run_sql
from tests.schools import to_epoch, generate_edge_case_school, write_school

NAIROBI_SETTINGS = replace(DEFAULT_SETTINGS, time_zone="Africa/Nairobi")
OFFSET_SECONDS = 3 * 3600


def shift_timestamps(tables, seconds):
    """Shift epoch columns by `seconds`. Invalid timestamps become null, since shifting could make them valid."""

    def shift(column, value):
        if "_epoch" not in column:
            return value
        return (
            value + seconds
            if value and to_epoch("2020-01-01") < value < to_epoch("2030-01-01")
            else None
        )

    return {
        name: [tuple(map(shift, SCHEMAS[name].split(", "), row)) for row in rows]
        for name, rows in tables.items()
    }


@pytest.fixture(scope="module")
def schools(tmp_path_factory):
    tables = generate_edge_case_school(seed=2)
    return [
        write_school(tmp_path_factory.mktemp("zone"), shift_timestamps(tables, offset))
        for offset in (0, OFFSET_SECONDS)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "activity_fact",
        "branch_week_anomalies",
        "cohort_retention",
        "enrolment_activation",
        "late_arrival_profile",
        "meeting_time_profile",
        "peak_concurrency",
        "report_backfill",
        "rolling_active_members",
        "stream_role_activation",
        "summary_restatement",
        "track_survival",
    ],
)
def test_day_boundaries_use_school_time_zone(spark, schools, name):
    local_source, shifted_source = schools
    result_df = JOBS[name](spark, local_source, NAIROBI_SETTINGS)
    expected = run_sql(shifted_source, spec_sql(name))
    epoch_columns = [
        column for column in result_df.columns if column.endswith("_epoch")
    ]
    assert_results_equal(
        result_df.withColumns(
            {column: result_df[column] + OFFSET_SECONDS for column in epoch_columns}
        ),
        expected,
    )
