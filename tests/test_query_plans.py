"""Tests for the physical plan properties that job performance on a large activity log depends on."""

import re

import pytest

from rollcall import DEFAULT_SETTINGS, School
from rollcall.jobs import JOBS
from rollcall.operators.events import filter_school_to_branch
from rollcall.plans.reports.fact import build_learner_weeks
from rollcall.sources import connectors
from tests.comparing import assert_results_equal

# Maximum shuffle count for each job that is a single lazy plan, when no member table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "activity_fact": 4,
    "activity_trend": 5,
    "approx_heavy_accounts": 1,
    "attendance_distribution": 5,
    "attendance_streaks": 2,
    "branch_summary": 5,
    "chart_series": 5,
    "hidden_track_activity": 4,
    "lesson_funnel": 4,
    "members_to_follow_up": 3,
    "organisation_rollup": 5,
    "peak_concurrency": 5,
    "report_backfill": 6,
    "rolling_active_members": 5,
    "summary_restatement": 4,
    "weekly_member_flow": 5,
}

# Expected (sort, hash aggregate) counts for member-day jobs. Each operator buffers its own copy of a task's rows.
SORT_AND_AGGREGATE_BUDGETS = {
    "hidden_track_activity": (2, 6),
    "report_backfill": (3, 8),
    "summary_restatement": (2, 6),
}


@pytest.fixture
def plan_of(spark, small, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(name):
        JOBS[name](spark, small).explain()
        return capsys.readouterr().out

    return explain


def find_activity_scans(plan):
    return re.findall(r"FileScan.*activity\.parquet.*", plan)


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_plan_scans_activity_once_and_stays_distributed_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert len(find_activity_scans(plan)) == 1
    assert plan.count("Exchange hashpartitioning") <= SHUFFLE_BUDGETS[name]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|MapInArrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "study_sessions",
        "lesson_transitions",
        "lesson_centrality",
        "approx_return_gap_quantiles",
    ],
)
def test_event_sequence_jobs_scan_activity_once(spark, small, name):
    school = School(spark, small)
    rows_read = spark.sparkContext.accumulator(0)
    activity_df = school.table("activity")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    JOBS[name](
        spark,
        school.with_table(
            "activity", activity_df.mapInArrow(count_rows, activity_df.schema)
        ).source,
    ).collect()
    assert rows_read.value == activity_df.count()


@pytest.mark.parametrize(
    "name", ["study_sessions", "lesson_transitions", "approx_return_gap_quantiles"]
)
def test_raw_events_are_never_partitioned_by_user_alone(plan_of, name):
    """Event-level shuffle keys include time. Only per-day or per-slot rows are partitioned by user alone."""
    for subplan in plan_of(name).split("activity.parquet")[:-1]:
        shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", subplan)
        event_shuffles = shuffles[-1:] if name == "study_sessions" else shuffles[-2:]
        assert all(
            re.search("event_epoch|day|_groupingexpression", keys)
            for keys in event_shuffles
        )


@pytest.mark.parametrize("name", SORT_AND_AGGREGATE_BUDGETS)
def test_sort_and_aggregate_counts_match_budget(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("- Sort ["),
        plan.count("HashAggregate("),
    ) == SORT_AND_AGGREGATE_BUDGETS[name]


def test_period_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    (scan,) = find_activity_scans(plan_of("branch_summary"))
    assert (
        f"GreaterThanOrEqual(event_epoch,{DEFAULT_SETTINGS.period.start_epoch})" in scan
    )
    assert f"LessThan(event_epoch,{DEFAULT_SETTINGS.period.end_epoch})" in scan
    assert "logged_epoch" not in scan


def test_only_member_tables_use_sort_merge_join(plan_of):
    assert re.findall(r"SortMergeJoin \[(\w+)", plan_of("activity_fact")) == [
        "user_id",
        "user_id",
    ]


@pytest.mark.parametrize(("max_rows", "at_the_scan"), [(1000, True), (1, False)])
def test_branch_filter_is_applied_at_scan_only_for_small_branches(
    spark, small, monkeypatch, capsys, max_rows, at_the_scan
):
    monkeypatch.setattr(connectors, "MAX_BROADCAST_ROWS", max_rows)
    school = School(spark, small)
    learner_weeks_df = build_learner_weeks(
        filter_school_to_branch(school, 12), DEFAULT_SETTINGS
    )
    learner_weeks_df.explain()
    _, _, before_first_shuffle = capsys.readouterr().out.partition(
        "partial_max(lesson_no"
    )
    assert (
        bool(re.search(r"BroadcastHashJoin \[user_id.*LeftSemi", before_first_shuffle))
        == at_the_scan
    )
    assert_results_equal(
        learner_weeks_df,
        build_learner_weeks(school, DEFAULT_SETTINGS).filter("branch_id = 12"),
    )
