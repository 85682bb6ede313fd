"""Tests for the report tables against hand-computed results for a tiny school."""

from dataclasses import replace
from datetime import date

import pytest

from rollcall import School
from rollcall.operators.events import filter_branch_and_track
from rollcall.plans.branches import mentor_coverage
from rollcall.plans.curriculum import track_sequels
from rollcall.plans.delivery import delivery_manifest, report_coverage
from rollcall.plans.delivery.manifest import MessageTemplates
from rollcall.plans.quality import weekly_active_people
from rollcall.plans.reports import (
    activity_fact,
    activity_trend,
    chart_series,
    member_progress,
    member_progress_sunday,
    pivot_summary,
    progress_changes,
    report_backfill,
)
from tests.comparing import to_sorted_rows
from tests.schools import TINY_SCHOOL, to_epoch, write_school

TOTAL = "Total participants+staff"


def test_fact_keeps_highest_daily_lesson_and_highest_role(spark, tiny, tiny_settings):
    fact_df = activity_fact(spark, tiny, tiny_settings)
    assert to_sorted_rows(
        fact_df.select(
            "user_id", "lesson_date", "track", "lesson_no", "role_id", "role_name"
        )
    ) == [
        (1, date(2020, 7, 29), "Python", 1, 5, "student"),
        (1, date(2020, 8, 2), "Python", 3, 5, "student"),
        (1, date(2020, 8, 8), "Web", 2, 5, "student"),
        (1, date(2020, 8, 19), "Python", 5, 5, "student"),
        (2, date(2020, 8, 3), "Python", 4, 12, "mentor"),
        (3, date(2020, 8, 4), "Web", 7, 0, None),
        (4, date(2020, 8, 9), "Web", 1, 5, "student"),
        (4, date(2020, 8, 17), None, 2, 5, "student"),
        (5, date(2020, 8, 10), "Python", 1, None, None),
    ]
    assert to_sorted_rows(
        filter_branch_and_track(fact_df, branch_id=10, track="Web").select("user_id")
    ) == [(1,), (3,)]


def test_summary_lists_total_first_and_zero_fills_inactive_weeks(
    spark, tiny, tiny_settings
):
    assert to_sorted_rows(
        pivot_summary(spark, tiny, tiny_settings).drop("is_total")
    ) == [
        (10, 0, TOTAL, 3, 0, 1),
        (10, 1, "Python", 2, 0, 1),
        (10, 2, "Web", 2, 0, 0),
        (11, 0, TOTAL, 0, 1, 1),
        (11, 1, "Web", 0, 1, 0),
        (12, 0, TOTAL, 0, 1, 0),
        (12, 1, "Python", 0, 1, 0),
    ]


def test_trend_fit_includes_inactive_weeks(spark, tiny, tiny_settings):
    trend_df = activity_trend(spark, tiny, tiny_settings)
    assert to_sorted_rows(trend_df) == [
        (10, -1.0, 2.333333, 4),
        (11, 0.5, 0.166667, 2),
        (12, 0.0, 0.333333, 1),
    ]
    trend_line_df = chart_series(spark, tiny, tiny_settings).filter(
        "branch_id = 10 AND kind = 'trend'"
    )
    assert to_sorted_rows(trend_line_df.select("week_idx", "value")) == [
        (0, 2.333333),
        (1, 1.333333),
        (2, 0.333333),
    ]


def test_trend_is_null_for_single_week(spark, tiny, tiny_settings):
    trend_df = activity_trend(spark, tiny, replace(tiny_settings, weeks=1))
    assert to_sorted_rows(trend_df) == [(10, None, None, 1), (11, None, None, 1)]


def test_progress_counts_lead_in_as_a_week(spark, tiny, tiny_settings):
    assert to_sorted_rows(member_progress(spark, tiny, tiny_settings)) == [
        (
            10,
            1,
            0,
            "Ada O'Neil",
            "No",
            "ada@example.org",
            "Jan 20",
            "Python",
            3,
            5,
            3,
            None,
            5,
        ),
        (
            10,
            1,
            1,
            "Ada O'Neil",
            "No",
            "ada@example.org",
            "Jan 20",
            "Web",
            1,
            2,
            2,
            None,
            None,
        ),
        (
            10,
            2,
            2,
            "Bea Ben-Ami",
            "Yes",
            "bea@example.org",
            "Nov 19",
            "Python",
            1,
            4,
            4,
            None,
            None,
        ),
        (
            11,
            4,
            0,
            "Dee Katz",
            "No",
            "dee@example.org",
            "May 20",
            "Web",
            1,
            1,
            None,
            1,
            None,
        ),
        (
            12,
            5,
            0,
            "Eve Mor",
            "No",
            "eve__m@example.org",
            "May 20",
            "Python",
            1,
            1,
            None,
            1,
            None,
        ),
    ]


def test_lead_in_can_be_excluded(spark, tiny, tiny_settings):
    progress_df = member_progress(
        spark, tiny, replace(tiny_settings, count_lead_in=False)
    )
    assert (
        progress_df.filter("user_id = 1 AND track = 'Python'").first().attendance == 2
    )


@pytest.mark.parametrize(
    ("trim", "weeks"), [(2, (None, None)), (1, (None, None, 1)), (9, ())]
)
def test_sunday_run_trims_week_columns_but_still_counts_them(
    spark, tiny, tiny_settings, trim, weeks
):
    progress_df = member_progress_sunday(
        spark, tiny, replace(tiny_settings, sunday_trim=trim)
    )
    assert progress_df.filter("user_id = 4").first()[8:] == (1, 1, *weeks)


def test_exclusions_are_configurable(spark, tiny, tiny_settings):
    unfiltered_settings = replace(
        tiny_settings,
        excluded_categories=(),
        excluded_track_types=(),
        excluded_tracks=(),
        excluded_branch_types=(),
    )
    assert activity_fact(spark, tiny, unfiltered_settings).count() == 9 + 4


@pytest.mark.parametrize(
    "change", [{}, {"run_date": date(2020, 8, 23)}, {"count_lead_in": False}]
)
def test_backfill_matches_individual_runs(spark, tiny, tiny_settings, change):
    settings = replace(tiny_settings, **change)
    backfill_rows = report_backfill(spark, tiny, settings, runs=2).collect()
    assert len({row.run_date for row in backfill_rows}) == 2
    for run_date in {row.run_date for row in backfill_rows}:
        fact_rows = activity_fact(spark, tiny, settings.on(run_date)).collect()
        expected = {
            (
                run_date,
                trend.branch_id,
                len(
                    {
                        fact.user_id
                        for fact in fact_rows
                        if fact.branch_id == trend.branch_id
                    }
                ),
                len(
                    {
                        (fact.user_id, fact.track)
                        for fact in fact_rows
                        if fact.branch_id == trend.branch_id and fact.track
                    }
                ),
                trend.member_weeks,
                trend.slope,
            )
            for trend in activity_trend(spark, tiny, settings.on(run_date)).collect()
        }
        assert {
            tuple(row) for row in backfill_rows if row.run_date == run_date
        } == expected


def test_manifest_uses_custom_templates_and_logs_inactive_branches(
    spark, tiny, tiny_settings, caplog
):
    templates = MessageTemplates(
        subject="{branch}: 100% {{done}}", body="From {period}"
    )
    manifest_df = delivery_manifest(spark, tiny, tiny_settings, templates)
    assert to_sorted_rows(
        manifest_df.select("branch_id", "recipient", "subject", "body")
    ) == [
        (10, "n@example.org", "North: 100% {done}", "From 19.08.2020 - 29.07.2020"),
        (11, "s@example.org", "South: 100% {done}", "From 19.08.2020 - 29.07.2020"),
    ]
    assert caplog.messages == ["Branch 16 ('Empty') has no activity and gets no report"]


def test_coverage_status_explains_missing_reports(spark, tiny, tiny_settings):
    assert dict(
        to_sorted_rows(
            report_coverage(spark, tiny, tiny_settings).select("branch_id", "status")
        )
    ) == {
        10: "reported",
        11: "reported",
        12: "filtered",
        13: "filtered",
        14: "filtered",
        15: "unlisted",
        16: "no_activity",
    }


def test_fact_is_unaffected_by_duplicate_or_reordered_events(
    spark, tiny, tiny_settings
):
    school = School(spark, tiny)
    activity_df = school.table("activity")
    shuffled_source = school.with_table(
        "activity", activity_df.union(activity_df).repartition(5, "lesson_id")
    ).source
    assert to_sorted_rows(
        activity_fact(spark, shuffled_source, tiny_settings)
    ) == to_sorted_rows(activity_fact(spark, tiny, tiny_settings))


def test_progress_changes_include_late_arriving_events(spark, tiny_settings, tmp_path):
    activity = [
        (1, 1, to_epoch("2020-08-03"), 102, to_epoch("2020-08-03")),
        (
            1,
            1,
            to_epoch("2020-08-10"),
            105,
            to_epoch("2020-08-13"),
        ),  # occurred before last week's run, logged one second after it
        (
            2,
            1,
            to_epoch("2020-08-10"),
            104,
            to_epoch("2020-08-12 23:59:59"),
        ),  # logged just before the cutoff, so not a change
        (4, 1, to_epoch("2020-08-05"), 101, None),
        (
            4,
            2,
            to_epoch("2020-08-05"),
            103,
            to_epoch("2020-08-15"),
        ),  # supersedes the row above for that day
        (5, 1, to_epoch("2020-07-23"), 109, None),  # now outside the reporting period
        (5, 1, to_epoch("2020-08-18"), 102, None),
    ]
    changes_df = progress_changes(
        spark,
        write_school(tmp_path, TINY_SCHOOL | {"activity": activity}),
        tiny_settings,
    )
    assert to_sorted_rows(changes_df) == [
        (10, 1, "Python", 2, 5, "advanced"),
        (11, 4, "Python", 1, None, "gone"),
        (11, 4, "Web", None, 3, "new"),
        (12, 5, "Python", 9, 2, "lower"),
    ]


@pytest.mark.parametrize(
    ("last_seen", "helpers"), [("2020-08-09", 1), ("2020-08-08", 0)]
)
def test_mentor_with_historical_progress_counts_only_if_recently_active(
    spark, tiny_settings, tmp_path, last_seen, helpers
):
    activity = [
        (
            2,
            1,
            to_epoch("2020-02-01"),
            108,
        ),  # mentor's progress from well before the reporting period
        (2, 2, to_epoch(last_seen), 101),
        (
            1,
            1,
            to_epoch("2020-02-01"),
            109,
        ),  # a participant's lessons before the period don't count
        (1, 1, to_epoch("2020-08-17"), 103),
        (3, 1, to_epoch("2020-08-17"), 109),
    ]
    coverage_df = mentor_coverage(
        spark,
        write_school(tmp_path, TINY_SCHOOL | {"activity": activity}),
        tiny_settings,
    )
    assert to_sorted_rows(coverage_df) == [
        (10, "Python", 3, 1, helpers),
        (10, "Python", 9, 1, 0),
    ]


def test_track_sequels_follow_start_order_per_learner(spark, tiny_settings, tmp_path):
    visits = [
        (1, 1, 1),
        (1, 2, 3),
        (1, 1, 4),
        (2, 1, 1),
        (2, 2, 6),
        (2, 5, 7),
        (3, 1, 2),
        (4, 1, 2),
    ]
    activity = [
        (user_id, track_id, to_epoch(f"2020-08-{day:02}"), 101)
        for user_id, track_id, day in visits
    ]
    sequels_df = track_sequels(
        spark,
        write_school(tmp_path, TINY_SCHOOL | {"activity": activity}),
        tiny_settings,
    )
    assert to_sorted_rows(sequels_df) == [
        (1, 2, 2, 1, 3.5, 0.5),
        (2, 5, 1, 0, 1.0, 0.5),
    ]


def test_accounts_linked_through_inactive_account_resolve_to_one_person(
    spark, tiny_settings, tmp_path
):
    members = [
        (1, "ada", "katz", "a@example.org", None, 10),
        (
            2,
            "A.",
            "Katz",
            " A@example.org",
            None,
            10,
        ),  # inactive, but matches user 1 on email and user 3 on name
        (3, "a.", "katz ", None, None, 10),
        (4, "bea", "levi", "b@example.org", None, 10),
    ]
    activity = [
        (user_id, 1, to_epoch(f"2020-08-{day:02}"), 101)
        for user_id, day in [(1, 3), (3, 4), (4, 4), (3, 10)]
    ]
    source = write_school(
        tmp_path, TINY_SCHOOL | {"members": members, "activity": activity}
    )
    assert to_sorted_rows(weekly_active_people(spark, source, tiny_settings)) == [
        (10, date(2020, 8, 2), 3, 1, 2),
        (10, date(2020, 8, 9), 1, 0, 1),
    ]
