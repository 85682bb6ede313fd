"""Tests for archive lookup by dated file name and per-branch retention."""

from datetime import date
from pathlib import Path

import pytest

from rollcall.plans.delivery import archive_file_lookup
from rollcall.plans.delivery.file_archive import FileArchive
from rollcall.plans.delivery.weekly_run import ReportFolders, run_weekly_report
from rollcall.sql_specs import spec_sql
from tests.comparing import assert_results_equal, to_sorted_rows, run_sql
from tests.schools import TINY_SCHOOL, write_school

EARLIER_RUN_DATE = date(2020, 8, 12)


@pytest.fixture(scope="module")
def archive(spark, tiny, tiny_settings, tmp_path_factory):
    """Build an archive with two run dates.

    The later date has only branch 10. The earlier date has branches 10 and 11, followed by a trial run of branch 10.
    """
    root = tmp_path_factory.mktemp("runs")
    folders = ReportFolders.under(str(root))
    one_member = write_school(
        root / "source", TINY_SCHOOL | {"members": TINY_SCHOOL["members"][:1]}
    )
    run_weekly_report(spark, one_member, tiny_settings, folders)
    run_weekly_report(spark, tiny, tiny_settings.on(EARLIER_RUN_DATE), folders)
    run_weekly_report(
        spark,
        tiny,
        tiny_settings.on(EARLIER_RUN_DATE),
        folders,
        recipient="qa@example.org",
        branch_id=10,
    )
    return FileArchive(spark, folders.archive)


def test_lookup_returns_latest_version_and_trial_run_preserves_other_branches(
    spark, archive
):
    keys = [
        f"{EARLIER_RUN_DATE} Branch report for {name}.csv"
        for name in ("North", "South", "south", "Nowhere")
    ]
    matches_df = archive.find(
        spark.createDataFrame(
            [(key,) for key in [*keys, *keys, None]], "archive_key string"
        )
    )
    partition_uri = f"file:{archive.folder}/run_date={EARLIER_RUN_DATE}"
    assert to_sorted_rows(
        matches_df.select("branch_id", "kind", "matches", "path")
    ) == [
        (10, "summary", 1, f"{partition_uri}/version=2/branch_id=10/summary.csv"),
        (11, "summary", 1, f"{partition_uri}/version=1/branch_id=11/summary.csv"),
    ]


def test_retention_applies_per_branch_and_includes_superseded_versions(archive):
    assert archive.expired(2) == []
    expired = archive.expired(1)
    assert [
        path.removeprefix(f"{archive.folder}/run_date={EARLIER_RUN_DATE}/")
        for path in expired
    ] == [
        f"version={version}/{name}"
        for version in (1, 2)
        for name in ("_index/branches/10.json", "branch_id=10")
    ]
    assert all(Path(path).exists() for path in expired)
    with pytest.raises(ValueError, match="at least one"):
        archive.expired(0)


def test_empty_archive_has_no_files(spark, tmp_path):
    assert FileArchive(spark, str(tmp_path / "nothing")).files().isEmpty()


def test_lookup_reads_back_every_file_from_two_runs(spark, awkward):
    actual = archive_file_lookup(spark, awkward).toArrow()
    queries = (
        f"({spec_sql('archived_files', date(2024, 6, day))})" for day in (12, 19)
    )
    assert_results_equal(
        actual.drop("path"), run_sql(awkward, " UNION ALL ".join(queries))
    )
    assert len(set(actual["path"].to_pylist())) == actual.num_rows
