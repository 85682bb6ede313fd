"""Tests for warehouse table contents, storage layout and idempotent reruns."""

from datetime import date

import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name

from rollcall.cli import main
from rollcall.plans.delivery.archive import ReportArchive
from rollcall.plans.quality import activity_validation
from rollcall.plans.reports import activity_fact
from rollcall.plans.warehouse import (
    activity_compaction,
    fact_incremental_merge,
    source_extract,
)
from rollcall.plans.warehouse.compaction import compacted_log_table
from rollcall.plans.warehouse.extract import open_snapshot, write_snapshot
from rollcall.plans.warehouse.purge import purge_snapshot
from rollcall.sources.schemas import DATABASE_TABLES
from rollcall.sql_specs import spec_sql
from rollcall.storage.versions import VersionedFolder
from tests.comparing import assert_results_equal, to_sorted_rows, run_sql
from tests.schools import TINY_SCHOOL, write_school


def test_extract_replaces_previous_snapshot_and_matches_source(
    spark, tiny, awkward, tmp_path
):
    write_snapshot(spark, tiny, str(tmp_path))
    profile_df = source_extract(spark, awkward, folder=str(tmp_path))

    expected = []
    for name in DATABASE_TABLES:
        table = pq.read_table(f"{awkward}/{name}.parquet")
        assert_results_equal(
            open_snapshot(spark, str(tmp_path)).scan_table(spark, name), table
        )
        for column, column_values in table.to_pydict().items():
            distinct_values = set(column_values) - {None}
            measures = [
                len(value) if isinstance(value, str) else value
                for value in distinct_values
            ]
            expected.append(
                (
                    name,
                    column,
                    len(column_values),
                    column_values.count(None),
                    len(distinct_values),
                    min(measures),
                    max(measures),
                )
            )
    assert to_sorted_rows(profile_df) == sorted(expected)


def test_purge_removes_deleted_accounts_idempotently_without_changing_reports(
    spark, tiny, tiny_settings, tmp_path, capsys
):
    write_snapshot(spark, tiny, str(tmp_path))
    assert main(["purge", str(tmp_path)]) == 0
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/version=1",
        f"{tmp_path}/_committed/1.full",
    ]
    purged_snapshot = open_snapshot(spark, str(tmp_path))
    assert to_sorted_rows(pq.read_table(purged_snapshot.path("purge_counts"))) == [
        ("activity", date(2020, 7, 1), 0, 0, 2, 1),
        ("activity", date(2020, 8, 1), 1, 1, 19, 8),
        ("role_assignments", None, 0, 0, 8, 4),
    ]
    assert (
        99 not in pq.read_table(purged_snapshot.path("activity"))["user_id"].to_pylist()
    )
    assert_results_equal(
        activity_fact(spark, purged_snapshot, tiny_settings),
        activity_fact(spark, tiny, tiny_settings),
    )
    assert purge_snapshot(spark, str(tmp_path)).filter("erased_rows > 0").isEmpty()


def test_compaction_overwrites_on_rerun_and_partitions_by_date(spark, tiny, tmp_path):
    source = write_school(
        tmp_path / "source",
        {"activity": [(1, 1, 86400, 1, 9), (1, 1, 86400, 1, 7), (1, 1, 0, 1)]},
    )
    output_dir = str(tmp_path / "events")
    activity_compaction(spark, tiny, folder=output_dir)
    daily_stats_df = activity_compaction(spark, source, folder=output_dir)
    assert to_sorted_rows(daily_stats_df) == [
        (None, 1, 0, 1, None),
        (date(1970, 1, 2), 1, 1, 1, 7),
    ]
    compacted_df = (
        compacted_log_table(spark, output_dir)
        .read()
        .select("event_date", input_file_name())
    )
    (_, undated_file), (_, dated_file) = to_sorted_rows(compacted_df)
    assert "event_date=1970-01-02" in dated_file
    assert "event_date=1970-01-02" not in undated_file


def test_incremental_merge_handles_out_of_order_loads_and_interrupted_write(
    spark, awkward, tmp_path
):
    fact_incremental_merge(spark, awkward, folder=str(tmp_path), merge_order=(4, 2))
    # Simulate the partial output of an interrupted merge.
    (tmp_path / "_writes" / "version=3").mkdir()
    orphan_file = tmp_path / "week_start=2024-05-05" / "version=3" / "part-0.parquet"
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(b"PAR1 cut off")
    merged_df = fact_incremental_merge(
        spark, awkward, folder=str(tmp_path), merge_order=(3, 1)
    )
    assert_results_equal(
        merged_df, run_sql(awkward, spec_sql("fact_incremental_merge"))
    )


def test_validation_routes_every_row_unchanged_to_valid_or_quarantine(
    spark, awkward, tmp_path
):
    activity_validation(spark, awkward, folder=str(tmp_path))
    output_dir = VersionedFolder(spark, str(tmp_path)).current()
    valid_df, quarantine_df = (
        spark.read.parquet(f"{output_dir}/quarantined={flag}")
        for flag in ("false", "true")
    )
    assert to_sorted_rows(valid_df.select("outcome").distinct()) == [("counted",)]
    assert quarantine_df.filter("outcome = 'counted'").isEmpty()
    assert_results_equal(
        valid_df.union(quarantine_df).drop("outcome"),
        pq.read_table(f"{awkward}/activity.parquet"),
    )


def test_archive_rerun_fully_overwrites_only_its_run_date(
    spark, tiny, tiny_settings, tmp_path
):
    archive = ReportArchive(spark, str(tmp_path / "archive"))
    previous_date = date(2020, 8, 12)
    archive.archive_snapshot(tiny, tiny_settings.on(previous_date))
    archive.archive_snapshot(tiny, tiny_settings)
    single_member_source = write_school(
        tmp_path / "source", TINY_SCHOOL | {"members": TINY_SCHOOL["members"][:1]}
    )
    archive.archive_snapshot(single_member_source, tiny_settings)

    for table in ("summary", "progress"):
        reports_df = archive.read(table).select("run_date", "branch_id").distinct()
        assert to_sorted_rows(reports_df) == [
            (previous_date, 10),
            (previous_date, 11),
            (previous_date, 12),
            (tiny_settings.run_date, 10),
        ]
    assert to_sorted_rows(
        archive.read("progress", [previous_date])
        .filter("branch_id = 11")
        .select("weeks")
    ) == [([None, None, 1],)]
