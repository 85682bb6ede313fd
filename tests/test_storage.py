"""Tests that table writes are atomic and idempotent, and that scratch data goes to shared storage."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from rollcall.storage import tables
from rollcall.storage.scratch import materialize, create_scratch_folder, shared_root
from rollcall.storage.tables import TOMBSTONE_COLUMN, IncrementalTable, SnapshotTable
from rollcall.storage.versions import VersionedFolder
from tests.comparing import to_sorted_rows

SCHEMA = "id int, name string"


def values(spark, rows_sql, *columns):
    return spark.sql(f"VALUES {rows_sql}").toDF(*(columns or ("id", "name")))


def keyed_table(spark, path):
    return IncrementalTable(
        spark, str(path), f"{SCHEMA}, part int", ["part"], key=["id"]
    )


def with_partition_column(df):
    return df.withColumn("part", col("id") % 2)


def weekly_table(spark, path):
    return IncrementalTable(spark, str(path), "id int, week_start date", ["week_start"])


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path):
    table = keyed_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.add(
        with_partition_column(values(spark, "(1, 'a'), (2, 'b'), (2, 'bb'), (3, 'c')"))
    )
    table.add(
        with_partition_column(values(spark, "(2, 'B'), (3, 'c'), (4, 'd')")).withColumn(
            TOMBSTONE_COLUMN, col("id") == 3
        )
    )
    assert to_sorted_rows(table.read().drop("part")) == [(1, "a"), (2, "B"), (4, "d")]


def test_partition_compaction_is_staggered_and_batches_stay_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_VERSIONS", 3)
    table = keyed_table(spark, tmp_path)

    def add_batch(batch_id):
        table.add(
            with_partition_column(
                values(spark, f"(1, 'batch {batch_id}'), ({10 + 2 * batch_id}, 'x')")
            ),
            batch_id,
        )

    for batch_id in (0, 1, 1, 2, 0):
        add_batch(batch_id)
    assert to_sorted_rows(table.read().drop("part")) == [
        (1, "batch 2"),
        (10, "x"),
        (12, "x"),
        (14, "x"),
    ]
    assert table.superseded() == [
        f"{tmp_path}/part=1/version={version}" for version in (1, 2, 3)
    ]
    add_batch(3)
    assert table.superseded()[:4] == [
        f"{tmp_path}/part=0/version={version}" for version in (1, 2, 3, 5)
    ]
    assert not any(
        f"{stale_dir}/" in file
        for stale_dir in table.superseded()
        for file in table.read().inputFiles()
    )
    assert table.read().count() == 5


def test_failed_write_preserves_table_and_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the library's")
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(values(spark, "(1, 'old')"))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr(
                "int(id)", "if(id < 8, 'new', raise_error('lost')) AS name"
            )
        )
    assert to_sorted_rows(table.read()) == [(1, "old")]
    table.replace(values(spark, "(2, 'new')"))
    assert to_sorted_rows(table.read()) == [(2, "new")]
    assert (tmp_path / "notes.txt").exists()


def test_folder_without_commits_has_no_current_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, str(tmp_path)).current()


def test_weekly_table_appends_only_new_rows(spark, tmp_path):
    table = weekly_table(spark, tmp_path)
    table.add(
        values(
            spark, "(1, DATE '2024-06-02'), (1, DATE '2024-06-09')", "id", "week_start"
        )
    )
    batch_df = values(
        spark,
        "(1, DATE '2024-06-09'), (2, DATE '2024-06-09'), (2, DATE '2024-06-09')",
        "id",
        "week_start",
    )
    table.add(table.unseen(batch_df.distinct()))
    assert to_sorted_rows(table.read(table.partitions_of(batch_df))) == [
        (1, date(2024, 6, 9)),
        (2, date(2024, 6, 9)),
    ]
    assert table.read().count() == 3


def test_orphan_files_from_aborted_append_are_never_committed(spark, tmp_path):
    table = weekly_table(spark, tmp_path)
    # Simulate an uncommitted job: one finished task's file still in staging, and one already moved into the partition.
    staging_dir = "_writes/version=1/_temporary/0/task_202401010000_0001_m_000007/week_start=2024-06-09"
    for orphan_dir in (
        tmp_path / staging_dir,
        tmp_path / "week_start=2024-06-09" / "version=1",
    ):
        orphan_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"id": pa.array([1], pa.int32())}),
            orphan_dir / "part-00007.parquet",
        )
    table.add(values(spark, "(1, DATE '2024-06-09')", "id", "week_start"))
    assert to_sorted_rows(table.read()) == [(1, date(2024, 6, 9))]


def test_discard_rejects_paths_not_inside_scratch_folder(spark, tmp_path):
    scratch = create_scratch_folder(spark, "test")
    for invalid_path in (
        str(tmp_path),
        scratch.path,
        f"{scratch.path}/..",
        f"{scratch.path}-other/file",
    ):
        with pytest.raises(ValueError, match="not inside"):
            scratch.discard(invalid_path)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert shared_root(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session("yarn"))
