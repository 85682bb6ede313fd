"""Test that partitioning by user scales the task count with input size without changing results."""

from pathlib import Path
from uuid import uuid4

import pytest

from rollcall.jobs import JOBS
from rollcall.operators import partitioning
from rollcall.sql_specs import spec_sql
from tests.comparing import assert_results_equal, run_sql
from tests.schools import write_table

JOBS_BY_USER = [
    "organisation_rollup",
    "enrolment_activation",
    "summary_restatement",
    "report_backfill",
    "meeting_time_profile",
    "hidden_track_activity",
]


@pytest.fixture
def most_tasks(spark):
    """Yield a function that returns the maximum task count across the test's Spark stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    tracker = sc.statusTracker()

    def get_max_task_count():
        stages = [
            stage
            for job in tracker.getJobIdsForGroup(job_group_id)
            for stage in tracker.getJobInfo(job).stageIds
        ]
        return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", JOBS_BY_USER)
def test_task_count_scales_with_input_size(
    spark, awkward, monkeypatch, most_tasks, name
):
    monkeypatch.setattr(
        partitioning,
        "INPUT_BYTES_PER_TASK",
        Path(awkward, "activity.parquet").stat().st_size // 12,
    )
    assert_results_equal(JOBS[name](spark, awkward), run_sql(awkward, spec_sql(name)))
    assert most_tasks() >= 12


@pytest.mark.parametrize("files", [1, 10, 40])
def test_partition_count_scales_with_input_files(spark, tmp_path, monkeypatch, files):
    input_dir = tmp_path / "100% of the log"
    for index in range(files):
        write_table(input_dir / f"{index}.parquet", "activity", [(1,)])
    monkeypatch.setattr(
        partitioning, "INPUT_BYTES_PER_TASK", (input_dir / "0.parquet").stat().st_size
    )
    assert (
        partitioning.repartition_by_user(
            spark.read.parquet(str(input_dir))
        ).rdd.getNumPartitions()
        == files
    )
