"""Streams end with the same tables whatever the arrival order, and wherever they are stopped."""

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall import DEFAULT_SETTINGS
from rollcall.jobs import STREAMS
from rollcall.sql_specs import spec_sql
from rollcall.storage.tables import IncrementalTable
from rollcall.streaming import job as stream_job
from rollcall.streaming.alerts import InactivityAlerts
from rollcall.streaming.sessions import TrackSessions
from tests.comparing import assert_results_equal, to_sorted_rows, run_sql
from tests.schools import to_epoch, generate_edge_case_school, write_table


def process_load(job, inbox, load, **logs):
    for log, rows in logs.items():
        write_table(inbox / log / str(load) / "rows.parquet", log, rows)
    query = job.start(str(inbox))
    query.awaitTermination()
    return query


@pytest.mark.parametrize("name", STREAMS)
def test_random_arrival_and_a_batch_applied_twice(spark, awkward, tmp_path, name):
    class Crashing(STREAMS[name]):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise RuntimeError("stopped before the progress was saved")

    tables = generate_edge_case_school()
    inbox = tmp_path / "inbox"
    loads = [{log: tables[log][load::3] for log in Crashing.logs} for load in range(3)]
    job = STREAMS[name](
        spark, awkward, DEFAULT_SETTINGS, str(tmp_path / "job"), user_buckets=2
    )
    crashing = Crashing(spark, awkward, DEFAULT_SETTINGS, job.folder)

    process_load(job, inbox, 0, **loads[0])
    with pytest.raises(StreamingQueryException, match="stopped before"):
        process_load(crashing, inbox, 1, **loads[1])
    process_load(job, inbox, 2, **loads[2])
    assert_results_equal(job.result(), run_sql(awkward, spec_sql(f"stream_{name}")))


@pytest.mark.parametrize("name", STREAMS)
def test_a_tiny_late_batch_is_read_once_and_touches_a_small_share_of_the_stored_rows(
    spark, small, tmp_path, monkeypatch, name
):
    def rows_in(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    job = STREAMS[name](spark, small, DEFAULT_SETTINGS, str(tmp_path / "job"))
    logs = {
        log: [*zip(*pq.read_table(f"{small}/{log}.parquet").to_pydict().values())]
        for log in job.logs
    }
    process_load(job, tmp_path, 0, **logs)
    stored = set(tmp_path.glob("job/**/*.parquet"))

    opened, read = [], IncrementalTable.read

    def watched_read(table, partitions=None):
        rows = read(table, partitions)
        opened.extend(urlparse(file).path for file in rows.inputFiles())
        return rows

    monkeypatch.setattr(IncrementalTable, "read", watched_read)
    user_id, track_id, lesson_id = to_sorted_rows(
        run_sql(
            small,
            f"SELECT user_id, track_id, lesson_id FROM ({spec_sql('counted_events')})",
        )
    )[-1]
    late = [
        (user_id, track_id, to_epoch("2024-06-18") - weeks * 604_800, lesson_id)
        for weeks in range(6)
    ]
    assert process_load(job, tmp_path, 1, activity=late).lastProgress[
        "numInputRows"
    ] == len(late)
    written = set(tmp_path.glob("job/**/*.parquet")) - stored
    assert 0 < rows_in(written) + rows_in(opened) < rows_in(stored) / 15


def test_a_session_can_grow_across_the_end_of_a_week(spark, tiny, tmp_path):
    job = TrackSessions(spark, tiny, DEFAULT_SETTINGS, str(tmp_path / "job"))
    midnight = to_epoch("2024-06-09")
    for load, offsets in enumerate([(-1700, 1900), (100,), (-3500,)]):
        process_load(
            job,
            tmp_path,
            load,
            activity=[(1, 1, midnight + offset) for offset in offsets],
        )
    assert to_sorted_rows(job.result()) == [(1, 1, midnight - 3500, midnight + 1900, 4)]


def test_a_late_event_joins_two_sessions(spark, tiny, tmp_path):
    job = TrackSessions(spark, tiny, DEFAULT_SETTINGS, str(tmp_path / "job"))
    process_load(job, tmp_path, 0, activity=[(1, 1, 1000), (1, 1, 4600), (1, 1, 6401)])
    assert job.result().count() == 3
    process_load(job, tmp_path, 1, activity=[(1, 1, 2800), (1, 1, 6401)])
    assert to_sorted_rows(job.result()) == [
        (1, 1, 1000, 4600, 3),
        (1, 1, 6401, 6401, 2),
    ]
    with pytest.raises(FileExistsError):
        job.replay()


def test_an_alert_falls_due_closes_and_is_withdrawn(spark, tiny, tmp_path):
    job = InactivityAlerts(spark, tiny, DEFAULT_SETTINGS, str(tmp_path / "job"))
    alert = (1, 10, date(2024, 5, 1), date(2024, 5, 22))
    process_load(job, tmp_path, 0, activity=[(1, 1, to_epoch("2024-05-01"))])
    assert to_sorted_rows(job.result(today=date(2024, 5, 21))) == []
    assert to_sorted_rows(job.result(today=date(2024, 5, 22))) == [(*alert, None)]
    process_load(job, tmp_path, 1, activity=[(1, 1, to_epoch("2024-06-10"))])
    assert to_sorted_rows(job.result()) == [(*alert, date(2024, 6, 10))]
    process_load(job, tmp_path, 2, activity=[(1, 1, to_epoch("2024-05-22"))])
    assert to_sorted_rows(job.result()) == []


def test_on_a_cluster_state_goes_to_rocksdb_and_the_session_is_left_as_it_was(
    spark, tiny, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "is_single_machine", lambda session: False)
    job = InactivityAlerts(spark, tiny, DEFAULT_SETTINGS, str(tmp_path / "job"))
    process_load(job, tmp_path, 0, activity=[(1, 1, to_epoch("2024-05-01"))])
    assert job.result().count() == 1
    assert list(tmp_path.glob("job/_progress/state/**/*.changelog"))
    assert all(
        spark.conf.get(option, None) is None
        for option in stream_job.ROCKSDB_STATE_OPTIONS
    )
