"""End-to-end tests for the weekly run: output files, resuming, chart images and email delivery."""

import csv
import email
import email.policy
import random
import smtplib
import struct
import tracemalloc
import zlib
from itertools import pairwise
from pathlib import Path
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit

from rollcall.plans.delivery import (
    branch_chart_images,
    progress_csv_export,
    report_branch_failures,
    report_mail_dispatch,
    summary_csv_export,
)
from rollcall.plans.delivery.charts import build_chart_shapes
from rollcall.plans.delivery.dispatch import dispatch_reports
from rollcall.plans.delivery.run_checks import compute_control_totals
from rollcall.plans.delivery.weekly_run import (
    ReportFolders,
    ReportRun,
    run_weekly_report,
)
from rollcall.plans.reports import chart_series
from rollcall.sinks.branch_files import encode_lines, read_csv_records, write_by_branch
from rollcall.sinks.mail import Mailer, OutboxTransport, SmtpTransport, compose_message
from rollcall.sql_specs import spec_sql
from rollcall.storage import scratch
from tests.comparing import assert_results_equal, to_sorted_rows, run_sql
from tests.schools import TINY_SCHOOL, to_epoch, write_school

RUN_PARTITION = "run_date=2020-08-19"
WEEK_HEADERS = "02/08/2020-08/08/2020,09/08/2020-15/08/2020,16/08/2020-22/08/2020"


def read_branch_files(root: Path | str) -> dict[str, bytes]:
    """Read all branch files in the latest committed version, including hidden ones, keyed by relative path."""
    latest_version = max(
        int(marker.stem) for marker in Path(root).glob("_committed/[0-9]*")
    )
    version_dir = Path(root, f"version={latest_version}")
    return {
        str(path.relative_to(version_dir)): path.read_bytes()
        for path in version_dir.glob("branch_id=*/*")
    }


def modified_times(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def decode_png(data: bytes) -> np.ndarray:
    """Validate the PNG signature and chunk checksums, then return the pixels as 0xRRGGBB values."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4])
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(data[end : end + 4])
        chunks[data[offset + 4 : offset + 8]] = data[offset + 8 : end]
        offset = end + 4
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3) @ np.array(
        [65536, 256, 1]
    )
    return palette[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, width + 1
        )[:, 1:]
    ]


def test_run_writes_and_archives_three_files_per_reported_branch(
    spark, tiny, tiny_settings, tmp_path, caplog
):
    root = tmp_path / "a folder with 100% odd #name"
    run_weekly_report(spark, tiny, tiny_settings, ReportFolders.under(str(root)))

    files = read_branch_files(root / "reports" / RUN_PARTITION)
    assert set(files) == {
        f"branch_id={id}/{name}.csv"
        for id in (10, 11)
        for name in ("summary", "progress", "chart")
    }
    assert read_branch_files(root / "archive" / RUN_PARTITION) == files
    assert files["branch_id=11/summary.csv"].decode() == (
        f"\ufeff,{WEEK_HEADERS}\r\nTotal participants+staff,0,1,1\r\nWeb,0,1,0\r\n"
    )
    assert files["branch_id=11/progress.csv"].decode() == (
        f"\ufeff,full name,staff,email,joined,track,attendance in last 3 weeks,Max lesson entered,{WEEK_HEADERS}\r\n"
        "0,Dee Katz,No,dee@example.org,May 20,Web,1,1,,1,\r\n"
    )
    assert "Branch 16 ('Empty') has no activity and gets no report" in caplog.messages


@pytest.fixture
def one_member(tmp_path):
    return write_school(
        tmp_path / "source", TINY_SCHOOL | {"members": TINY_SCHOOL["members"][:1]}
    )


def test_completed_rerun_overwrites_files_and_manifest(
    spark, tiny, one_member, tiny_settings, tmp_path
):
    folders = ReportFolders.under(str(tmp_path))
    run_weekly_report(spark, tiny, tiny_settings, folders)
    run_weekly_report(
        spark, one_member, tiny_settings, folders, draw_charts=True, stop_after=0
    )
    assert len(read_branch_files(tmp_path / "archive" / RUN_PARTITION)) == 6

    rerun = run_weekly_report(spark, one_member, tiny_settings, folders, resume=True)
    assert to_sorted_rows(rerun.manifest().select("branch_id", "attempt")) == [(10, 1)]
    for destination in ("reports", "archive"):
        files = read_branch_files(tmp_path / destination / RUN_PARTITION)
        assert set(files) == {
            f"branch_id=10/{name}"
            for name in ("summary.csv", "chart.png", "progress.csv")
        }
        assert b"staff,1,0,1" in files["branch_id=10/summary.csv"]
    Path(rerun.archive.path, "branch_id=10", "stray.txt").write_text("counted too")
    assert to_sorted_rows(compute_control_totals(rerun).select("archived_files")) == [
        (4,)
    ]


@pytest.mark.parametrize(
    ("export", "name"),
    [(summary_csv_export, "summary"), (progress_csv_export, "progress")],
)
def test_export_overwrites_previous_output(
    spark, tiny, one_member, tiny_settings, tmp_path, export, name
):
    for source in (tiny, one_member):
        export(spark, source, tiny_settings, str(tmp_path / "export"))
    assert set(read_branch_files(tmp_path / "export")) == {f"branch_id=10/{name}.csv"}


@pytest.mark.parametrize(
    "blocked",
    ["reports/{}/branch_id=10/progress.csv/in-the-way", "archive/{}/branch_id=10"],
)
def test_run_continues_after_write_failure_and_resume_retries_only_failed_branch(
    spark, tiny, tiny_settings, tmp_path, caplog, blocked
):
    folders = ReportFolders.under(str(tmp_path))
    run_weekly_report(spark, tiny, tiny_settings, folders, stop_after=0)
    blocking_file = tmp_path / blocked.format(f"{RUN_PARTITION}/version=1")
    blocking_file.parent.mkdir(parents=True, exist_ok=True)
    blocking_file.touch()
    run = run_weekly_report(spark, tiny, tiny_settings, folders, resume=True)
    output = Path(run.output.path)
    archive = Path(run.archive.path)
    assert list(run.failures) == [10]
    assert (
        f"The report of branch 10 could not be written: {run.failures[10]}"
        in caplog.messages
    )
    assert to_sorted_rows(run.log().dropna().select("branch_id", "status")) == [
        (10, "failed"),
        (16, "no_activity"),
    ]
    assert to_sorted_rows(
        ReportRun(spark, run.folders).manifest().select("branch_id")
    ) == [(11,)]
    assert {name.split("/")[0] for name in read_branch_files(archive.parent)} == {
        "branch_id=11"
    }

    blocking_file.unlink()
    partial_file = output / "branch_id=10" / "progress.csv"
    if partial_file.is_dir():
        partial_file.rmdir()
    partial_file.write_text("half-writ")
    completed_mtimes = [
        modified_times(destination / "branch_id=11")
        for destination in (output, archive)
    ]
    resumed = run_weekly_report(
        spark, str(tmp_path / "no-source"), tiny_settings, folders, resume=True
    )
    assert not resumed.failures
    assert to_sorted_rows(resumed.manifest().select("branch_id", "attempt")) == [
        (10, 2),
        (11, 1),
    ]
    assert [
        modified_times(destination / "branch_id=11")
        for destination in (output, archive)
    ] == completed_mtimes
    assert b"Ada O'Neil" in partial_file.read_bytes()
    assert read_branch_files(archive.parent) == read_branch_files(output.parent)

    final_mtimes = modified_times(tmp_path)
    run_weekly_report(spark, tiny, tiny_settings, folders, resume=True)
    assert modified_times(tmp_path) == final_mtimes


@pytest.mark.parametrize("school", ["small", "awkward"])
def test_injected_failures_do_not_affect_other_branches(spark, request, school):
    source = request.getfixturevalue(school)
    outcomes = report_branch_failures(spark, source).toArrow()
    assert_results_equal(
        outcomes.drop("cause"), run_sql(source, spec_sql("branch_outcomes"))
    )
    assert [bool(cause) for cause in outcomes["cause"].to_pylist()] == outcomes[
        "logged"
    ].to_pylist()


def test_trial_run_overrides_recipient_and_preserves_production_manifest(
    spark, tiny, tiny_settings, tmp_path
):
    folders = ReportFolders.under(str(tmp_path))
    prod_run = run_weekly_report(spark, tiny, tiny_settings, folders)
    trial = run_weekly_report(
        spark, tiny, tiny_settings, folders, recipient="qa@example.org", branch_id=10
    )
    assert to_sorted_rows(trial.manifest().select("recipient", "subject")) == [
        ("qa@example.org", "Weekly report for 10")
    ]
    prod_manifest = ReportRun(spark, prod_run.folders).manifest()
    assert to_sorted_rows(prod_manifest.select("recipient")) == [
        ("n@example.org",),
        ("s@example.org",),
    ]
    trial_files = read_branch_files(Path(trial.folders.output))
    assert len(trial_files) == 3
    assert (
        trial_files.items() <= read_branch_files(Path(prod_run.folders.output)).items()
    )

    new_recipient = "a+b@example.org"
    rerun = run_weekly_report(
        spark,
        tiny,
        tiny_settings,
        folders,
        recipient=new_recipient,
        branch_id=10,
        resume=True,
    )
    assert to_sorted_rows(rerun.manifest().select("recipient")) == [(new_recipient,)]


def test_single_branch_run_requires_recipient(spark, tiny, tiny_settings, tmp_path):
    with pytest.raises(ValueError, match="recipient"):
        run_weekly_report(
            spark, tiny, tiny_settings, ReportFolders.under(str(tmp_path)), branch_id=10
        )
    assert not list(tmp_path.iterdir())


def test_single_branch_run_logs_and_skips_inactive_branch(
    spark, tiny, tiny_settings, tmp_path, caplog
):
    folders = ReportFolders.under(str(tmp_path))
    run = run_weekly_report(
        spark, tiny, tiny_settings, folders, recipient="qa@example.org", branch_id=16
    )
    assert run.manifest().isEmpty()
    assert not list(tmp_path.rglob("*.csv"))
    assert "Branch 16 ('16') has no activity and gets no report" in caplog.messages


@pytest.mark.parametrize("scattered", [False, True])
def test_file_staged_by_multiple_tasks_is_complete_and_ordered(
    spark, tmp_path, configure, scattered
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 64})
    ids_df = spark.range(1000, numPartitions=4)
    lines_df = (ids_df.repartition(4, "id") if scattered else ids_df).select(
        lit(1).cast("bigint").alias("branch_id"),
        lit("big.csv").alias("file_name"),
        col("id").alias("record_no"),
        format_string('0%d,"é\n%d"', "id", "id").alias("line"),
    )
    files_df = write_by_branch(encode_lines(lines_df), str(tmp_path))
    expected = [[f"0{number}", f"é\n{number}"] for number in range(1000)]
    with open(
        tmp_path / "version=1" / "branch_id=1" / "big.csv",
        encoding="utf-8-sig",
        newline="",
    ) as file:
        assert list(csv.reader(file)) == expected
    segment_count = len(files_df.first().segments)
    assert segment_count > 16 if scattered else segment_count == 16
    assert to_sorted_rows(
        read_csv_records(files_df).select("record_no", "cells")
    ) == list(enumerate(expected))


def test_writes_valid_png_for_each_reported_branch(spark, awkward, tmp_path):
    images = branch_chart_images(spark, awkward, folder=str(tmp_path)).collect()
    reported_branch_ids = set(
        run_sql(awkward, spec_sql("delivery_manifest"))["branch_id"].to_pylist()
    )
    assert sorted(image.branch_id for image in images) == sorted(reported_branch_ids)
    for image in images:
        data = read_branch_files(tmp_path)[
            f"branch_id={image.branch_id}/{image.file_name}"
        ]
        assert len(data) == image.image_bytes
        assert len(np.unique(decode_png(data))) >= 4


def test_rendered_chart_matches_series_values(spark, tiny, tiny_settings, tmp_path):
    branch_chart_images(spark, tiny, tiny_settings, str(tmp_path))
    pixels = decode_png(read_branch_files(tmp_path)["branch_id=10/chart.png"])
    shapes = build_chart_shapes(
        chart_series(spark, tiny, tiny_settings).filter("branch_id = 10"), weeks=3
    ).collect()

    grid = [shape for shape in shapes if shape.layer == 1]
    bottom = max(line.y0 for line in grid)
    top = min(line.y0 for line in grid)
    right = grid[0].x1
    scale = (bottom - top) / 5

    def get_shapes(kind):
        return sorted(
            (s for s in shapes if s.kind == kind and s.layer > 1 and s.x1 <= right),
            key=lambda s: s.x1,
        )

    assert [(bottom - bar.y0) / scale for bar in get_shapes("box")] == [
        2,
        2,
        0,
        0,
        1,
        0,
    ]
    assert [(bottom - line.y1) / scale for line in get_shapes("line")] == [3, 0, 1]
    assert [
        (bottom - line.y1) / scale for line in get_shapes("dashes")
    ] == pytest.approx([7 / 3, 4 / 3, 1 / 3], abs=0.01)
    assert all(pixels[line.y1, line.x1] == line.colour for line in get_shapes("line"))
    assert all(
        pixels[bottom - 1, bar.x0] == bar.colour
        for bar in get_shapes("box")
        if bar.y0 < bottom
    )


def test_trend_line_is_not_clipped_at_zero(spark, tiny_settings, tmp_path):
    first_week_only = [
        (user_id, 1, to_epoch("2020-08-03"), 101) for user_id in (1, 2, 3)
    ]
    points = chart_series(
        spark,
        write_school(tmp_path, TINY_SCHOOL | {"activity": first_week_only}),
        tiny_settings,
    )
    assert to_sorted_rows(
        points.filter("kind = 'trend'").select("week_idx", "value")
    ) == [(0, 2.5), (1, 1.0), (2, -0.5)]
    shapes = sorted(
        build_chart_shapes(points, weeks=3).collect(), key=lambda shape: shape.x1
    )
    *_, zero_y, bottom_y = sorted(shape.y0 for shape in shapes if shape.layer == 1)
    trend_ys = [shape.y1 for shape in shapes if shape.kind == "dashes"][:3]
    first_delta, second_delta = (curr - prev for prev, curr in pairwise(trend_ys))
    assert first_delta == pytest.approx(second_delta, abs=1)
    assert trend_ys[2] == pytest.approx((zero_y + bottom_y) / 2, abs=1)
    assert next(shape for shape in shapes if shape.layer == 2).y1 == zero_y


def test_dispatch_continues_after_failure_and_is_idempotent(
    spark, tiny_settings, tmp_path, caplog
):
    entries = [(10, "Nörth\nside", " n@example.org")] * 2 + [
        (10, "Deputy", ""),
        (11, "South", "s@example.org"),
    ]
    source = write_school(
        tmp_path / "source", TINY_SCHOOL | {"branch_directory": entries}
    )
    outcomes = report_mail_dispatch(spark, source, tiny_settings, str(tmp_path))
    assert to_sorted_rows(outcomes.select("branch_id", "status")) == [
        (10, "failed"),
        (10, "sent"),
        (10, "sent"),
        (11, "sent"),
    ]
    assert (
        "The report of branch 10 was not sent: ValueError: '' is not a mail address"
        in caplog.messages
    )

    outbox = [
        email.message_from_bytes(eml.read_bytes(), policy=email.policy.SMTP)
        for eml in tmp_path.glob("outbox/*")
    ]
    assert sorted(message["To"] for message in outbox) == [
        "n@example.org",
        "n@example.org",
        "s@example.org",
    ]
    north_message = next(
        message for message in outbox if message["To"] == "n@example.org"
    )
    files = read_branch_files(tmp_path / "reports" / RUN_PARTITION)
    assert north_message["Subject"] == "Weekly report for Nörth side"
    assert "19.08.2020 - 29.07.2020" in north_message.get_body().get_content()
    assert {
        part.get_filename(): part.get_payload(decode=True)
        for part in north_message.iter_attachments()
    } == {
        "Branch report for North.csv": files["branch_id=10/summary.csv"],
        "North branch summary graph.png": files["branch_id=10/chart.png"],
        "North branch member activity.csv": files["branch_id=10/progress.csv"],
    }

    run = ReportRun(
        spark, ReportFolders.under(str(tmp_path)).of_run(tiny_settings.run_date)
    )
    retry_outcomes = dispatch_reports(
        run, Mailer(OutboxTransport(f"file:{tmp_path}/second-outbox"))
    )
    assert sorted(outcome.status for outcome in retry_outcomes.collect()) == [
        "already_sent"
    ] * 3 + ["failed"]
    assert not (tmp_path / "second-outbox").exists()


def test_next_dispatch_retries_failed_messages(spark, tiny, tiny_settings, tmp_path):
    run = run_weekly_report(
        spark, tiny, tiny_settings, ReportFolders.under(str(tmp_path))
    )
    outbox = OutboxTransport(f"file:{tmp_path}/outbox")
    (tmp_path / "blocked").touch()
    failing_mailer = Mailer(OutboxTransport(f"file:{tmp_path}/blocked"))
    assert (
        to_sorted_rows(dispatch_reports(run, failing_mailer).select("status"))
        == [("failed",)] * 2
    )
    assert (
        to_sorted_rows(dispatch_reports(run, Mailer(outbox)).select("status"))
        == [("sent",)] * 2
    )
    assert all(
        b"branch summary graph.csv" in path.read_bytes()
        for path in tmp_path.glob("outbox/*")
    )


def make_message(tmp_path, *contents):
    """Build a synthetic message with one attachment per item in ``contents``."""
    names = [f"{index}.csv" for index in range(len(contents))]
    for name, content in zip(names, contents):
        (tmp_path / name).write_bytes(content)
    fields = {
        "message_id": "1",
        "recipient": "n@example.org",
        "subject": "News",
        "body": "one\n.\ntwo",
    }
    paths = [f"file:{tmp_path}/{name}" for name in names]
    return compose_message(
        fields | {"attachments": names, "paths": paths}, "Reports <reports@example.org>"
    )


def test_large_attachment_is_streamed_intact(tmp_path):
    contents = [b"", random.Random(0).randbytes(25 * 2**20), b"short"]
    message = make_message(tmp_path, *contents)
    tracemalloc.start()
    OutboxTransport(f"file:{tmp_path}/outbox").send(message)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * 2**20
    received = email.message_from_bytes(
        (tmp_path / "outbox" / "1.eml").read_bytes(), policy=email.policy.SMTP
    )
    assert [
        part.get_payload(decode=True) for part in received.iter_attachments()
    ] == contents


@pytest.fixture
def connection(monkeypatch):
    """Mock an SMTP server that accepts every command, without opening a real connection."""
    monkeypatch.setattr(smtplib, "SMTP", MagicMock())
    smtplib.SMTP.return_value.__exit__.return_value = False
    mock_smtp = smtplib.SMTP.return_value.__enter__.return_value
    mock_smtp.mail.return_value = mock_smtp.rcpt.return_value = (250, b"")
    mock_smtp.docmd.side_effect = [(354, b""), (250, b"")]
    return mock_smtp


@pytest.mark.parametrize(("oauth", "sign_in"), [(False, "login"), (True, "auth")])
def test_smtp_authenticates_after_starttls_and_applies_dot_stuffing(
    connection, monkeypatch, tmp_path, oauth, sign_in
):
    # The account and secret are dummy test credentials.
    monkeypatch.setenv("SMTP_SECRET", "not-a-secret")
    message = make_message(tmp_path, b"a,b")
    SmtpTransport("smtp.example.org", user="reports@example.org", oauth=oauth).send(
        message
    )
    assert [call[0] for call in connection.method_calls[:6]] == [
        "starttls",
        "ehlo",
        sign_in,
        "mail",
        "rcpt",
        "docmd",
    ]
    connection.mail.assert_called_with("reports@example.org", [])
    sent_bytes = b"".join(call.args[0] for call in connection.send.call_args_list)
    assert b"\r\n.\r\n" not in sent_bytes
    assert sent_bytes.replace(b"\r\n..", b"\r\n.") == b"".join(message.chunks())
    assert sent_bytes.endswith(b"\r\n")


def test_smtp_send_raises_when_server_rejects_message(connection, tmp_path):
    connection.docmd.side_effect = [(354, b""), (552, b"too large")]
    with pytest.raises(OSError, match="too large"):
        SmtpTransport("smtp.example.org").send(make_message(tmp_path, b"a,b"))


def test_member_details_are_materialized_exactly_twice(
    spark, tiny, tiny_settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "shared_root", lambda session: str(tmp_path / "shared")
    )
    run_weekly_report(
        spark,
        tiny,
        tiny_settings,
        ReportFolders.under(str(tmp_path)),
        recipient="qa@example.org",
    )
    step_columns = [
        spark.read.parquet(str(path)).columns
        for path in (tmp_path / "shared").rglob("rows")
    ]
    assert sum("email" in columns for columns in step_columns) == 2
