"""Test the CLI and its configuration file."""

from datetime import date
from pathlib import Path

import pytest

from rollcall.cli import main
from rollcall.config import Config, ConfigError
from rollcall.jobs import JOBS
from tests.comparing import assert_results_equal, to_sorted_rows
from tests.schools import TINY_SCHOOL, write_table


@pytest.fixture
def options(spark, tiny, tmp_path):
    # The branch directory is synthetic test data.
    (tmp_path / "branches.json").write_text(
        '[{"id": "10", "branch_name": "North", "branch_email": "n@example.org"},'
        ' {"id": 11, "branch_name": "South", "branch_email": "nobody"}]'
    )
    (tmp_path / "school.toml").write_text(f"""
        source = {{ folder = "{tiny}", directory = "{tmp_path}/branches.json" }}
        settings = {{ weeks = 3, staff_roles = ["student"] }}
        folders = {{ output = "{tmp_path}/out", archive = "{tmp_path}/kept" }}
        messages = {{ subject = "News from {{branch}}" }}
        mail = {{ outbox = "{tmp_path}/outbox" }}
        """)
    return ["--config", str(tmp_path / "school.toml")]


def test_report_writes_and_sends_and_exits_nonzero_on_send_failure(options, tmp_path):
    assert main(["report", *options, "--run-date", "2020-08-19", "--send"]) == 1
    (message,) = tmp_path.glob("outbox/*.eml")
    assert b"Subject: News from North" in message.read_bytes()
    north_dir = tmp_path / "kept" / "run_date=2020-08-19" / "version=1" / "branch_id=10"
    assert sorted(path.name for path in north_dir.iterdir()) == [
        "chart.png",
        "progress.csv",
        "summary.csv",
    ]
    assert b"Ada O'Neil,Yes" in (north_dir / "progress.csv").read_bytes()


def test_branch_write_failure_exits_nonzero_and_old_reports_expire(
    options, tmp_path, capsys
):
    assert main(["report", *options, "--run-date", "2020-08-12"]) == 0
    assert (
        main(["report", *options, "--run-date", "2020-08-19", "--stop-after", "0"]) == 0
    )
    (tmp_path / "out" / "run_date=2020-08-19" / "version=1" / "branch_id=11").touch()
    assert main(["report", *options, "--run-date", "2020-08-19", "--resume"]) == 1
    assert main(["expired", *options, "--keep", "1"]) == 0
    assert [Path(path).name for path in capsys.readouterr().out.split()] == [
        "10.json",
        "branch_id=10",
    ]


def test_job_saves_result(spark, options, tmp_path):
    assert (
        main(
            [
                "job",
                "activity_fact",
                *options,
                "--run-date",
                "2020-08-19",
                "--save",
                str(tmp_path / "fact"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "fact")).count() == 9


def test_stream_processes_available_data_and_stops(spark, options, tmp_path):
    write_table(
        tmp_path / "inbox" / "activity" / "first" / "rows.parquet",
        "activity",
        TINY_SCHOOL["activity"],
    )
    path_args = ["--inbox", str(tmp_path / "inbox"), "--folder", str(tmp_path / "live")]
    assert (
        main(
            [
                "stream",
                "daily_top_lesson",
                *options,
                *path_args,
                "--until",
                "2020-08-19",
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "live" / "days")).count() == 9
    assert (
        main(["superseded", str(tmp_path / "live"), "--stream", "daily_top_lesson"])
        == 0
    )


@pytest.mark.parametrize(
    ("wrong", "complaint"),
    [
        (["-b", "10"], "needs a recipient"),
        (["-m", ""], "not a mail address"),
        (["--stop-after", "-1"], "after -1"),
    ],
)
def test_invalid_options_are_usage_errors(options, tmp_path, capsys, wrong, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["report", *options, *wrong])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("not toml", "Cannot read"),
        ("setings.weeks = 3", "setings"),
        ("settings.wekes = 3", "wekes"),
        ('settings.staff_roles = "teacher"', "staff_roles must be a list"),
        ('settings.time_zone = "Mars/Base"', "Mars/Base"),
        ('source.compact_log = "events"', "compact_log"),
        ('source.compacted_log = "nowhere"', "no compacted log"),
        ('source.snapshot = "also"', "exactly one"),
    ],
)
def test_invalid_config_exits_with_descriptive_error(
    spark, tiny, tmp_path, capsys, line, complaint
):
    (tmp_path / "school.toml").write_text(f'source.folder = "{tiny}"\n{line}')
    with pytest.raises(SystemExit, match="2"):
        main(["job", "activity_trend", "--config", str(tmp_path / "school.toml")])
    assert complaint in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.split()[3:]
    ] == list(JOBS)


def test_example_config_is_valid(spark):
    config = Config(Path(__file__).parents[1] / "school.example.toml")
    assert config.settings(date(2024, 6, 19)).staff_roles == (
        "teacher",
        "mentor",
        "manager",
    )
    assert config.folders().archive.endswith("archive")
    assert "{period}" in config.templates().body
    assert config.mailer(spark).transport.port == 587


def test_reads_database_secrets_from_environment(spark, tmp_path, monkeypatch):
    # The URL and password are fake test values.
    jdbc = '{ url = "jdbc:none", options = { password = "${DB_PASSWORD}" } }'
    (tmp_path / "school.toml").write_text(f"source.jdbc = {jdbc}")
    config = Config(tmp_path / "school.toml")
    monkeypatch.delenv("DB_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="DB_PASSWORD"):
        config.source(spark)
    monkeypatch.setenv("DB_PASSWORD", "not-a-secret")
    assert config.source(spark).options == {"password": "not-a-secret"}
    assert "not-a-secret" not in repr(config.source(spark))


def test_reports_run_from_text_log(spark, tiny, tmp_path):
    (tmp_path / "log.csv").write_text("who,course,page,day\n1,2,103,2020-08-02\n")
    (tmp_path / "school.toml").write_text(f"""
        settings.time_zone = "America/Los_Angeles"
        source.folder = "{tiny}"
        source.text_log.path = "{tmp_path}/log.csv"
        source.text_log.column_map = {{ who = "user_id", course = "track_id", page = "lesson_id", day = "lesson_date" }}
        """)
    config = Config(tmp_path / "school.toml")
    fact = JOBS["activity_fact"](
        spark, config.source(spark), config.settings(date(2020, 8, 19))
    )
    assert to_sorted_rows(
        fact.select("user_id", "track", "lesson_date", "lesson_no")
    ) == [(1, "Web", date(2020, 8, 2), 3)]


def test_reports_prune_compacted_log_partitions(
    spark, tiny, tiny_settings, options, tmp_path, capsys
):
    events_dir = tmp_path / "events"
    for _ in range(2):
        main(["job", "activity_compaction", *options, "--folder", str(events_dir)])
    capsys.readouterr()
    main(["superseded", str(events_dir)])
    assert capsys.readouterr().out.split() == [
        f"{events_dir}/version=1",
        f"{events_dir}/_committed/1.full",
    ]

    # Deliberately corrupt the partitions outside the report period so that reading them would fail.
    for event_date in ("2020-07-28", "2020-08-20"):
        (file,) = events_dir.glob(f"version=2/event_date={event_date}/*.parquet")
        file.write_bytes(b"not a Parquet file")
    (tmp_path / "compacted.toml").write_text(
        f'source = {{ folder = "{tiny}", compacted_log = "{events_dir}" }}'
    )
    compacted_source = Config(tmp_path / "compacted.toml").source(spark)
    assert_results_equal(
        *(
            JOBS["branch_summary"](spark, source, tiny_settings)
            for source in (compacted_source, tiny)
        )
    )
