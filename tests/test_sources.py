"""Tests for reading file and JDBC tables, the JSON branch directory and text exports."""

import io
import json
import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id

from rollcall import JdbcSource, JdbcTable, School
from rollcall.plans.reports import activity_fact
from rollcall.plans.warehouse.extract import write_snapshot
from rollcall.sources import connectors, directory
from rollcall.sources.directory import directory_json_load, scan_directory
from rollcall.sources.schemas import DATABASE_TABLES, SchemaMismatchError
from rollcall.sources.text_export import import_text_log, compute_import_totals
from tests.comparing import assert_results_equal, to_sorted_rows
from tests.schools import LONG_MAX, write_school

# Synthetic responses, most of them deliberately malformed.
RESPONSE_BODIES = [
    None,
    "",
    " ",
    "[]",
    " [ ]\n",
    "null",
    "7",
    '"text"',
    "<html></html>",
    '{"id": 1}',
    '[{"id": 1}',
    '[{"id": 1},]',
    '[{"id": 1}] trailing',
    '[{"id": 1}]]',
    '[{"id": 1}],[{"id": 2}]',
    '[{"id": 1}] [{"id": 2}]',
    "[{'id': 1}]",
    '[{"id": 1}, null]',
    '[{"id": 1}, 3]',
    '[3, {"id": 1}]',
    '[{"id": 1}, ""]',
    '[[{"id": 1}]]',
    '[{"id": 1}, []]',
    '[{"id": NaN}]',
    '[{"id": 01}]',
    '[{"id": 1, "other": tru}]',
    '[{"branch_name": "raw\nbreak"}]',
    "[{}]",
    '[{"id": -5}, {"id": "-5"}, {"id": "\\u002d5"}]',
    '[{"id": "007"}, {"id": " 7"}, {"id": "7\\n"}, {"id": "+7"}, {"id": "٧"}]',
    '[{"id": 5.0}, {"id": 1e2}, {"id": -1.5}, {"id": true}, {"id": [1]}, {"id": {"id": 1}}, {"id": ""}, {"id": null}]',
    f'[{{"id": {LONG_MAX}}}, {{"id": {LONG_MAX + 1}}}, {{"id": "{LONG_MAX + 1}"}}, {{"id": {-LONG_MAX - 1}}}]',
    f'[{{"id": {10**50}, "branch_type": -2}}, {{"id": "{"0" * 30}4"}}]',
    '[{"id": 1, "id": "x"}, {"id": "x", "id": -2}, {"id": 3, "id": null}]',
    '[{"ID": 4, "venue": {"id": 5}}, {"\\u0069d": 6}]',
    '[{"id": 1, "branch_name": 12, "branch_email": false}]',
    '[{"id": 2, "branch_name": {"a": [1, "é"]}, "branch_email": ""}]',
    '[\n {"id": 1,\n "branch_name": " \\"N\\u00e9\\" \\ud83c\\udfb2", "branch_email": "x", "branch_type": "7"}]',
    '[{"id": -3, "branch_type": {"a": 1, "a": 2}}, {"id": -4}]',
]


def expected_entries(fetched_epoch, body):
    def parse_long(value):
        is_integer = type(value) is int or (
            isinstance(value, str) and re.fullmatch("[0-9]+", value)
        )
        return (
            int(value)
            if is_integer and -LONG_MAX - 1 <= int(value) <= LONG_MAX
            else None
        )

    def to_text(value):
        is_text = value is None or isinstance(value, str)
        return (
            value
            if is_text
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    try:
        entries = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        entries = None
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        yield (fetched_epoch, None, None, None, None, None, "unreadable")
        return
    for position, entry in enumerate(entries):
        fields = (
            parse_long(entry.get("id")),
            to_text(entry.get("branch_name")),
            to_text(entry.get("branch_email")),
        )
        branch_type = parse_long(entry.get("branch_type"))
        status = (
            "excluded_type"
            if branch_type in (1, 7, 9)
            else "incomplete" if None in fields else "kept"
        )
        yield (fetched_epoch, position, *fields, branch_type, status)


def assert_parsed_like_python(spark, source_dir, caplog):
    responses = pq.read_table(f"{source_dir}/directory_responses.parquet").to_pylist()
    expected = [
        entry for response in responses for entry in expected_entries(**response)
    ]
    assert sorted(
        to_sorted_rows(directory_json_load(spark, source_dir)), key=repr
    ) == sorted(expected, key=repr)
    assert len(caplog.messages) == sum(entry[-1] == "unreadable" for entry in expected)


def test_directory_responses_match_reference_parser(spark, small, caplog):
    assert_parsed_like_python(spark, small, caplog)


def test_malformed_directory_responses_match_reference_parser(spark, tmp_path, caplog):
    responses = [
        *enumerate(RESPONSE_BODIES),
        (None, RESPONSE_BODIES[-2]),
        (None, RESPONSE_BODIES[-2]),
    ]
    assert_parsed_like_python(
        spark, write_school(tmp_path, {"directory_responses": responses}), caplog
    )


def test_numbers_in_string_fields_preserve_json_formatting(spark, tmp_path):
    body = r'[{"branch_name": 1.50, "branch_email": -1e2}, {"branch_name": "2 \"1.0\\", "branch_email": 1E999}]'
    entries_df = directory_json_load(
        spark, write_school(tmp_path, {"directory_responses": [(1, body)]})
    )
    assert to_sorted_rows(entries_df.select("branch_name", "branch_email")) == [
        ("1.50", "-1e2"),
        ('2 "1.0\\', "1E999"),
    ]


def test_scan_directory_reads_file_or_url(spark, tmp_path, monkeypatch):
    body = '[\n{"id": "10", "branch_name": "Nörth"}\n]'
    (tmp_path / "good.json").write_text(body, encoding="utf-8")
    (tmp_path / "cut.json").write_text(body[:-1], encoding="utf-8")
    monkeypatch.setattr(
        directory, "urlopen", lambda url, timeout: io.BytesIO(body.encode())
    )
    for location in (
        str(tmp_path / "good.json"),
        "https://school.example.org/branches",
    ):
        assert to_sorted_rows(scan_directory(spark, location)) == [
            (10, "Nörth", None, None)
        ]
    with pytest.raises(ValueError, match="not a JSON array"):
        scan_directory(spark, str(tmp_path / "cut.json"))


COLUMN_MAP = {
    "who": "user_id",
    "course.id": "track_id",
    "page": "lesson_id",
    "opened": "lesson_date",
}


def test_text_import_casts_values_without_dropping_records(spark, tmp_path):
    # Synthetic records with deliberately invalid values.
    records = [
        "opened,note,who,course.id,page",
        '2024-03-06,"a, ""b""",5000000000,1,2',
        "2024-02-30,,x,1,2.5",
        ",,,,",
    ]
    (tmp_path / "log.csv").write_text("\n".join(records))
    imported_df = import_text_log(spark, str(tmp_path), COLUMN_MAP)
    assert to_sorted_rows(imported_df) == [
        (None, None, None, None, False),
        (None, 1, None, None, True),
        (5_000_000_000, 1, 2, date(2024, 3, 6), False),
    ]
    assert to_sorted_rows(compute_import_totals(imported_df)) == [
        (None, None, 1, 0, 0, 0),
        (None, 1, 1, 0, 0, 1),
        (date(2024, 3, 6), 1, 1, 1, 1, 0),
    ]


def test_import_totals_use_single_scan_date_cast_and_explode(spark, tmp_path, capsys):
    # Synthetic records: duplicates, a user and a page with the same ID, and deliberately invalid dates.
    records = [
        "7,1,7,2024-03-06",
        "7,1,7,2024-03-06",
        "8,1,7,2024-03-06",
        ",1,,2024-03-06",
        "7,1,,x",
        "7,1,,x",
    ]
    (tmp_path / "log.csv").write_text(
        "\n".join(["who,course.id,page,opened", *records])
    )
    totals_df = compute_import_totals(import_text_log(spark, str(tmp_path), COLUMN_MAP))
    totals_df.explain()
    plan = capsys.readouterr().out
    assert to_sorted_rows(totals_df) == [
        (None, 1, 2, 1, 0, 2),
        (date(2024, 3, 6), 1, 4, 2, 1, 0),
    ]
    assert (
        plan.count("FileScan"),
        plan.count(" as date)"),
        plan.count("Generate"),
    ) == (1, 1, 1)
    assert not re.search("Expand|RLIKE", plan)


def test_embedded_newline_requires_multi_line_option(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        'opened,note,who,course.id,page\n2024-03-06,"two\nlines",5,1,2\n'
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        import_text_log(spark, str(tmp_path), COLUMN_MAP).collect()
    multi_line_df = import_text_log(spark, str(tmp_path), COLUMN_MAP, multi_line=True)
    assert to_sorted_rows(multi_line_df) == [(5, 1, 2, date(2024, 3, 6), False)]


def test_text_import_fails_without_a_mapped_column(spark, tmp_path):
    (tmp_path / "log.csv").write_text("who,course.id,page\n1,2,3\n")
    with pytest.raises(SchemaMismatchError, match="opened"):
        import_text_log(spark, str(tmp_path), COLUMN_MAP)
    with pytest.raises(SchemaMismatchError, match="column map"):
        import_text_log(spark, str(tmp_path), {"who": "user_id"})


@pytest.fixture(scope="module")
def database(spark, tiny):
    """Load the tiny school into Spark's bundled Derby database (embedded and in-memory, with no server or port)."""
    url = "jdbc:derby:memory:school;create=true"
    for name in DATABASE_TABLES:
        df = School(spark, tiny).table(name).coalesce(1)
        if name == "activity":
            df = df.withColumn("member", col("user_id").cast("int")).drop(
                "user_id", "logged_epoch"
            )
            name = "lesson_log"
        df.write.jdbc(url, name)
    partition_options = {
        "partitionColumn": "member",
        "lowerBound": "1",
        "upperBound": "8",
        "numPartitions": "3",
    }
    return JdbcSource(
        url,
        tables={
            "activity": JdbcTable(
                "lesson_log", {"member": "user_id"}, partition_options, ["logged_epoch"]
            )
        },
    )


def test_jdbc_source_and_snapshot_match_file_source(
    spark, tiny, tiny_settings, database, tmp_path
):
    expected_df = activity_fact(spark, tiny, tiny_settings)
    assert_results_equal(activity_fact(spark, database, tiny_settings), expected_df)
    assert_results_equal(
        activity_fact(
            spark, write_snapshot(spark, database, str(tmp_path)), tiny_settings
        ),
        expected_df,
    )


def test_large_jdbc_tables_use_partitioned_reads_by_default(spark, database):
    activity_table = JdbcTable(
        "lesson_log", {"member": "user_id"}, absent=["logged_epoch"]
    )
    default_source = JdbcSource(database.url, tables={"activity": activity_table})
    assert_results_equal(
        default_source.scan_table(spark, "activity"),
        database.scan_table(spark, "activity"),
    )
    for name in ("activity", "members"):
        assert (
            default_source.scan_table(spark, name)
            .select(spark_partition_id())
            .distinct()
            .count()
            > 2
        )


def test_jdbc_source_rejects_column_type_mismatch(spark, database):
    mismatched_table = JdbcTable(
        "track_names", {"name_id": "lesson_id", "track": "lesson_no"}
    )
    with pytest.raises(
        SchemaMismatchError, match="lesson_no: declared int, found string"
    ):
        JdbcSource(database.url, tables={"lessons": mismatched_table}).scan_table(
            spark, "lessons"
        )


def test_extract_fails_on_schema_mismatch_before_writing(spark, tmp_path):
    source = write_school(tmp_path / "source", {})
    pq.write_table(
        pa.table({"lesson_id": ["1"], "extra": [1]}), f"{source}/lessons.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="lesson_id.*lesson_no.*extra"):
        write_snapshot(spark, source, str(tmp_path / "snapshot"))
    assert not (tmp_path / "snapshot").exists()


def test_lookup_table_is_broadcast_only_within_size_limits(spark, tiny, monkeypatch):
    lessons_df = School(spark, tiny).table("lessons")
    assert School(spark, tiny).lookup(lessons_df, "lessons") is not lessons_df
    monkeypatch.setattr(connectors, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(connectors, "MAX_BROADCAST_ROWS", 3)
    assert School(spark, tiny).lookup(lessons_df, "lessons") is lessons_df
    assert (
        School(spark, tiny)
        .with_table("lessons", lessons_df)
        .lookup(lessons_df, "lessons")
        is lessons_df
    )
