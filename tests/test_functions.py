"""Test periods and column expressions against Python's built-in date and string handling."""

import csv
import io
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import combinations, product
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from rollcall import Period, Settings, trailing_period, year_period
from rollcall.functions import dates, text
from rollcall.functions.stats import array_median
from rollcall.periods import midnight_epoch, sunday_of
from tests.schools import to_epoch

spark_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, values, arrow_type, *expressions):
    """Evaluate the expressions over a column ``x`` containing ``values`` and collect the results."""
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in df.select(*expressions).collect()
    ]


@settings(database=None)
@given(st.dates(date(1980, 1, 1), date(2037, 1, 1)))
def test_trailing_period_has_extra_week_only_when_run_on_sunday(run_date):
    period = trailing_period(run_date)
    days = [run_date - timedelta(days_ago) for days_ago in range(105, -1, -1)]
    assert period.sundays == [day for day in days if day.isoweekday() == 7]
    assert period.week_count == (16 if run_date.isoweekday() == 7 else 15)


def test_week_spine(spark):
    no_sunday = Period(date(2024, 6, 17), date(2024, 6, 19))
    (spines,) = evaluate(
        spark,
        [0],
        pa.int64(),
        dates.week_spine(year_period(2023, 2024)),
        dates.week_spine(no_sunday),
    )
    assert spines == (
        [date(2023, 1, 1) + timedelta(weeks=week) for week in range(105)],
        [],
    )


@pytest.mark.parametrize("bad", [{"weeks": 0}, {"sunday_trim": -1}])
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(date(2024, 6, 19), **bad)


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Athens", "America/Los_Angeles", "Asia/Kathmandu"]
)
def test_day_and_week_boundaries_across_dst_transitions(spark, zone):
    start_epochs = [
        1,
        to_epoch("2024-03-09"),
        to_epoch("2024-03-30"),
        to_epoch("2024-10-26"),
        to_epoch("2024-12-28"),
    ]
    epochs = [
        start + step * 900 - offset
        for start in start_epochs
        for step in range(1, 200)
        for offset in (0, 1)
    ]
    day = dates.epoch_to_date(col("x"), zone)
    round_trip = dates.week_number_to_sunday(dates.week_number(day))
    midnight = dates.next_midnight(col("x"), zone)
    actual = evaluate(
        spark, epochs, pa.int64(), day, dates.week_start(day), round_trip, midnight
    )
    days = [datetime.fromtimestamp(epoch, ZoneInfo(zone)).date() for epoch in epochs]
    assert actual == [
        (day, sunday_of(day), sunday_of(day), midnight_epoch(day + timedelta(1), zone))
        for day in days
    ]


def test_week_and_cohort_labels(spark):
    day = col("x")
    labels = evaluate(
        spark,
        [date(2023, 12, 31)],
        pa.date32(),
        dates.week_label(day),
        dates.cohort_label(day),
    )
    assert labels == [("31/12/2023-06/01/2024", "Dec 23")]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2024-3-6",
        "2024",
        "2024-03-06 10:00",
        "2024-03-06\n",
        "",
        None,
    ]
    parsed = evaluate(
        spark, ["2024-02-29", *invalid], pa.string(), dates.parse_date(col("x"))
    )
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_parse_date_matches_python_on_corrupted_dates(spark):
    def parse_iso(value):
        with suppress(ValueError):
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII)
                else None
            )

    # Synthetic test data: dates deliberately corrupted at every pair of positions.
    values = [
        day[:left] + first + day[left + 1 : right] + second + day[right + 1 :]
        for day in ("2024-11-21", "0001-01-01")
        for left, right in combinations(range(10), 2)
        for first, second in product(["", *"019-+ T:/\t\x7f\u0663"], repeat=2)
    ]
    assert evaluate(spark, values, pa.string(), dates.parse_date(col("x"))) == [
        parse_iso(value) for value in values
    ]


@spark_hypothesis_settings
@given(st.lists(st.text("aZéÖßǆяДσאミ3 '-_\n\u0301🌱"), min_size=1))
@example(
    [
        "ada",
        "BEA",
        "x",
        "ada\n",
        "o'neil",
        "BEN-AMI",
        "  de la  cruz ",
        "3rd",
        "ΟΔΟΣ",
        "",
    ]
)
def test_title_case_matches_python(spark, names):
    assert evaluate(spark, names, pa.string(), text.title_case(col("x"))) == [
        name.title() for name in names
    ]


@spark_hypothesis_settings
@given(st.lists(st.none() | st.text('a ,"\\\r\n\t\ufeff\u2028é'), min_size=1))
def test_csv_fields_round_trip(spark, values):
    escaped = text.escape_csv_field(col("x"))
    lines = evaluate(
        spark, values, pa.string(), text.format_csv_row([escaped, lit(7), escaped])
    )
    decoded = list(csv.reader(io.StringIO("\r\n".join(lines), newline="")))
    assert decoded == [[value or "", "7", value or ""] for value in values]


def test_fill_template_rejects_unknown_field(spark):
    with pytest.raises(ValueError, match="brnach"):
        text.fill_template("For {brnach}", branch=lit("North"))


def test_array_median(spark):
    assert evaluate(
        spark,
        [[5], [9, 1, 2], [4, 1, 9, 2]],
        pa.list_(pa.int64()),
        array_median(col("x")),
    ) == [5, 2, 3]


def test_weeks_spanned_uses_whole_stage_codegen(spark, configure, capsys):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    start = col("id") + to_epoch("2024-03-10") - 1
    weeks = spark.range(2).select(
        "id", explode(dates.weeks_spanned(start, start + dates.WEEK_SECONDS - 1))
    )
    assert weeks.collect() == [
        (0, date(2024, 3, 3)),
        (0, date(2024, 3, 10)),
        (1, date(2024, 3, 10)),
    ]
    weeks.explain()
    assert "*(1) Generate" in capsys.readouterr().out
