"""Incrementally update the daily top lesson table instead of reprocessing the full period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from rollcall.functions.dates import week_start
from rollcall.operators.attendance import join_members, aggregate_track_days
from rollcall.operators.events import split_by_arrival_date, report_events
from rollcall.periods import DAY
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize, create_scratch_path
from rollcall.storage.tables import IncrementalTable

_MERGE_KEY = ["user_id", "lesson_date"]
_SCHEMA = (
    "user_id bigint, lesson_date date, branch_id bigint, track_id bigint, lesson_no int, "
    "inserted_in int, changed_in int, week_start date"
)


def fact_incremental_merge(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
    merge_order: Sequence[int] = (1, 2, 3, 4, 3),
) -> DataFrame:
    """Split the log into four loads by arrival date, upsert them and return the daily top lesson table.

    The loads cover events logged before last month, last month, this month until a week ago, and the past week.
    By default, the third load is replayed to simulate a retry, which is a no-op.
    """
    school = School(spark, source)
    table = daily_top_lesson_table(
        spark, folder or create_scratch_path(spark, "daily-top")
    )
    loads = split_by_arrival_date(
        school.table("activity"),
        "logged_epoch",
        _get_load_start_dates(settings.run_date),
    )
    for load_no in merge_order:
        upsert_load(
            table, school.with_table("activity", loads[load_no - 1]), settings, load_no
        )
    return table.read().drop("week_start")


def daily_top_lesson_table(spark: SparkSession, folder: str) -> IncrementalTable:
    """Return the daily top lesson table, keyed by member and day.

    ``inserted_in`` is the first load that contained the day; ``changed_in`` is the first with its top lesson.
    """
    return IncrementalTable(spark, folder, _SCHEMA, ["week_start"], key=_MERGE_KEY)


def upsert_load(
    table: IncrementalTable, load: School, settings: Settings, load_no: int
) -> None:
    """Upsert member-days from the ``activity`` table of ``load``, keeping the top-ranked row per merge key.

    Only affected week partitions are read, and only changed rows are written, in a single commit.
    The merge keeps minimum and maximum values, so it is idempotent and independent of load order.
    """
    incoming_rows = materialize(
        join_members(
            aggregate_track_days(report_events(load, settings)), load, settings
        )
        .withColumns({"inserted_in": lit(load_no), "changed_in": lit(load_no)})
        .withColumn("week_start", week_start(col("lesson_date")))
        .select(*table.columns)
    )
    existing_rows = table.read(table.partitions_of(incoming_rows)).join(
        incoming_rows, _MERGE_KEY, "left_semi"
    )

    rank_window = Window.partitionBy(*_MERGE_KEY).orderBy(
        desc("lesson_no"), "track_id", "changed_in", desc("is_stored")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_rows = (
        existing_rows.withColumn("is_stored", lit(True))
        .unionByName(incoming_rows.withColumn("is_stored", lit(False)))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "first_load": F.min("inserted_in").over(unbounded_window),
            }
        )
        .filter(col("place") == 1)
    )
    changed_rows = top_rows.filter(
        ~col("is_stored") | (col("first_load") < col("inserted_in"))
    )
    table.add(changed_rows.withColumn("inserted_in", col("first_load")))


def _get_load_start_dates(run_date: date) -> list[date]:
    last_week_start = run_date - 6 * DAY
    month_start = last_week_start.replace(day=1)
    return [(month_start - DAY).replace(day=1), month_start, last_week_start]
