"""Import the lesson log from CSV exports with arbitrary column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.functions.dates import day_start, parse_date
from rollcall.functions.stats import sum_if
from rollcall.sources.connectors import normalize_columns
from rollcall.sources.schemas import SchemaMismatchError

ID_COLUMNS = ("user_id", "track_id", "lesson_id")
IMPORTED_COLUMNS = (*ID_COLUMNS, "lesson_date")


def import_text_log(
    spark: SparkSession,
    path: str,
    column_map: Mapping[str, str],
    multi_line: bool = False,
) -> DataFrame:
    """Read an export as ``user_id, track_id, lesson_id, lesson_date, bad_date``, losing no record.

    ``column_map`` leads from the header's names to the four imported columns. Empty cells, ids that are
    no integers and impossible dates become null; ``bad_date`` marks a filled cell that is no ISO date.
    Every cell is declared as text and typed afterwards. Reading fails if a mapped column is missing,
    if the files' headers disagree, or if a record has too few or too many cells. If quoted cells may hold
    line breaks, set ``multi_line``; each file is then read by one task.
    """
    if sorted(column_map.values()) != sorted(IMPORTED_COLUMNS):
        raise SchemaMismatchError(
            f"The column map must lead to each of {IMPORTED_COLUMNS} once"
        )
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', multiLine=multi_line
    )
    # Disable column pruning: Spark only validates the field count if unmapped columns are parsed too.
    reader = reader.options(mode="FAILFAST", columnPruning=False)
    string_schema = StructType(
        [StructField(name, StringType()) for name in reader.csv(path).columns]
    )
    raw_df = normalize_columns(reader.schema(string_schema).csv(path), column_map)
    typed_df = raw_df.select(
        *(col(name).try_cast("bigint").alias(name) for name in ID_COLUMNS),
        parse_date(col("lesson_date")).alias("lesson_date"),
        col("lesson_date").isNotNull().alias("is_filled"),
    )
    return typed_df.select(
        *IMPORTED_COLUMNS,
        (col("is_filled") & col("lesson_date").isNull()).alias("bad_date"),
    )


def as_activity(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Convert imported records to the ``activity`` schema for day-based reports, using start-of-day timestamps."""
    event_epoch = day_start(col("lesson_date"), time_zone).alias("event_epoch")
    logged_epoch = lit(None).cast("bigint").alias("logged_epoch")
    return records.select("user_id", "track_id", event_epoch, "lesson_id", logged_epoch)


def compute_import_totals(records: DataFrame) -> DataFrame:
    """Compute control totals per day and track, including null keys, for reconciliation with the exporter.

    Each record is exploded into a user row and a page row; summing the page rows gives the record counts.
    Two ``count_distinct`` calls plus a plain count would make Spark expand each record into three wider rows.
    """
    keys = ["lesson_date", "track_id"]
    is_page = col("place") == 1
    counts_by_id = (
        records.select(
            *keys,
            "bad_date",
            posexplode(array("user_id", "lesson_id")).alias("place", "id"),
        )
        .groupBy(*keys, "place", "id")
        .agg(count("*").alias("records"), count_if("bad_date").alias("bad_dates"))
    )
    return counts_by_id.groupBy(*keys).agg(
        sum_if(is_page, "records").alias("records"),
        count_if(~is_page & col("id").isNotNull()).alias("users"),
        count_if(is_page & col("id").isNotNull()).alias("pages"),
        sum_if(is_page, "bad_dates").alias("bad_dates"),
    )
