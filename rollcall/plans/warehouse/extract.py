"""Extract the school database to a snapshot so that reports put no load on the production system."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from rollcall.functions.stats import sum_if
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import ParquetSource, SourceLike, as_source
from rollcall.sources.schemas import DATABASE_TABLES
from rollcall.storage.parallel import run_concurrently
from rollcall.storage.scratch import create_scratch_path
from rollcall.storage.versions import VersionedFolder


def source_extract(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Extract all nine database tables in full, regardless of the run date, and profile every snapshot column."""
    snapshot = write_snapshot(
        spark, source, folder or create_scratch_path(spark, "snapshot")
    )
    return profile_columns(
        {name: snapshot.scan_table(spark, name) for name in DATABASE_TABLES}
    )


def write_snapshot(
    spark: SparkSession, source: SourceLike, folder: str
) -> ParquetSource:
    """Atomically replace the snapshot in ``folder``. Nothing is written if any table fails schema validation."""
    source = as_source(source)
    run_concurrently(
        spark, [partial(source.check, spark, name) for name in DATABASE_TABLES]
    )
    with VersionedFolder(spark, folder).new_version() as path:
        snapshot = ParquetSource(path)
        writers = {
            name: source.scan_table(spark, name).write for name in DATABASE_TABLES
        }
        run_concurrently(
            spark,
            [
                partial(writer.parquet, snapshot.path(name))
                for name, writer in writers.items()
            ],
        )
    return snapshot


def open_snapshot(spark: SparkSession, folder: str) -> ParquetSource:
    """Return the latest complete snapshot in ``folder`` as a source for other jobs."""
    return ParquetSource(VersionedFolder(spark, folder).current())


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and range of each integer or string column.

    For strings, the range is the minimum and maximum length. Each column is read once. Value counts are
    computed in one aggregation for all integer columns and another for all string columns.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        [table, name, dtype]
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    numeric_dfs, string_dfs = [], []
    for column_idx, (table, name, dtype) in enumerate(columns):
        (string_dfs if dtype == "string" else numeric_dfs).append(
            tables[table].select(lit(column_idx), name)
        )

    value_or_length = col("extent")
    column_stats = (
        _count_values(numeric_dfs, col("value"))
        .union(_count_values(string_dfs, length("value")))
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value_or_length.isNull(), "count").alias("null_count"),
            count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("low"),
            F.max(value_or_length).alias("high"),
        )
    )
    column_metadata = spark.tvf.posexplode(lit(columns)).select(
        col("pos").alias("column_no"),
        col("col")[0].alias("table_name"),
        col("col")[1].alias("column_name"),
    )
    profile = column_metadata.join(column_stats, "column_no", "left").drop("column_no")
    return profile.fillna(0, ["row_count", "null_count", "distinct_count"])


def _count_values(column_dfs: list[DataFrame], value_or_length: Column) -> DataFrame:
    values = reduce(DataFrame.union, column_dfs).toDF("column_no", "value")
    return (
        values.groupBy("column_no", "value")
        .count()
        .select("column_no", value_or_length.alias("extent"), "count")
    )
