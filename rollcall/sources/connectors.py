"""Source table connectors for Parquet exports, JDBC databases and caller-supplied DataFrames."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StructType,
)

from rollcall.functions.dates import MAX_EPOCH
from rollcall.sources.schemas import (
    SCHEMAS,
    SchemaMismatchError,
    check_schema,
    declared_schema,
)
from rollcall.storage import folders

# Broadcast join thresholds. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 4 * 2**20
MAX_BROADCAST_ROWS = 200_000

# Tables that grow with the school, mapped to the epoch column used to range-partition their JDBC reads.
_JDBC_PARTITION_COLUMNS = {
    "activity": "event_epoch",
    "members": "joined_epoch",
    "role_assignments": "modified_epoch",
}
_MAX_CONNECTIONS = 32


def normalize_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a source-to-canonical name mapping. Raises if a source column is missing."""
    available = {name.lower() for name in df.columns}
    missing = [name for name in column_mapping if name.lower() not in available]
    if missing:
        raise SchemaMismatchError(
            f"Mapped columns {missing} are not among {df.columns}"
        )
    return df.select(
        *(
            col(f"`{source.replace('`', '``')}`").alias(target)
            for source, target in column_mapping.items()
        )
    )


class Source(ABC):
    """Provides tables by name, with their declared schemas."""

    @abstractmethod
    def scan_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the table as a lazy DataFrame."""

    def check(self, spark: SparkSession, name: str) -> None:
        """Validate the table's stored schema against its declared schema."""
        check_schema(name, self.scan_table(spark, name).schema)

    def is_small(self, spark: SparkSession, name: str) -> bool:
        """Return whether the table is small enough to broadcast."""
        return (
            self.scan_table(spark, name).limit(MAX_BROADCAST_ROWS + 1).count()
            <= MAX_BROADCAST_ROWS
        )


@dataclass(frozen=True)
class ParquetSource(Source):
    """A folder with one ``<name>.parquet`` file or folder per table."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def scan_table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def check(self, spark: SparkSession, name: str) -> None:
        check_schema(
            name, spark.read.option("mergeSchema", True).parquet(self.path(name)).schema
        )

    def is_small(self, spark: SparkSession, name: str) -> bool:
        return folders.byte_size(spark, self.path(name)) <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class JdbcTable:
    """Name mappings and read options for one database table.

    Attributes:
        table: The table or view to read.
        columns: Database column names mapped to the library's canonical names, where they differ.
        options: Spark JDBC options for this table. Unless ``partitionColumn`` is set, the activity,
            members and role assignments tables are partitioned into ``numPartitions`` time ranges.
        absent: Columns missing from the database, such as ``logged_epoch``. They are filled with nulls.
    """

    table: str
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    absent: Sequence[str] = ()


@dataclass(frozen=True)
class JdbcSource(Source):
    """A relational database source with predicate pushdown and column pruning.

    Attributes:
        url: The JDBC URL.
        options: Spark JDBC options for all tables, such as ``user``, ``password`` and ``fetchsize``.
        tables: Overrides for tables whose names or columns differ from the library's.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, JdbcTable] = field(default_factory=dict)

    def scan_table(self, spark: SparkSession, name: str) -> DataFrame:
        table_config = self.tables.get(name, JdbcTable(name))
        options = {
            **self.options,
            **table_config.options,
            "url": self.url,
            "dbtable": table_config.table,
        }
        schema = declared_schema(name)
        source_names = {
            target: source for source, target in table_config.columns.items()
        }
        column_mapping = {
            source_names.get(target, target): target
            for target in schema.fieldNames()
            if target not in table_config.absent
        }
        partition_columns = [
            source
            for source, target in column_mapping.items()
            if target == _JDBC_PARTITION_COLUMNS.get(name)
        ]
        if partition_columns and "partitioncolumn" not in map(str.lower, options):
            options = (
                _get_jdbc_partition_options(spark, options, *partition_columns)
                | options
            )
        df = normalize_columns(
            spark.read.format("jdbc").options(**options).load(), column_mapping
        )
        df = df.withColumns(
            {
                target: lit(None).cast(schema[target].dataType)
                for target in table_config.absent
            }
        )
        df = _cast_integer_columns(df, schema).select(*schema.fieldNames())
        check_schema(name, df.schema)
        return df


@dataclass(frozen=True)
class FrameSource(Source):
    """A source backed by caller-supplied DataFrames. Other tables are read from ``fallback``."""

    frames: Mapping[str, DataFrame]
    fallback: Source | None = None

    def scan_table(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.frames and self.fallback:
            return self.fallback.scan_table(spark, name)
        return self.frames[name]

    def check(self, spark: SparkSession, name: str) -> None:
        delegate = (
            self.fallback if name not in self.frames and self.fallback else super()
        )
        delegate.check(spark, name)

    def is_small(self, spark: SparkSession, name: str) -> bool:
        delegate = (
            self.fallback if name not in self.frames and self.fallback else super()
        )
        return delegate.is_small(spark, name)


SourceLike = Source | str | PathLike


def as_source(source: SourceLike) -> Source:
    """Convert to a ``Source``, treating a plain path as a folder of Parquet tables."""
    return source if isinstance(source, Source) else ParquetSource(fspath(source))


def _get_jdbc_partition_options(
    spark: SparkSession, options: Mapping[str, str], column: str
) -> dict[str, str | int]:
    """Build JDBC partition options from the column's minimum and maximum valid epoch, computed in the database.

    Rows with a null or out-of-range value are still read, in the first or last partition.
    """
    df = spark.read.format("jdbc").options(**options).load()
    fields = [field for field in df.schema if field.name.lower() == column.lower()]
    if not fields or not _is_integer_like(fields[0].dataType):
        return {}
    dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
        options["url"]
    )
    quoted_column = dialect.quoteIdentifier(fields[0].name)
    query = f"SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {options['dbtable']}"
    bounds_options = {
        **options,
        "dbtable": f"({query} WHERE {quoted_column} BETWEEN 1 AND {MAX_EPOCH}) time_bounds",
    }
    min_epoch, max_epoch = (
        spark.read.format("jdbc").options(**bounds_options).load().first()
    )
    if min_epoch is None:
        return {}
    num_partitions = min(spark.sparkContext.defaultParallelism, _MAX_CONNECTIONS)
    return {
        "partitionColumn": column,
        "lowerBound": int(min_epoch),
        "upperBound": int(max_epoch) + 1,
        "numPartitions": num_partitions,
    }


def _cast_integer_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast integer-like columns to their declared types, since integer types vary between databases."""
    return df.withColumns(
        {
            column.name: col(column.name).cast(column.dataType)
            for column in schema
            if _is_integer_like(column.dataType)
            and _is_integer_like(df.schema[column.name].dataType)
        }
    )


def _is_integer_like(data_type: DataType) -> bool:
    if isinstance(data_type, DecimalType):
        return data_type.scale == 0
    return isinstance(data_type, IntegralType | BooleanType)
