"""Referential integrity checks for the source tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, struct, when

from rollcall.functions.stats import sum_if
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


class ForeignKey(NamedTuple):
    """A column that references the key of the ``parent`` table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("activity", "user_id", "members"),
    ForeignKey("activity", "track_id", "tracks"),
    ForeignKey("activity", "lesson_id", "lessons"),
    ForeignKey("members", "branch_id", "branches"),
    ForeignKey("role_assignments", "user_id", "members"),
    ForeignKey("role_assignments", "role_id", "role_names"),
    ForeignKey("tracks", "name_id", "track_names"),
    ForeignKey("branches", "type_id", "branch_types"),
    ForeignKey("branch_directory", "id", "branches"),
    ForeignKey("branch_directory", "branch_type", "branch_types"),
)


def orphan_key_audit(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report null and orphan rows, the most frequent orphan key and unreferenced parents for each foreign key.

    The audit covers the full tables and reads only their key columns. Instead of using a join, it counts child
    and parent rows per key in a single aggregation, which pre-aggregates hot keys before the shuffle.
    """
    school = School(spark, source)
    tables = {
        name: school.table(name)
        for fk in FOREIGN_KEYS
        for name in (fk.table, fk.parent)
    }
    # Add a placeholder row per foreign key so that it appears in the result even if its tables are empty.
    key_dfs = [
        spark.range(len(FOREIGN_KEYS), numPartitions=1).selectExpr(
            "int(id)", "null", "0", "0"
        )
    ]
    for fk_idx, fk in enumerate(FOREIGN_KEYS):
        parent = tables[fk.parent]
        key_dfs.append(tables[fk.table].select(lit(fk_idx), fk.column, lit(1), lit(0)))
        key_dfs.append(parent.select(lit(fk_idx), parent.columns[0], lit(0), lit(1)))

    key, child_count = col("key"), col("children")
    is_orphan = key.isNotNull() & (col("parents") == 0)
    metrics = {
        "child_rows": F.sum(child_count),
        "null_rows": sum_if(key.isNull(), child_count),
        "orphan_rows": sum_if(is_orphan, child_count),
        "orphan_keys": count_if(is_orphan),
        "worst_key": F.min(when(is_orphan, struct(-child_count, key)))["key"],
        "unused_parents": sum_if(child_count == 0, "parents"),
    }
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("link_no", "key", "children", "parents")
        .groupBy("link_no", "key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
        .groupBy("link_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            get(
                lit([f"{fk.table}.{fk.column}" for fk in FOREIGN_KEYS]), "link_no"
            ).alias("child"),
            get(lit([fk.parent for fk in FOREIGN_KEYS]), "link_no").alias("parent"),
            *metrics,
        )
    )
