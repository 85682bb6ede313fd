"""Versioned Parquet tables with atomic overwrite, append and upsert."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from rollcall.storage.folders import list_partition_values, move
from rollcall.storage.versions import FULL_TAG, VersionedFolder, get_live_versions

TOMBSTONE_COLUMN = "_deleted"

# A partition becomes eligible for compaction once it has this many live versions.
MAX_LIVE_VERSIONS = 32


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    fields = StructType.fromDDL(schema)
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


class SnapshotTable:
    """A table that is fully replaced on each write, stored under ``version=<n>/<partition>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.versions = VersionedFolder(spark, root)

    def read(self) -> DataFrame:
        if not self.versions.committed():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.versions.current())
            .select(*self.columns)
        )

    def replace(self, df: DataFrame) -> None:
        with self.versions.new_version() as path:
            _write(df.select(*self.columns), self.partition_by, path)


class IncrementalTable:
    """A merge-on-read table that writes only changed rows, as new files under ``<partition>/version=<n>``.

    With a ``key``, the latest rows for each key replace its earlier rows in the same partition. Without one,
    the table is append-only. Partition columns must be non-null dates or integers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str],
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.partition_by = partition_by
        self.key = key
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._writes = VersionedFolder(spark, f"{root}/_writes")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the relative paths of the partitions that ``df`` touches. Triggers one Spark job."""
        values = df.select(*self.partition_by).distinct().collect()
        return [
            "".join(f"/{name}={row[name]}" for name in self.partition_by)
            for row in values
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows. If ``partitions`` is given, only those partitions are listed and scanned."""
        live_paths = self._live(
            self._partitions_in(self.root) if partitions is None else partitions
        ).values()
        df = self._scan(
            [
                path
                for paths in live_paths
                if len(paths) == 1 or not self.key
                for path in paths
            ]
        )
        if merge_paths := [
            path
            for paths in live_paths
            if len(paths) > 1 and self.key
            for path in paths
        ]:
            version_rank = rank().over(
                Window.partitionBy(*self.key, *self.partition_by).orderBy(
                    desc("version")
                )
            )
            df = df.unionByName(
                self._scan(merge_paths)
                .withColumn("age", version_rank)
                .filter("age = 1")
                .drop("age")
            )
        return df.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(*self.columns)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not already in the table.

        ``df`` must not contain nulls and is evaluated three times. Stored rows are first filtered with a semi join,
        so they are not shuffled when the batch is small.
        """
        existing_df = self.read(self.partitions_of(df)).join(
            df, df.columns, "left_semi"
        )
        return df.join(existing_df, df.columns, "left_anti")

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append or upsert rows in one commit, deleting those flagged in ``TOMBSTONE_COLUMN``.

        Writes are idempotent per ``batch_id``, so a batch retried after a restart is a no-op. Compaction is
        staggered: each call compacts just enough eligible partitions to keep up with new writes.
        """
        tag = "changes" if batch_id is None else f"batch-{batch_id}"
        if batch_id is not None and any(
            version.tag == tag for version in self._writes.committed()
        ):
            return
        version_counts = {
            partition: len(paths)
            for partition, paths in self._live(self._commit(df, tag)).items()
        }
        eligible = sorted(
            (p for p in version_counts if version_counts[p] >= MAX_LIVE_VERSIONS),
            key=version_counts.get,
        )
        if to_compact := eligible[
            -math.ceil(len(version_counts) / (MAX_LIVE_VERSIONS - 1)) :
        ]:
            self._commit(self.read(to_compact), FULL_TAG)

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, for the caller's retention policy to expire."""
        superseded_paths = []
        for partition, live_paths in self._live(self._partitions_in(self.root)).items():
            folder = VersionedFolder(self.spark, self.root + partition)
            written_paths = [
                folder.version(number).path for number in folder.written_numbers()
            ]
            superseded_paths += (
                written_paths[: written_paths.index(live_paths[0])]
                if live_paths
                else []
            )
        return superseded_paths

    def _commit(self, df: DataFrame, tag: str) -> list[str]:
        """Write to a staging folder, move the files into place, commit, and return the partitions written.

        Spark's append mode is avoided because it would also commit files left behind by a killed job.
        """
        version = self._writes.next_version(tag)
        _write(
            df.select(*self.columns, *{TOMBSTONE_COLUMN}.intersection(df.columns)),
            self.partition_by,
            version.path,
        )
        partitions = self._partitions_in(version.path)
        for partition in partitions:
            move(
                self.spark,
                version.path + partition,
                f"{self.root}{partition}/version={version.number}",
            )
        self._writes.commit(version)
        return partitions

    def _live(self, partitions: Sequence[str]) -> dict[str, list[str]]:
        committed = {version.number: version for version in self._writes.committed()}
        live_paths = {}
        for partition in partitions:
            folder = VersionedFolder(self.spark, self.root + partition)
            versions = [
                committed[number]
                for number in folder.written_numbers()
                if number in committed
            ]
            live_paths[partition] = [
                folder.version(version.number).path
                for version in get_live_versions(versions)
            ]
        return live_paths

    def _partitions_in(self, folder: str) -> list[str]:
        paths = [""]
        for name in self.partition_by:
            paths = [
                f"{path}/{name}={key}"
                for path in paths
                for key in list_partition_values(self.spark, folder + path, name)
            ]
        return paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, {TOMBSTONE_COLUMN} boolean, version int"
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*paths) if paths else empty_table(self.spark, schema)


def _write(df: DataFrame, partition_by: Sequence[str], path: str) -> None:
    # Unlike repartition, the rebalance hint splits skewed partitions.
    (df.hint("rebalance", *partition_by) if partition_by else df).write.partitionBy(
        *partition_by
    ).parquet(path)
