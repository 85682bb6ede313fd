"""Base class for streaming jobs, covering file ingestion, checkpointing and log replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from rollcall.operators.events import split_by_arrival_date
from rollcall.periods import WEEK
from rollcall.session import is_single_machine
from rollcall.settings import Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.schemas import SCHEMAS
from rollcall.sources.school import School
from rollcall.storage.folders import create_marker, exists, list_partition_values, move
from rollcall.storage.parallel import run_concurrently
from rollcall.storage.scratch import create_scratch_path
from rollcall.storage.tables import IncrementalTable

# The arrival-time column of each log.
ARRIVAL_COLUMNS = {"activity": "logged_epoch", "role_assignments": "modified_epoch"}

# On a cluster, streaming state outgrows the executor heap. RocksDB keeps it on disk and checkpoints only the changes.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The default is one user bucket per core, clamped to this range.
_MIN_USER_BUCKETS, _MAX_USER_BUCKETS = 8, 256

# Boundaries between replay loads, in weeks before the run date.
_REPLAY_BOUNDARIES = (10, 3)
_MIN_ROWS_PER_FILE = 50_000


class TableLayout(NamedTuple):
    schema: str
    partition_by: Sequence[str]
    key: Sequence[str] = ()


class StreamJob(ABC):
    """A job that streams log files from a landing folder into tables under ``folder``, where it also checkpoints.

    Events after ``settings.run_date`` are ignored, so for a long-running job set it to the last day of the term.

    Tables are partitioned by week, by one of ``user_buckets`` user hash buckets, or both. Each batch is read once and
    lists, reads and writes only the partitions it touches. The bucket count is fixed by the first batch.
    """

    logs: tuple[str, ...] = ("activity",)
    layouts: Mapping[str, TableLayout]

    def __init__(
        self,
        spark: SparkSession,
        source: SourceLike,
        settings: Settings,
        folder: str | None = None,
        user_buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.school = School(spark, source)
        self.settings = settings
        self.folder = folder or create_scratch_path(spark, "stream")
        self._wanted_buckets = user_buckets
        self.tables = self.open_tables(spark, self.folder)

    @classmethod
    def open_tables(
        cls, spark: SparkSession, folder: str
    ) -> dict[str, IncrementalTable]:
        """Return the job's output tables under ``folder``, one per entry in ``layouts``."""
        return {
            name: IncrementalTable(spark, f"{folder}/{name}", *layout)
            for name, layout in cls.layouts.items()
        }

    @abstractmethod
    def transform(self, stream_source: School) -> DataFrame:
        """Build the streaming DataFrame. In ``stream_source``, the tables named in ``logs`` are streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new and updated rows. Must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result from the data stored so far."""

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash("user_id"), lit(self._user_buckets)))

    def start(
        self, inbox: str, every: str | None = None, max_files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start streaming the Parquet files in ``<inbox>/<log>/<load>/``, resuming from the last checkpoint.

        If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until it is stopped.
        Otherwise it processes all available data and terminates.
        """
        stream_source = self.school
        for log in self.logs:
            reader = self.spark.readStream.schema(SCHEMAS[log]).option(
                "maxFilesPerTrigger", max_files_per_batch
            )
            stream_source = stream_source.with_table(
                log, reader.parquet(f"{inbox}/{log}/*")
            )
        writer = (
            self.transform(stream_source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        with _session_defaults(self.spark, _state_options(self.spark)):
            return writer.start()

    def replay(self) -> DataFrame:
        """Backfill a new ``folder`` from the source's stored logs and return the result.

        The logs are split into loads by arrival time and delivered unchanged to a landing folder. The query stops
        after each load and resumes from its checkpoint for the next, as a scheduled job would.
        """
        if exists(self.spark, f"{self.folder}/_progress"):
            raise FileExistsError(
                f"A stream has already run in {self.folder}; a replay would feed it the log again"
            )
        scratch_path = create_scratch_path(self.spark, "replay")
        start_dates = [
            self.settings.run_date - WEEK * weeks for weeks in _REPLAY_BOUNDARIES
        ]
        for log in self.logs:
            _write_loads(
                self.school.table(log),
                ARRIVAL_COLUMNS[log],
                start_dates,
                f"{scratch_path}/waiting/{log}",
            )
        for load_no in range(len(start_dates) + 1):
            for log in self.logs:
                move(
                    self.spark,
                    f"{scratch_path}/waiting/{log}/{load_no}",
                    f"{scratch_path}/inbox/{log}/{load_no}",
                )
            self.start(f"{scratch_path}/inbox").awaitTermination()
        return self.result()

    @cached_property
    def _user_buckets(self) -> int:
        if stored_counts := list_partition_values(
            self.spark, f"{self.folder}/_layout", "user_buckets"
        ):
            return int(stored_counts[0])
        num_cores = self.spark.sparkContext.defaultParallelism
        num_buckets = self._wanted_buckets or min(
            max(num_cores, _MIN_USER_BUCKETS), _MAX_USER_BUCKETS
        )
        create_marker(self.spark, f"{self.folder}/_layout/user_buckets={num_buckets}")
        return num_buckets


def _write_loads(
    log_df: DataFrame, arrival: str, start_dates: Sequence[date], folder: str
) -> None:
    """Split a log into loads at ``<folder>/0``, ``<folder>/1``, etc., each with enough files to use all cores."""
    spark = log_df.sparkSession
    loads = split_by_arrival_date(log_df, arrival, start_dates)
    rows_per_file = max(
        _MIN_ROWS_PER_FILE,
        log_df.count() // (2 * len(loads) * spark.sparkContext.defaultParallelism),
    )
    writers = (df.write.option("maxRecordsPerFile", rows_per_file) for df in loads)
    run_concurrently(
        spark,
        [
            partial(writer.parquet, f"{folder}/{load_no}")
            for load_no, writer in enumerate(writers)
        ],
    )


def _state_options(spark: SparkSession) -> Mapping[str, str]:
    """Return the state store options for local or cluster mode.

    Every state partition commits in every batch, so local mode uses one per core instead of the default 200.
    """
    if is_single_machine(spark):
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return ROCKSDB_STATE_OPTIONS


@contextmanager
def _session_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the options not already set on the session, so a query can copy them at startup."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
