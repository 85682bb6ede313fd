"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import is_single_machine
from rollcall.storage.folders import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty folder that is deleted when the Spark application exits."""
    return TemporaryFolder(spark, shared_root(spark), f"rollcall-{purpose}")


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a folder with :func:`create_scratch_folder` and return its path."""
    return create_scratch_folder(spark, purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics,
    so that it broadcasts the result only if it really is small.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_path(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed.

    Use this in long-running jobs, where scratch tables would accumulate.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
