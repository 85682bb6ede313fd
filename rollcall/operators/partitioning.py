"""Repartition by user, scaling the partition count with the input size."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from rollcall.storage.folders import byte_size

INPUT_BYTES_PER_TASK = 16 * 2**20

# Upper limit on the task count, unless ``spark.sql.shuffle.partitions`` is higher.
_MAX_TASKS = 20_000
_MAX_SAMPLED_FILES = 32


def repartition_by_user(df: DataFrame) -> DataFrame:
    """Repartition by ``user_id``, with one partition per ``INPUT_BYTES_PER_TASK`` of input file size.

    Spark sizes partitions by compressed bytes, which can mean millions of narrow rows, and every sort, aggregate
    and join that reuses the partitioning holds its own copy of them. Spark chooses the partition count if the
    input isn't file-based or needs no more partitions than there are cores.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(_estimate_input_bytes(df) / INPUT_BYTES_PER_TASK)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition("user_id")
    max_partitions = max(
        _MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(min(num_partitions, max_partitions), "user_id")


def _estimate_input_bytes(df: DataFrame) -> float:
    """Estimate the total input file size, sampling evenly spaced files if there are many. Triggers no Spark job."""
    files = [] if df.isStreaming else sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    return (
        sum(byte_size(df.sparkSession, unquote(file)) for file in sampled_files)
        * len(files)
        / len(sampled_files)
    )
