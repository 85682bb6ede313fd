"""Detect hot keys and mitigate join skew with salting.

Most jobs don't need this, because they aggregate before they shuffle. It is for jobs that must
join every event to its member row. The detected keys affect only how work is distributed:
every row is processed and the result is the same either way.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
)

SAMPLE_FRACTION = 0.002

# A key is hot if it exceeds both this row count and one salt bucket (a fraction of an average shuffle partition).
MIN_HOT_ROWS = 10_000
SALT_BUCKETS_PER_PARTITION = 4


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Map each hot value of an integer ``key`` to the number of salt buckets it needs.

    Runs one job over a sample. There are always fewer hot keys than salt buckets across all partitions.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    total_buckets = SALT_BUCKETS_PER_PARTITION * num_partitions
    sampled = (
        df.select(key)
        .filter(col(key).isNotNull())
        .sample(fraction=SAMPLE_FRACTION, seed=0)
    )
    counts = dict(
        sampled.rollup(key).count().orderBy(desc("count"), key).take(total_buckets + 1)
    )
    bucket_size = counts.pop(None, 0) / total_buckets
    hot_threshold = max(bucket_size, MIN_HOT_ROWS * SAMPLE_FRACTION)
    return {
        value: math.ceil(count / bucket_size)
        for value, count in counts.items()
        if count > hot_threshold
    }


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting hot and null keys to spread them over many tasks.

    A hot key's lookup row is replicated once per salt bucket, so the lookup grows by at most a few rows per
    partition. The salt comes from the input partition id rather than a random number: exact duplicates
    are still spread out, and task retries are deterministic.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}")
    hot_keys = find_hot_keys(df, join_key)
    buckets_by_key = map_from_arrays(
        lit([*hot_keys]).cast("array<bigint>"),
        lit([*hot_keys.values()]).cast("array<int>"),
    )
    num_buckets = when(
        col(join_key).isin([*hot_keys]), buckets_by_key[col(join_key)]
    ).otherwise(1)
    partition_id = spark_partition_id()
    salted = df.withColumn(
        "salt",
        when(col(join_key).isNull(), partition_id).otherwise(
            partition_id % num_buckets
        ),
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [join_key, "salt"], how).drop("salt")
