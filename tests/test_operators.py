"""Test the distributed operators against brute-force results on skewed inputs."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from rollcall.operators.attendance import distinct_per_user
from rollcall.operators.graphs import connected_components
from rollcall.operators.ordering import find_transitions, add_row_numbers
from rollcall.operators.quantiles import (
    percentile_rank,
    upper_median_rank,
    values_at_ranks,
)
from rollcall.operators.skew import find_hot_keys, salted_join
from tests.comparing import to_sorted_rows
from tests.schools import INT_MAX


def frame(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def shuffles_stay(configure):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic plans for large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_row_numbers_are_consecutive_across_partitions(spark, shuffles_stay):
    rng = random.Random(0)
    rows = sorted(
        {(rng.choice([1, 5, 5, 5, 5, 9]), rng.getrandbits(62)) for _ in range(3000)}
    )
    group_offsets = {
        group: min(index for index, row in enumerate(rows) if row[0] == group)
        for group in (1, 5, 9)
    }
    numbered_df = add_row_numbers(
        frame(spark, rows, "team", "id").repartition(3), "team", ["id"], "position"
    )
    assert to_sorted_rows(numbered_df) == [
        (*row, index - group_offsets[row[0]]) for index, row in enumerate(rows)
    ]


def test_distinct_per_user_preserves_boundary_values(spark):
    values = [-INT_MAX - 1, -65, -64, -1, 0, 63, 64, INT_MAX]
    events = frame(spark, [(7, value) for value in values * 2], "user_id", "x")
    assert to_sorted_rows(distinct_per_user(events, col("x").cast("int"), "x")) == [
        (7, value) for value in values
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    wide_range_values = [
        rng.randint(-INT_MAX, INT_MAX) >> rng.randrange(24) for _ in range(2100)
    ]
    groups = {None: [5], 1: [3, 8], 2: sorted([0] * 900 + wide_range_values)}
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    ranks = {f"p{pct}": percentile_rank(pct) for pct in (1, 50, 99)} | {
        "upper": upper_median_rank()
    }
    expected = [
        (
            key,
            *(values[math.ceil(len(values) * pct / 100) - 1] for pct in (1, 50, 99)),
            values[len(values) // 2],
        )
        for key, values in groups.items()
    ]
    assert (
        to_sorted_rows(
            values_at_ranks(
                frame(spark, counts, "key", "x", "count"), ["key"], "x", ranks
            )
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = random.Random(0).sample(range(10_000), 1500)
    chain = nodes[:300]
    ordered_chain = sorted(nodes[300:500])
    star = nodes[500:]
    edges = [
        *pairwise(chain),
        *pairwise(ordered_chain),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    roots = connected_components(
        frame(spark, [sorted(edge) for edge in edges], "low", "high")
    )
    expected = [
        (node, min(group))
        for group in (chain, ordered_chain, star)
        for node in group
        if node != min(group)
    ]
    assert to_sorted_rows(roots) == sorted(expected)


@pytest.fixture
def lopsided(spark):
    """Return 90,000 skewed rows in four partitions: a third share one user_id and a third have a null user_id."""
    user_id = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(90_000, numPartitions=4).withColumn("user_id", user_id)


def test_find_hot_keys_returns_only_skewed_key(lopsided):
    assert list(find_hot_keys(lopsided, "user_id")) == [0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_preserves_results(
    spark, configure, shuffles_stay, lopsided, how
):
    configure({"spark.sql.shuffle.partitions": 32})
    lookup_df = spark.range(0, 90_000, 2).select(
        col("id").alias("user_id"), (col("id") + 1).alias("detail")
    )
    salted_df = salted_join(lopsided, lookup_df, "user_id", how)
    unsalted_df = lopsided.join(lookup_df, "user_id", how)
    assert to_sorted_rows(salted_df.select(*unsalted_df.columns)) == to_sorted_rows(
        unsalted_df
    )
    assert largest_partition_share(salted_df) < 0.6 * largest_partition_share(
        unsalted_df
    )


def test_find_transitions_handles_high_and_low_volume_users(spark):
    rng = random.Random(0)
    events = [
        (rng.choice([1] * 20 + [2, 3]), rng.randrange(400) ** 2 * 9, rng.randrange(4))
        for _ in range(40_000)
    ]
    paths = defaultdict(list)
    for user_id, _, page in sorted(events):
        paths[user_id].append(page)
    expected = sorted(
        (user_id, a, b)
        for user_id, path in paths.items()
        for a, b in pairwise(path)
        if a != b
    )
    assert (
        to_sorted_rows(
            find_transitions(
                frame(spark, events, "user_id", "event_epoch", "page"), [], "page"
            )
        )
        == expected
    )
