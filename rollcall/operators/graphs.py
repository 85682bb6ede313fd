"""Iterative graph algorithms built on joins and aggregates, materialized to shared storage to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from rollcall.storage.scratch import materialize

_STEPS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as ``node, root``. Roots are omitted.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. This is the alternating
    large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): a chain converges in a logarithmic number of iterations, and the edge count never grows.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbour(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each ``high`` node.

    Materialized because Spark's skew join optimization applies only between plain tables, not to an aggregate.
    """
    return materialize(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(_min_neighbour(edges), "high")
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def propagate_values(
    values: DataFrame, edges: DataFrame, iterations: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Propagate values along weighted edges ``iterations`` times, treating each ``keys`` group as a separate graph.

    ``values`` has ``node`` and ``value``; ``edges`` has ``node``, ``target`` and ``share`` and is read in
    every iteration, so it should be materialized. A target's new value is the sum of ``share * value`` over its
    incoming edges. Nodes that receive no value are omitted.
    """
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_PLAN == 0:
            values = materialize(values)
        values = (
            values.join(edges, [*keys, "node"])
            .groupBy(*keys, col("target").alias("node"))
            .agg(F.sum(col("share") * col("value")).alias("value"))
        )
    return values


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each integer ``node``.

    ``edges`` should be materialized and have ``node``, ``target`` and ``weight``. Each iteration redistributes
    the teleport share (``1 - damping``) and the entire score of dangling nodes uniformly. That mass is routed
    through a virtual node, so an iteration needs only one join.
    """
    node_count = nodes.count()
    # With n nodes, at least one of n + 1 candidate ids is unused.
    unused_ids = (
        nodes.sparkSession.range(node_count + 1)
        .toDF("node")
        .join(nodes, "node", "left_anti")
    )
    virtual_node = lit(unused_ids.agg(F.min("node")).first()[0]).cast("bigint")

    share = damping * col("weight") / F.sum("weight").over(Window.partitionBy("node"))
    edges_from_virtual = nodes.select(virtual_node, "node", lit(1 / max(1, node_count)))
    edges_to_nodes = edges.select("node", "target", share.alias("share")).union(
        edges_from_virtual
    )
    non_dangling = edges.select(
        col("node").alias("target"), lit(1 - damping).alias("pooled")
    ).distinct()
    edges_to_virtual = (
        edges_to_nodes.join(non_dangling, "target", "left")
        .groupBy("node", virtual_node.alias("target"))
        .agg(F.sum(col("share") * coalesce("pooled", lit(1.0))).alias("share"))
    )

    # The virtual node starts with the entire score; one extra iteration distributes it uniformly.
    initial = nodes.sparkSession.range(1, numPartitions=1).select(
        virtual_node.alias("node"), lit(1.0).alias("value")
    )
    scores = propagate_values(
        initial,
        materialize(edges_to_nodes.unionByName(edges_to_virtual)),
        iterations + 1,
    )
    return scores.filter(col("node") != virtual_node).withColumnRenamed(
        "value", "score"
    )
