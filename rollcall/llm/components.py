"""Group near duplicates by finding the connected components of their similarity graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from rollcall.llm.joins import join_lookup
from rollcall.operators.graphs import connected_components
from rollcall.storage.scratch import materialize

EDGE_SCHEMA = "high bigint, low bigint"

LINKS_PER_CHUNK = 1_000_000


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each component with a star centered on its minimum node, so a clique needs at most one edge per node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[leaves], nodes[roots[leaves]]


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to each node: the minimum ``least_id`` in its connected component.

    Both inputs must be materialized. The ``high`` and ``low`` columns of ``edges_df`` reference the unique integer
    key ``node``. Each chunk of edges is contracted locally, so the distributed passes only resolve cross-chunk paths.
    """
    chunk_size = LINKS_PER_CHUNK

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, chunk_size):
            star_edges = contract_to_stars(
                chunk["high"].to_numpy(), chunk["low"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), names=["high", "low"])

    num_partitions = max(1, math.ceil(edges_df.count() / chunk_size))
    roots_df = connected_components(
        edges_df.select("high", "low")
        .coalesce(num_partitions)
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )
    node_roots_df = materialize(
        nodes_df.join(roots_df, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    components_df = node_roots_df.groupBy("root").agg(
        F.min("least_id").alias("component_id"), count("*").alias("nodes")
    )
    labelled_df = join_lookup(
        node_roots_df, components_df.filter(col("nodes") > 1).drop("nodes"), "root"
    )
    return labelled_df.select(
        *nodes_df.columns, coalesce("component_id", "least_id").alias("component_id")
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
