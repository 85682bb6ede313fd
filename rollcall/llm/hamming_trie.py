"""Self-join 64-bit fingerprints within a Hamming distance by traversing pairs of binary trie nodes.

Fingerprints that differ in at most ``d`` bits match exactly in one of ``d + 1`` bit blocks. Each fingerprint is
therefore inserted into ``d + 1`` tries, rotated so that a different block is the prefix in each. The prefix must match
exactly, which makes the subtries below it independent: Spark partitions by subtrie, and each task traverses many at
once. The same holds for the remaining bits, so oversized subtries are repartitioned in the same way.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from rollcall.llm.components import EDGE_SCHEMA, contract_to_stars
from rollcall.llm.joins import join_lookup
from rollcall.storage.scratch import materialize

MAX_SUBTRIE_LEAVES = 100_000

# At distance 2, this many rounds leave 14 bits, too few to produce an oversized subtrie.
_MAX_PARTITION_ROUNDS = 4
_FRONTIER_PAIRS = 100_000
_TILE_KEYS = ("subtrie", "tile")


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTRIE_LEAVES
) -> DataFrame:
    """Return ``high, low`` edges with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints_df`` must be materialized and unique on ``node``. Each task holds about ``2 * max_leaves``
    fingerprints at a time, regardless of component size.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The bit distance must be from 0 to 63, not {max_distance}")
    rounds = partition_into_tiles(fingerprints_df, max_distance, max_leaves)
    return reduce(
        DataFrame.union,
        [
            _find_tile_edges(tiles_df, height, max_distance)
            for tiles_df, height in rounds
        ],
    )


def partition_into_tiles(
    fingerprints_df: DataFrame, max_distance: int, max_leaves: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each round's leaves, keyed by ``subtrie`` and ``tile``, and the number of bits remaining in ``path``.

    Every pair within ``max_distance`` shares a tile. A subtrie with more than ``max_leaves`` leaves is split into hash
    buckets, with one tile per pair of buckets, unless another partitioning round would need fewer replicas per leaf.
    """
    num_blocks, height = max_distance + 1, 64
    needs_repartition = col("parts") - 1 > num_blocks
    leaves_df = fingerprints_df.select(
        "node", col("node").alias("path"), lit(0).cast("bigint").alias("subtrie")
    )
    for round_number in range(1, _MAX_PARTITION_ROUNDS + 1):
        leaves_df, height = _replicate_by_block(leaves_df, height, num_blocks)
        bucket_counts_df = leaves_df.groupBy("subtrie").agg(
            ceil(count("*") / max_leaves).alias("parts")
        )
        oversized_df = materialize(bucket_counts_df.filter(col("parts") > 1))
        if oversized_df.isEmpty():
            yield leaves_df.withColumn("tile", lit(0).cast("bigint")), height
            return
        leaves_df = join_lookup(leaves_df, oversized_df, "subtrie").fillna({"parts": 1})
        can_repartition = (
            round_number < _MAX_PARTITION_ROUNDS
            and 2 ** (height // num_blocks) > num_blocks
        )
        if not can_repartition or oversized_df.filter(needs_repartition).isEmpty():
            yield _assign_tiles(leaves_df), height
            return
        yield _assign_tiles(leaves_df.filter(~needs_repartition)), height
        leaves_df = materialize(leaves_df.filter(needs_repartition))


def find_close_leaf_pairs(
    paths: np.ndarray, offsets: np.ndarray, height: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of leaf pairs in the same subtrie that differ in at most ``max_distance`` bits.

    Consecutive ``offsets`` delimit a subtrie's sorted, distinct ``paths``, which differ only in their lowest ``height``
    bits. A trie node is a range of paths. Nodes are traversed in pairs: taking different branches adds one to the
    distance, and a pair is pruned once it exceeds ``max_distance``. Large frontiers are processed in chunks.
    """
    bit_prefix_sums = [
        np.append(np.int32(0), np.cumsum(paths >> bit & 1, dtype=np.int32))
        for bit in range(height)
    ]
    start, end = offsets[:-1], offsets[1:]
    stack = [
        (
            height,
            np.stack([start, end, start, end, np.zeros_like(start)]).astype(np.int32),
        )
    ]
    while stack:
        level, pairs = stack.pop()
        if level == 0:
            yield pairs[0], pairs[2]
            continue
        children = _expand_frontier(pairs, bit_prefix_sums[level - 1], max_distance)
        for chunk_start in range(0, children.shape[1], _FRONTIER_PAIRS):
            stack.append(
                (level - 1, children[:, chunk_start : chunk_start + _FRONTIER_PAIRS])
            )


def _expand_frontier(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    def split_by_bit(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_index = end - (bit_prefix_sums[end] - bit_prefix_sums[start])
        return [(start, split_index), (split_index, end)]

    children = []
    right_branches = split_by_bit(pairs[2], pairs[3])
    for left_bit, (left_start, left_end) in enumerate(split_by_bit(pairs[0], pairs[1])):
        for right_bit, (right_start, right_end) in enumerate(right_branches):
            distances = pairs[4] + (left_bit != right_bit)
            # Require at least one right leaf after a left leaf, which excludes symmetric duplicates and self-pairs.
            is_ordered = left_start + 1 < right_end
            valid_indices = np.flatnonzero(
                (distances <= max_distance)
                & (left_start < left_end)
                & (right_start < right_end)
                & is_ordered
            )
            children.append(
                [
                    field[valid_indices]
                    for field in (
                        left_start,
                        left_end,
                        right_start,
                        right_end,
                        distances,
                    )
                ]
            )
    return np.concatenate(children, axis=1)


def _replicate_by_block(
    leaves_df: DataFrame, height: int, num_blocks: int
) -> tuple[DataFrame, int]:
    """Replicate each leaf once per bit block, moving that block from ``path`` to ``subtrie``.

    Return the replicated leaves and the number of bits remaining in ``path``.
    """
    block_bits = min(32, height // num_blocks)
    remaining_bits = height - block_bits
    rotations = array(
        *(
            _rotate_left(col("path"), block * block_bits, height)
            for block in range(num_blocks)
        )
    )
    trie_prefix = shiftleft(col("subtrie") * num_blocks + col("block"), block_bits)
    subtrie = trie_prefix.bitwiseOR(
        shiftright("turned", remaining_bits).bitwiseAND(2**block_bits - 1)
    )
    path = col("turned").bitwiseAND(2**remaining_bits - 1)
    replicated_df = leaves_df.select(
        "node", "subtrie", posexplode(rotations).alias("block", "turned")
    )
    return (
        replicated_df.select("node", path.alias("path"), subtrie.alias("subtrie")),
        remaining_bits,
    )


def _rotate_left(bits: Column, shift: int, width: int) -> Column:
    """Rotate a ``width``-bit integer left by ``shift``. Result bits above ``width`` are unspecified."""
    return (
        shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, width - shift))
        if shift
        else bits
    )


def _assign_tiles(leaves_df: DataFrame) -> DataFrame:
    num_buckets = col("parts")
    other_bucket = col("other")
    bucket = pmod(xxhash64("node"), num_buckets)
    return (
        leaves_df.withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .filter((num_buckets == 1) | (bucket != other_bucket))
        .select(
            "node",
            "path",
            "subtrie",
            (
                least(bucket, other_bucket) * num_buckets
                + greatest(bucket, other_bucket)
            ).alias("tile"),
        )
    )


def _find_tile_edges(tiles_df: DataFrame, height: int, max_distance: int) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_tiles(batches):
            nodes = batch["node"].to_numpy()
            paths = batch["path"].to_numpy()
            for left, right in find_close_leaf_pairs(
                paths, offsets, height, max_distance
            ):
                yield pa.record_batch(
                    list(contract_to_stars(nodes[left], nodes[right])),
                    names=["high", "low"],
                )

    return (
        tiles_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "path")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, and yield each batch with its tile offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
        offsets = np.append(
            0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        )
        yield rows[: offsets[-1]], offsets
        remainder = rows[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])
