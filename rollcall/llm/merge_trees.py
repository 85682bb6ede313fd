"""Apply byte pair encoding (BPE) merges to a piece of text, lowest-ranked adjacent pair first.

A segment tree has one leaf per byte position, encoding the rank of the pair that starts there and, in the low-order
digits, the position itself. Each internal node holds the minimum of its children, so the root identifies the leftmost
lowest-ranked pair. A merge updates three leaves and their ancestors: those of the pair's right token, its left token
and the preceding token.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from rollcall.llm.batches import lengths_to_offsets

_NO_RANK = 2**31

# One vectorized forest step costs about a dozen single-tree steps. A forest's leaves should fit in the CPU cache.
_MIN_FOREST_TREES = 16
_FOREST_LEAVES = 2**15


class BpeMerger:
    """Encodes pieces using BPE merge ranks. Pieces of similar length are batched into a forest of segment trees."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = {
            ranks[left] << 32 | ranks[right]: rank
            for left, right, rank in splits
            if left in ranks and right in ranks
        }
        self._pairs = pd.Index(np.fromiter(pairs, np.int64))
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK])

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's token IDs packed as 32-bit integers. A piece in the vocabulary maps to its own ID."""
        packed = {b"": b""}
        pieces_by_width = defaultdict(list)
        for piece in filter(None, pieces):
            if piece in self.ranks:
                packed[piece] = np.int32(self.ranks[piece]).tobytes()
            else:
                pieces_by_width[1 << len(piece).bit_length()].append(piece)
        for width, bucket in pieces_by_width.items():
            batch_size = max(_MIN_FOREST_TREES, _FOREST_LEAVES // width)
            for batch in (
                bucket[start : start + batch_size]
                for start in range(0, len(bucket), batch_size)
            ):
                if len(batch) >= _MIN_FOREST_TREES:
                    packed.update(zip(batch, self._merge_forest(batch, width)))
                else:
                    packed.update(
                        (piece, np.int32(merge_piece(piece, self.ranks)).tobytes())
                        for piece in batch
                    )
        return [packed[piece] for piece in pieces]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]

    def _merge_forest(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encode a batch of pieces, each padded to ``width``. Padding and positions removed by a merge have ID -1."""
        columns = np.arange(width)
        byte_mask = (columns < np.fromiter(map(len, pieces), np.int64)[:, None]).ravel()
        ids = np.full(len(byte_mask), -1)
        ids[byte_mask] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.roll(np.arange(len(ids)).reshape(-1, width), 1, 1).ravel()

        levels = [
            self._rank(ids, np.roll(ids, -1)).reshape(-1, width) * width + columns
        ]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        trees = np.hstack([levels[-1], *reversed(levels)]).ravel()

        row_offsets = np.arange(0, len(ids), width)
        while len(
            row_offsets := row_offsets[trees[2 * row_offsets + 1] < _NO_RANK * width]
        ):
            merged_ids, column = np.divmod(trees[2 * row_offsets + 1], width)
            start = row_offsets + column
            right, prev = next_pos[start], prev_pos[start]
            end = next_pos[start] = next_pos[right]
            prev_pos[end], ids[start], ids[right] = start, merged_ids, -1
            ranks = (
                _NO_RANK,
                self._rank(merged_ids, ids[end]),
                self._rank(ids[prev], merged_ids),
            )
            for pos, rank in zip((right, start, prev), ranks):
                _set_leaves(
                    trees,
                    2 * row_offsets,
                    width + pos - row_offsets,
                    rank * width + pos - row_offsets,
                )

        is_token = ids >= 0
        data = ids[is_token].astype(np.int32).tobytes()
        offsets = 4 * lengths_to_offsets(is_token.reshape(-1, width).sum(axis=1))
        return [data[lo:hi] for lo, hi in pairwise(offsets.tolist())]


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one non-empty piece into token IDs using a single segment tree."""
    size, get_rank = len(piece), ranks.get
    no_pair = _NO_RANK * size
    tree = [no_pair] * (2 * size)
    tree[size:-1] = [
        get_rank(piece[start : start + 2], _NO_RANK) * size + start
        for start in range(size - 1)
    ]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    while tree[1] < no_pair:
        start = tree[1] % size
        right, prev = next_pos[start], prev_pos[start]
        end = next_pos[start] = next_pos[right]
        prev_pos[end] = start
        _set_leaf(tree, size + right, no_pair)
        rank = (
            get_rank(piece[start : next_pos[end]], _NO_RANK) if end < size else _NO_RANK
        )
        _set_leaf(tree, size + start, rank * size + start)
        if prev >= 0:
            _set_leaf(
                tree, size + prev, get_rank(piece[prev:end], _NO_RANK) * size + prev
            )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Update a leaf and propagate the minimum upwards, stopping at the first unchanged ancestor."""
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


def _set_leaves(
    trees: np.ndarray, tree_offsets: np.ndarray, nodes: np.ndarray, values: np.ndarray
) -> None:
    """Update one leaf and its ancestors in each tree starting at ``tree_offsets``. All trees must have equal height."""
    while nodes[0]:
        indices = tree_offsets + nodes
        trees[indices] = values
        values = np.minimum(values, trees[indices ^ 1])
        nodes = nodes >> 1
