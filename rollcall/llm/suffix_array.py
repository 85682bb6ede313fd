"""Build suffix arrays by prefix doubling and find maximal repeats from the longest common prefix (LCP) array."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of non-negative ``symbols`` and each suffix's LCP length with its predecessor.

    Each pass doubles the prefix length used for ranking and sorts only the suffixes that are still tied, so time and
    memory grow with the logarithm of the longest repeat. Typical prose needs three passes.
    """
    keys = np.append(symbols.astype(np.int64), -1)
    suffix_array = np.arange(len(keys))
    unresolved = np.arange(len(keys))
    rank = np.zeros(len(keys), np.int32)
    ranks_by_level = []
    while len(unresolved):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[unresolved[sort_order]]
        keys = keys[sort_order]
        suffix_array[unresolved] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, unresolved, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        unresolved = unresolved[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + 2 ** len(ranks_by_level)]
        )
        ranks_by_level.append(rank.copy())
    return suffix_array[1:], _common_prefix_lengths(
        suffix_array[:-1], suffix_array[1:], ranks_by_level
    )


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks_by_level: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise LCP lengths by binary lifting: equal ranks at level ``k`` imply ``2**k`` equal symbols."""
    pairs, tied_by_level = np.arange(len(left)), []
    for rank in ranks_by_level:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        tied_by_level.append(pairs)
    lengths = np.zeros(len(left), np.int64)
    for level, (rank, pairs) in reversed(
        list(enumerate(zip(ranks_by_level, tied_by_level)))
    ):
        is_equal = (
            rank[left[pairs] + lengths[pairs]] == rank[right[pairs] + lengths[pairs]]
        )
        lengths[pairs[is_equal]] += 2**level
    return lengths


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start and end offsets of repeated spans that are not contained in a longer repeated span.

    Suffixes that begin with the same repeat form an LCP interval of the suffix array. A suffix's longest repeat comes
    from its innermost interval, whose depth is the larger of the suffix's LCP lengths with its two neighbours.
    That repeat is maximal unless the suffix starting one symbol earlier has a repeat that covers it.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    depth = np.empty(len(symbols), np.int64)
    depth[suffix_array] = np.maximum(lcp, np.append(lcp, 0)[1:])
    starts = np.flatnonzero((depth >= min_length) & (depth >= np.append(0, depth)[:-1]))
    return starts, starts + depth[starts]


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Both ``starts`` and ``ends`` must be sorted in ascending order."""
    gaps = np.flatnonzero(starts[1:] >= ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])
