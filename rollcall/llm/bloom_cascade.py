"""Bloom filter cascade for exact set membership over a known key universe (Larisch et al., 2017).

Level 1 stores the included keys, level 2 stores its false positives from the rest of the universe, level 3 stores the
included keys that match level 2, and so on until no false positives remain. This takes a few bytes per included key.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from rollcall.storage.scratch import materialize

# The cascade is shipped to every task. This limit fits 80 million included keys.
MAX_CASCADE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    probes: int
    seed: int

    def contains(self, keys: pa.Array) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for word, bit in _probe_positions(
            keys, self.probes, self.seed, len(self.words)
        ):
            found &= self.words[word] & bit != 0
        return found


@dataclass(frozen=True)
class BloomCascade:
    levels: Sequence[BloomFilter]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership: members pass an odd number of levels. Exact only for keys in the universe."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.contains(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member


def build_cascade(
    included: DataFrame,
    universe: DataFrame,
    first_probes: int = 16,
    later_probes: int = 6,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade for the ``key`` values in ``included``. Both inputs may have duplicates; null keys are ignored.

    A level with ``p`` probes has a false positive rate of ``2**-p``. The universe is scanned once, and only its keys
    that pass the first level are shuffled. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    included, universe = (
        df.select(col("key").cast("binary")).dropna() for df in (included, universe)
    )
    members = materialize(included.distinct())
    candidates = universe
    levels: list[BloomFilter] = []
    while count := members.count():
        probes = later_probes if levels else first_probes
        word_count = math.ceil(count * probes / math.log(2) / 64)
        if 8 * word_count + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(f"The cascade needs over {max_bytes} bytes")
        levels.append(_build_bloom_filter(members, probes, len(levels), word_count))
        false_positives = _apply_bloom_filter(candidates, levels[-1])
        if candidates is universe:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        members, candidates = materialize(false_positives), members
    return BloomCascade(tuple(levels))


def _probe_positions(
    keys: pa.Array, probes: int, seed: int, word_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' word indices and bit masks per probe. Each level rehashes the keys so collisions don't persist."""
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.to_pylist(), repeat(seed)))
    position, stride = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    for probe in range(probes):
        yield ((position >> 6) % word_count).astype(np.int64), np.int64(1) << (
            position & 63
        ).astype(np.int64)
        position = position + stride
        stride = stride + probe


def _build_bloom_filter(
    members: DataFrame, probes: int, seed: int, word_count: int
) -> BloomFilter:
    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, bit in _probe_positions(batch["key"], probes, seed, word_count):
                yield pa.record_batch([word, bit], names=["word", "bits"])

    bit_masks = members.mapInArrow(emit_bit_masks, "word bigint, bits bigint")
    nonzero_words = (
        bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(word_count, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words, probes, seed)


def _apply_bloom_filter(keys: DataFrame, level: BloomFilter) -> DataFrame:
    return keys.mapInArrow(
        lambda batches: (
            batch.filter(level.contains(batch["key"])) for batch in batches
        ),
        keys.schema,
    )
