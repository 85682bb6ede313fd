"""Group near-duplicate texts by the SimHash of their word shingles."""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from rollcall.llm.batches import map_values, utf8_bytes
from rollcall.llm.components import label_components
from rollcall.llm.hamming_trie import find_hamming_edges
from rollcall.llm.joins import (
    join_lookup,
    select_one_row_per_key,
    row_key,
    exclude_listed_rows,
)
from rollcall.storage.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum shingles per chunk, so that the per-bit counts fit in a uint16.
_SHINGLES_PER_COUNT = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: a bit is set if more than half of the shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, ASCII letters are lowercased, and shingles are weighted by frequency.
    A text with fewer than ``shingle_words`` words forms a single shingle; a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint_texts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns with each full text's :func:`simhash` as ``fingerprint``, treating null as empty."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return map_values(
        docs, utf8_bytes(text_column), compute_fingerprints, "fingerprint bigint", keep
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts share an edge if their fingerprints are within Hamming distance ``max_distance``; the search is exact.
    Fingerprints are deduplicated first, so any number of copies costs the same to compare as one text.

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows are preserved, and rows that
    share an id are matched on text only. A component whose ids are all null has a null ``component_id``.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        fingerprint_texts(docs, shingle_words).withColumnRenamed("fingerprint", "node")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("copies")
        )
    )
    components = label_components(
        nodes, materialize(find_hamming_edges(nodes, max_distance))
    )
    duplicate_nodes = components.filter(
        (col("copies") > 1) | ~col("component_id").eqNullSafe(col("least_id"))
    )
    return join_lookup(
        fingerprints, duplicate_nodes.select("node", "component_id"), "node"
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each :func:`group_near_duplicates` group, preserving all columns.

    Null ids sort last, and ties are broken by hash. Rows with duplicate or null ids are separate documents, so every
    group keeps exactly one row regardless of its ids.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", row_key())
    groups = group_near_duplicates(
        docs.select(sort_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    duplicates = materialize(
        groups.select("doc_id.*", (col("doc_id") == col("component_id")).alias("leads"))
        .groupBy("doc_id", "key", "leads")
        .agg(count("*").alias("copies"))
        .filter(~col("leads") | (col("copies") > 1))
    )
    unique = exclude_listed_rows(docs, row_key(), duplicates)
    duplicated_representatives = duplicates.filter("leads")
    if duplicated_representatives.isEmpty():
        return unique
    return unique.union(
        select_one_row_per_key(docs, row_key(), duplicated_representatives).select(
            "document.*"
        )
    )
