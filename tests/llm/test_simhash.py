"""Test SimHash fingerprints, the trie join and near-duplicate grouping against brute-force implementations."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import components, joins
from rollcall.llm.components import label_components
from rollcall.llm.hamming_trie import (
    find_close_leaf_pairs,
    partition_into_tiles,
    find_hamming_edges,
)
from rollcall.llm.queries import simhash_groups
from rollcall.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    connected_component_ids,
    generate_text,
    sorted_rows,
    table,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            connected_component_ids(ids, find_near_duplicate_pairs(fingerprints, 2)),
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 255), min_size=1).map(sorted), min_size=1, max_size=3
    ),
    st.integers(0, 4),
)
def test_trie_traversal_finds_each_close_pair_once(subtries, max_distance):
    offsets = np.cumsum([0, *map(len, subtries)])
    actual = [
        pair
        for endpoints in find_close_leaf_pairs(
            np.concatenate(subtries), offsets, 8, max_distance
        )
        for pair in zip(*endpoints)
    ]
    subtrie_pairs = (
        (start, find_near_duplicate_pairs(paths, max_distance))
        for start, paths in zip(offsets, subtries)
    )
    assert sorted(actual) == [
        (start + i, start + j) for start, pairs in subtrie_pairs for i, j in pairs
    ]


@pytest.mark.parametrize(
    ("budget", "max_leaves"), [(0, 1000), (2, 1000), (2, 7), (5, 40)]
)
def test_connectivity_is_preserved_across_tries_tiles_and_batches(
    spark, configure, budget, max_leaves
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(budget)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, budget + 2)))
        )
    nodes = sorted({fingerprint - 2**63 for fingerprint in fingerprints})
    edges = find_hamming_edges(
        table(spark, zip(nodes), "node bigint"), budget, max_leaves
    ).collect()
    index_pairs = [(nodes.index(high), nodes.index(low)) for high, low in edges]
    assert connected_component_ids(nodes, index_pairs) == connected_component_ids(
        nodes, find_near_duplicate_pairs(nodes, budget)
    )


def test_skewed_subtrie_has_bounded_leaf_replication(spark):
    nodes = random.Random(0).sample(range(2**43), 3000)
    tilings = partition_into_tiles(
        table(spark, zip(nodes), "node bigint"), max_distance=2, max_leaves=10
    )
    tile_sizes = [
        row["count"]
        for tiles, _ in tilings
        for row in tiles.groupBy("subtrie", "tile").count().collect()
    ]
    assert max(tile_sizes) <= 10
    assert sum(tile_sizes) == 5 * len(nodes)


def test_components_are_merged_across_edge_chunks(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 20)
    chain = random.Random(0).sample(range(100), 90)
    nodes = table(
        spark, [(node, -node) for node in range(100)], "node bigint, least_id bigint"
    )
    labelled = label_components(
        nodes, table(spark, pairwise(chain), components.EDGE_SCHEMA)
    )
    assert [row[2] for row in sorted_rows(labelled)] == connected_component_ids(
        range(0, -100, -1), pairwise(chain)
    )


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_grouping_handles_edge_cases_and_large_duplicate_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (-1, LONG_TEXT + " edited"),
        *((doc_id, generate_text(7)) for doc_id in range(300)),
    ]
    actual = group_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert sorted_rows(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sorted_rows(reference_groups(rows))
    assert sum(row.component_id == -1 for row in actual) == 2


def test_deduplication_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                (5, generate_text(7)),
                (6, generate_text(7).upper()),
            ],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in sorted_rows(deduplicated)] == [
        None,
        5,
        1000,
        1003,
        1004,
        *range(1006, 1012),
        1100,
        1101,
        1101,
    ]
    assert drop_near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_deduplication_preserves_groups_with_duplicate_or_null_ids(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    ids_by_text = {
        generate_text(1): [3, 5],
        generate_text(2): [5, 5, 9],
        generate_text(3): [5, None],
        generate_text(4): [None] * 50,
        generate_text(5): [None],
    }
    rows = [
        (doc_id, variant)
        for text, ids in ids_by_text.items()
        for doc_id in ids
        for variant in (text, text.upper())
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).selectExpr("doc_id", "lower(text)")
    assert sorted_rows(deduplicated) == sorted_rows(
        (ids[0], text) for text, ids in ids_by_text.items()
    )


def test_simhash_groups_query_matches_reference(spark, medium):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{medium}/documents.parquet").to_pylist()
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(docs)
    ]
    assert sorted_rows(simhash_groups(spark, medium)) == sorted(expected)
