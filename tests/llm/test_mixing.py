"""Test source mixing targets, blocks and scheduling against plain Python reference implementations."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rollcall.llm import mixing
from rollcall.llm.mixing import (
    MixOptions,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from rollcall.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    table,
    with_conflicting_columns,
)

SOURCES = ["hot"] * 200 + ["Zeta"] * 40 + ["\uffff"] * 3 + ["🌱"] * 23 + [None] * 60
ROWS = [
    (seed, generate_text(seed, 5 + seed * 7 % 90), "aa", source)
    for seed, source in enumerate(SOURCES)
]
SMALL_BLOCKS = MixOptions(block_words=16)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets = {}
    while weights:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        targets |= {
            name: min(3 * sizes[name], words_per_weight * weights.pop(name))
            for name in capped_sources or list(weights)
        }
    return sizes, targets


def assert_meets_targets(usage, rows):
    sizes, targets = reference_targets(rows)
    usage_rows = usage.collect()
    source_by_doc_id = {row[0]: row[3] for row in rows}
    assert sorted(row[:3] for row in usage_rows) == sorted(
        (row[0], count_words(row[1]), sizes[row[3]]) for row in rows
    )
    sampled_words = Counter()
    for row in usage_rows:
        assert row.target == pytest.approx(targets[source_by_doc_id[row.doc_id]])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source_by_doc_id[row.doc_id]] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def mix(spark):
    docs = table(spark, ROWS)
    return plan_mix(docs, assign_cyclic_weights(docs), SMALL_BLOCKS)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.pieces.collect())


def test_targets_are_capped_redistributed_and_met(mix):
    sizes, targets = reference_targets(ROWS)
    assert sum(targets[name] == 3 * sizes[name] for name in sizes) >= 1
    assert_meets_targets(mix.usage(), ROWS)


def test_blocks_have_fixed_size_and_preserve_word_order(pieces):
    block_sizes, next_word = Counter(), Counter()
    for piece in pieces:
        assert piece.position == block_sizes[piece.slot, piece.source]
        assert piece.first_word == next_word[piece.doc_id, piece.epoch]
        block_sizes[piece.slot, piece.source] += piece.words
        next_word[piece.doc_id, piece.epoch] += piece.words
    assert len(block_sizes) == len({slot for slot, _ in block_sizes})
    sizes_by_source = defaultdict(list)
    for (_, source), num_words in block_sizes.items():
        sizes_by_source[source].append(num_words)
    assert all(set(sizes[:-1]) == {16} for sizes in sizes_by_source.values())
    hot_doc_ids = list(
        dict.fromkeys(piece.doc_id for piece in pieces if piece.source == "hot")
    )
    assert hot_doc_ids != sorted(hot_doc_ids)


def test_every_schedule_prefix_matches_target_proportions(pieces):
    schedule = list({piece.slot: piece.source for piece in pieces}.values())
    totals = Counter(schedule)
    running_counts = Counter()
    for length, source in enumerate(schedule, 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - length * total / len(schedule)) < 4
            for name, total in totals.items()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, configure, pieces):
    def get_document_order(rows):
        return [(piece.slot, piece.doc_id) for piece in sorted(rows)]

    configure(
        {"spark.sql.shuffle.partitions": 7, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    docs = table(spark, reversed(ROWS)).repartition(3)
    weights = assign_cyclic_weights(docs)
    assert get_document_order(
        plan_mix(docs, weights, SMALL_BLOCKS).pieces.collect()
    ) == get_document_order(pieces)
    assert get_document_order(
        plan_mix(docs, weights, MixOptions(block_words=16, seed=1)).pieces.collect()
    ) != get_document_order(pieces)


def test_plan_has_no_python_udfs_or_cross_joins(mix, capsys):
    mix.usage().explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_DOCUMENTS[:-2], (1, "", "aa", "wordless")]
    docs = with_conflicting_columns(table(spark, rows))
    assert_meets_targets(plan_mix(docs, assign_cyclic_weights(docs)).usage(), rows)
    empty_docs = table(spark, [])
    assert plan_mix(empty_docs, assign_cyclic_weights(empty_docs)).usage().isEmpty()


def test_excludes_null_weight_source_and_enforces_caps(spark):
    rows = [
        (None, "a b", "aa", "small"),
        (2, generate_text(2), "aa", "large"),
        (3, None, "aa", "small"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    mixed = mix_documents(
        docs,
        table(spark, [("small", 1.0), ("large", None)], "source string, weight double"),
    )
    assert mixed.collect() == docs.where("doc_id IS NULL").collect() * 3


def test_whole_documents_are_returned_in_schedule_order(spark, pieces):
    docs = table(spark, ROWS)
    mixed = mix_documents(docs, assign_cyclic_weights(docs), SMALL_BLOCKS).collect()
    midpoint_doc_ids = [
        piece.doc_id
        for piece in pieces
        if 0 <= piece.size // 2 - piece.first_word < piece.words
    ]
    assert [row[:4] for row in mixed] == [ROWS[doc_id] for doc_id in midpoint_doc_ids]


def test_meets_targets_with_duplicate_rows_and_shared_or_null_ids(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BUNDLES", 7)
    rows = [(None, generate_text(seed, 10), "aa", "a") for seed in range(100)] + [
        (None, generate_text(100, 10), "aa", "a")
    ] * 100
    rows += [(5, generate_text(seed, 10), "aa", "b") for seed in range(50)] + [
        (5, generate_text(0, 10), "aa", "b")
    ] * 10
    docs = with_conflicting_columns(table(spark, rows))
    mixed = mix_documents(docs, assign_cyclic_weights(docs), SMALL_BLOCKS)
    assert mixed.columns == docs.columns
    input_counts = Counter(rows)
    output_counts = Counter(row[:4] for row in mixed.collect())
    words_by_source = Counter()
    for row, count in output_counts.items():
        assert count <= (1 if row[3] == "a" else 3) * input_counts[row]
        words_by_source[row[3]] += count * count_words(row[1])
    assert words_by_source == pytest.approx(reference_targets(rows)[1], abs=5)


def test_source_mix_query_covers_every_document(spark, small):
    rows = [
        tuple(doc.values())[:4]
        for doc in pq.read_table(f"{small}/documents.parquet").to_pylist()
    ]
    assert_meets_targets(source_mix(spark, small), rows)
