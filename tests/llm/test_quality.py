"""Test the distributed Kneser-Ney model against a reference implementation, and the quality filter built on it."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from rollcall.llm import joins
from rollcall.llm.kneser_ney import (
    BOUNDARY,
    SYMBOLS,
    assign_blocks,
    score_perplexity,
    train_kneser_ney,
)
from rollcall.llm.quality import QualityOptions, classify_quality, drop_low_quality
from rollcall.llm.queries import read_table, trusted_ids
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    generate_text,
    sorted_rows,
    table,
    with_conflicting_columns,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.chance = cache(self.chance)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimable = all(n[freq] for freq in (1, 2, 3, 4))
            estimates = [
                (
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    if estimable
                    else 0
                )
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else [0.5, 1, 1.5]),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        symbols = [BOUNDARY] * (self.order - 1) + [*(text or "").encode(), BOUNDARY]
        return zip(*(symbols[offset:] for offset in range(self.order)))

    def chance(self, ngram):
        if not ngram:
            return 1 / SYMBOLS
        followers = self.followers[ngram[:-1]]
        lower_order_prob = self.chance(ngram[1:])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text):
        counts = Counter(self.grams(text))
        return math.exp(
            -sum(freq * math.log(self.chance(ngram)) for ngram, freq in counts.items())
            / counts.total()
        )


def generate_corrupted_text(seed):
    """Generate synthetic text that is deliberately corrupted with symbol noise."""
    rng = random.Random(seed)
    return " ".join(
        word + rng.choice(["###", "$$$", "!!"]) for word in generate_text(seed).split()
    )


@pytest.mark.parametrize(("order", "text_count"), [(5, 40), (3, 40), (7, 1), (4, 0)])
def test_perplexities_match_reference_model(spark, small, order, text_count):
    training_texts = [
        *pq.read_table(f"{small}/documents.parquet")["text"].to_pylist()[:38],
        "",
        None,
    ][:text_count]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *training_texts[:3],
        generate_corrupted_text(1),
        "Of the thand ering.",
    ]
    reference = ReferenceModel(training_texts, order)
    context = tuple(b"and of the "[1 - order :])
    assert sum(
        reference.chance((*context, symbol)) for symbol in range(SYMBOLS)
    ) == pytest.approx(1)

    model = train_kneser_ney(table(spark, enumerate(training_texts)), order)
    scores = score_perplexity(
        with_conflicting_columns(table(spark, enumerate(texts))),
        model,
        block_bytes=5000,
    )
    assert [row[2] for row in sorted_rows(scores)] == pytest.approx(
        [*map(reference.perplexity, texts)], rel=1e-5
    )


def test_texts_are_shuffled_once(spark, capsys):
    docs = table(spark, [(seed, generate_text(seed)) for seed in range(20)])
    scores = score_perplexity(docs, train_kneser_ney(docs))
    scores.collect()
    scores.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_duplicate_rows_are_distributed_across_blocks(spark):
    duplicates = table(spark, [(None, generate_text(0))] * 400).selectExpr(
        "struct(doc_id) AS carried", "binary(text) AS text"
    )
    block_sizes = Counter(
        row.block for row in assign_blocks(duplicates, block_count=8).collect()
    )
    assert block_sizes.total() == 400
    assert max(block_sizes.values()) < 400 / 3


@pytest.mark.parametrize("broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0])
def test_threshold_is_exact_quantile_per_language(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    languages = ["aa"] * 150 + ["cc"] * 100 + [None] * 100 + ["bb"] * 12
    docs = table(
        spark,
        [
            (seed, generate_text(seed, 40, lang or "bb"), lang)
            for seed, lang in enumerate(languages)
        ],
    )
    options = QualityOptions(quantile=0.75, tolerance=1)
    classified = classify_quality(docs, docs, options).collect()

    calibration_ids = {
        row.doc_id for row in docs.filter("pmod(xxhash64(text), 4) = 0").collect()
    }
    for lang in set(languages):
        held_out = sorted(
            row[2:]
            for row in classified
            if row.doc_id in calibration_ids and row.lang == lang
        )
        rank = math.ceil(0.75 * len(held_out))
        (threshold,) = {row.threshold for row in classified if row.lang == lang}
        assert threshold == pytest.approx(held_out[rank - 1][0], rel=2e-6)
        assert sum(kept for _, _, kept in held_out) == rank


@pytest.mark.parametrize("held_out_count", [0, 1, 3])
def test_rare_language_is_not_filtered_by_dominant_language_threshold(
    spark, held_out_count
):
    clean_rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for seed, lang in enumerate(["cc"] * 1600 + ["bb"] * 60)
    ]
    docs = table(
        spark,
        [
            *clean_rows,
            (2000, generate_corrupted_text(1), "cc"),
            (2001, generate_corrupted_text(2), "bb"),
            (2002, "", "bb"),
        ],
    )
    rare_docs = docs.filter("doc_id BETWEEN 1600 AND 1659").orderBy("doc_id")
    held_out_docs = rare_docs.filter("pmod(xxhash64(text), 4) = 0").limit(
        held_out_count
    )
    training_docs = rare_docs.filter("pmod(xxhash64(text), 4) != 0").limit(4)
    filtered = drop_low_quality(
        docs, docs.filter("doc_id < 1600").union(held_out_docs).union(training_docs)
    )
    uncalibrated_ids = [] if held_out_count else [2001]
    assert sorted(row.doc_id for row in filtered.collect()) == [
        *range(1660),
        *uncalibrated_ids,
    ]


def test_threshold_margin_narrows_smoothly_with_sample_size(spark):
    texts = table(spark, [(seed, generate_text(seed)) for seed in range(20)])
    held_out_text = texts.filter("pmod(xxhash64(text), 4) = 0").first().text
    sizes = [1, 2, 10, 49, 50, 51, 1000]
    docs = table(
        spark, [(size, held_out_text, str(size)) for size in sizes for _ in range(size)]
    )
    margins = {
        row.doc_id: row.threshold / row.perplexity
        for row in classify_quality(docs, docs).collect()
    }
    expected = [1.6105, 1.331, 1.1427, 1.1086, 1.1084, 1.1083, 1.1004]
    assert [margins[size] for size in sizes] == pytest.approx(expected, abs=1e-4)


def test_drops_corrupted_and_empty_documents(spark):
    clean_rows = [(seed, generate_text(seed), "aa") for seed in range(150)]
    partly_corrupted_text = generate_text(1, 2000) + " ".join(
        map(generate_corrupted_text, range(20))
    )
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *clean_rows,
                *EDGE_CASE_DOCUMENTS,
                (500, generate_corrupted_text(1), "aa"),
                (501, partly_corrupted_text, "aa"),
            ],
        )
    )
    trusted = with_conflicting_columns(
        table(spark, zip([*range(100), 0, None, 1000, 1001, 404]), "doc_id bigint")
    )
    filtered = drop_low_quality(docs, trusted)
    assert filtered.columns == docs.columns
    assert [row[0] for row in sorted_rows(filtered)] == [
        None,
        *range(150),
        1011,
        1100,
        1100,
        1101,
        1101,
    ]


def test_keeps_clean_row_sharing_id_with_low_quality_row(spark):
    clean_rows = [
        *((seed, generate_text(seed), "aa") for seed in range(150)),
        (None, generate_text(3), "aa"),
        (None, generate_text(4), None),
    ]
    docs = table(
        spark,
        [
            *clean_rows,
            (120, generate_corrupted_text(1), "aa"),
            (121, None, "aa"),
            (None, generate_corrupted_text(2), "aa"),
        ],
    )
    filtered = drop_low_quality(docs, table(spark, zip(range(100)), "doc_id bigint"))
    assert sorted_rows(filtered.select("doc_id", "text", "lang")) == sorted_rows(
        clean_rows
    )


def test_keeps_all_non_empty_texts_without_trusted_documents(spark):
    empty_docs = table(spark, [])
    classified = classify_quality(
        table(spark, [(1, generate_corrupted_text(1)), (2, None), (3, "")]), empty_docs
    )
    assert sorted_rows(classified.drop("lang", "perplexity")) == [
        (1, None, True),
        (2, None, False),
        (3, None, False),
    ]
    assert classify_quality(empty_docs, empty_docs).isEmpty()


def test_predicts_held_out_labels(spark, medium):
    is_training = col("doc_id") % 2 == 0
    classified = classify_quality(
        read_table(spark, medium, "documents"),
        trusted_ids(spark, medium).filter(is_training),
    )
    held_out = classified.join(read_table(spark, medium, "labels"), "doc_id").filter(
        ~is_training
    )
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.96
    assert keep_rate_by_label[0] < 0.3
