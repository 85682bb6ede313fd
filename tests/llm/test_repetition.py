"""Test suffix arrays and repetition metrics against brute-force implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.queries import repetition_rules
from rollcall.llm.repetition import RepetitionLimits, evaluate_repetition
from rollcall.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    sorted_rows,
    table,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def common_prefix_length(one, other):
    return next(
        (index for index, (a, b) in enumerate(zip(one, other)) if a != b),
        min(len(one), len(other)),
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array, lcp = build_suffix_array(np.array(symbols, np.int64))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == list(map(common_prefix_length, [[], *suffixes], suffixes))


@settings(deadline=None)
@given(st.text("ab", max_size=30), st.integers(1, 5))
def test_repeats_are_maximal(text, min_length):
    spans = [
        (start, end)
        for start in range(len(text))
        for end in range(start + min_length, len(text) + 1)
    ]
    repeats = [
        (start, end)
        for start, end in spans
        if text.find(text[start:end]) != text.rfind(text[start:end])
    ]
    maximal_repeats = [
        (start, end)
        for start, end in repeats
        if {(start - 1, end), (start, end + 1)}.isdisjoint(repeats)
    ]
    assert (
        list(
            zip(
                *find_maximal_repeats(
                    np.frombuffer(text.encode(), np.uint8), min_length
                )
            )
        )
        == maximal_repeats
    )


def test_edge_case_rows_are_measured_without_truncation(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"a b c d e {LONG_TEXT} a b c d e"),
        *((n, "ha " * n) for n in (5, 6, 50_000)),
    ]
    metrics = evaluate_repetition(
        with_conflicting_columns(table(spark, rows)), keep=["doc_id", "n_words", "kept"]
    )
    assert sorted_rows(metrics.select(BASE_COLUMNS)) == sorted_rows(
        (row[0], *reference_metrics(row[1])) for row in rows
    )
    assert metrics.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert evaluate_repetition(table(spark, [])).isEmpty()
    assert evaluate_repetition(table(spark, [(1, None)])).first().n_words == 0


def test_spans_are_merged_and_use_code_point_offsets(spark):
    text = "🌱 a é c d e | é c d e f | a é c d e f end"
    (row,) = evaluate_repetition(table(spark, [(1, text)])).collect()
    assert [text[start:end] for start, end in row.repeat_spans] == [
        "a é c d e",
        "é c d e f",
        "a é c d e f",
    ]
    assert (row.n_repeat_words, row.longest_repeat, row.covered_fraction) == (
        16,
        5,
        16 / 22,
    )


def test_limits_are_independent_and_inclusive(spark):
    def make_text(repeat_words, word_length):
        passage = " ".join(
            f"{number:r>{word_length}}" for number in range(repeat_words)
        )
        return " ".join([passage, *(f"{number:04}" for number in range(80)), passage])

    docs = table(
        spark, [(1, make_text(10, 4)), (2, make_text(5, 30)), (3, make_text(11, 2))]
    )
    assert sorted_rows(
        evaluate_repetition(docs).select("doc_id", "base_failed", "kept")
    ) == [
        (1, False, True),
        (2, False, False),
        (3, True, False),
    ]
    assert (
        evaluate_repetition(docs, RepetitionLimits(max_repeat=9))
        .filter("kept")
        .isEmpty()
    )


def test_repetition_rules_query_matches_reference(spark, medium):
    docs = pq.read_table(f"{medium}/documents.parquet").to_pylist()
    expected = [(doc["doc_id"], *reference_metrics(doc["text"])) for doc in docs]
    assert sorted_rows(repetition_rules(spark, medium).select(BASE_COLUMNS)) == sorted(
        expected
    )
