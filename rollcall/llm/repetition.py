"""Quality rules that reject short or repetitive texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from rollcall.llm.batches import (
    code_point_offsets,
    flatten,
    map_values,
    lengths_to_offsets,
    utf8_bytes,
)
from rollcall.llm.suffix_array import find_maximal_repeats, merge_overlapping_spans

SYMBOLS = b"#*$%&|<>"

MEASURES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "repeat_chars bigint, longest_repeat bigint, repeat_spans array<struct<start bigint, end bigint>>"
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition rules.

    A *repeat* is a sequence of at least ``min_repeat`` words that occurs more than once in a text, overlaps included.
    """

    min_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_repeat: int = 400


def evaluate_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each row's repetition metrics and verdict. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: the number of words, code points in words, and ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``repeat_spans``: the union of all maximal repeats, including first occurrences, as code point offsets;
      ``n_repeat_words`` and ``repeat_chars`` count the words and word characters in those spans,
      ``covered_fraction`` is ``repeat_chars / word_chars``, and ``longest_repeat`` is measured in words;
    - ``base_failed``: the text has too few words, or too high a percentage of them in repeats;
    - ``kept``: the text passes the base rules and the inclusive limits on covered fraction and longest repeat.

    A word-level suffix array finds repeats of any length and distance across the full text. Null and empty texts
    have all-zero metrics and fail. Rows are evaluated independently, so duplicate rows are preserved and don't count
    as repeats of each other. Other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    if limits.min_repeat < 1:
        raise ValueError("A repeat has at least one word")
    min_repeat = limits.min_repeat
    metrics = map_values(
        docs,
        utf8_bytes(text_column),
        lambda texts: _measure(texts, min_repeat),
        MEASURES_SCHEMA,
        keep,
    )
    n_words = col("n_words")
    coverage = col("repeat_chars") / greatest("word_chars", lit(1))
    failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_word_percent * n_words
    )
    within_limits = (coverage <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_repeat
    )
    return metrics.withColumns(
        {
            "covered_fraction": coverage,
            "base_failed": failed,
            "kept": ~failed & within_limits,
        }
    )


def _measure(texts: pa.Array, min_repeat: int) -> list:
    """Compute the ``MEASURES_SCHEMA`` columns for a batch of texts using one shared suffix array.

    Each suffix array symbol combines a text index and a word id, so repeats never cross text boundaries.
    """
    data, text_offsets = flatten(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = _find_runs(in_word, text_offsets)
    word_offsets = np.searchsorted(starts, text_offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    word_ids = _dictionary_encode(data[in_word], lengths_to_offsets(ends - starts))

    repeat_starts, repeat_ends = find_maximal_repeats(
        text_idx << 32 | word_ids, min_repeat
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_idx[repeat_starts], repeat_ends - repeat_starts)
    span_starts, span_ends = merge_overlapping_spans(repeat_starts, repeat_ends)
    span_offsets = np.searchsorted(span_starts, word_offsets)

    char_starts, char_ends = code_point_offsets(data, np.stack([starts, ends]))
    cumulative_chars = lengths_to_offsets(char_ends - char_starts)
    text_starts = code_point_offsets(data, text_offsets)[text_idx[span_starts]]
    spans = [
        char_starts[span_starts] - text_starts,
        char_ends[span_ends - 1] - text_starts,
    ]
    return [
        np.diff(word_offsets),
        np.diff(cumulative_chars[word_offsets]),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), text_offsets)),
        _count_repeated_lines(data, text_offsets, starts),
        np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
        np.diff(
            lengths_to_offsets(
                cumulative_chars[span_ends] - cumulative_chars[span_starts]
            )[span_offsets]
        ),
        longest_repeat,
        pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
    ]


def _find_runs(
    mask: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[text_offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _dictionary_encode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Dictionary-encode the byte strings between consecutive offsets, so equal strings get the same id."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_repeated_lines(
    data: np.ndarray, text_offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    is_newline = data == 0x0A
    newlines = np.flatnonzero(is_newline)
    line_offsets = np.union1d(text_offsets, newlines + 1)
    line_ids = _dictionary_encode(
        data[~is_newline], line_offsets - np.searchsorted(newlines, line_offsets)
    )
    text_idx = np.searchsorted(text_offsets, line_offsets[:-1], side="right") - 1
    line_keys = np.sort(
        (text_idx << 32 | line_ids)[
            np.diff(np.searchsorted(word_starts, line_offsets)) > 0
        ]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32,
        minlength=len(text_offsets) - 1,
    )
