"""Detect and redact credentials, with all rules compiled into one single-pass automaton."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollcall.llm.automaton import SEPARATOR, PrefixMatcher, compile_patterns
from rollcall.llm.batches import (
    chunk_slices,
    code_point_offsets,
    map_values,
    quoted_col,
    lengths_to_offsets,
    utf8_bytes,
)

SECRETS_SCHEMA = (
    "secrets array<struct<kind string, start bigint, secret_start bigint, end bigint>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches ``context`` followed by ``secret``, taking the longest match of each.

    Matches whose secret is shorter than ``min_length`` bytes are dropped. Prefer ``min_length`` to counted
    repetition in the pattern, which multiplies the states of the combined automaton.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    # Enforce the length in the pattern; otherwise nearly every word would be a candidate match.
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.=-]+", 20, context=r"(?i:authorization): *Bearer +"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each row's ``secrets``, ordered by start offset and then by rule.

    Each rule's matches are leftmost and non-overlapping; matches of different rules may overlap. Offsets are in code
    points: the match begins at ``start``, the secret begins at ``secret_start``, and ``end`` is exclusive.
    Texts of any length are scanned in full, null and empty texts have no secrets, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    scanner = Scanner(rules)
    return map_values(
        docs,
        utf8_bytes(text_column),
        lambda texts: [scanner.spans(texts.to_pylist())],
        SECRETS_SCHEMA,
        keep,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with ``placeholder``, preserving all rows and columns.

    Overlapping secrets share one placeholder, and their context is preserved. Null texts stay null.
    """
    scanner = Scanner(rules)

    @arrow_udf("binary")
    def redact_batch(texts: pa.Array) -> pa.Array:
        values = texts.fill_null(b"").to_pylist()
        for chunk in chunk_slices(np.fromiter(map(len, values), np.int64)):
            values[chunk] = scanner.redact(values[chunk], placeholder.encode())
        return pa.array(
            values, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    return docs.withColumn(
        text_column, redact_batch(quoted_col(text_column).cast("binary")).cast("string")
    )


class Scanner:
    """Compiled secret scanner. Finds match starts for all rules in one pass, then resolves spans only at those offsets."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = tuple(rules)
        self.starts = compile_patterns(
            [f"(?:{rule.context})(?:{rule.secret})" for rule in rules], find_starts=True
        )
        self._parts = [
            (PrefixMatcher(rule.context), PrefixMatcher(rule.secret)) for rule in rules
        ]
        if any(secret.ends(b"", 0) for _, secret in self._parts):
            raise ValueError("A secret's pattern must not match the empty text")

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int, int]]]:
        """Return each text's matches as ``(kind, start, secret_start, end)``, with offsets in code points."""
        results = [[] for _ in texts]
        for row, matches in self._matches(texts).items():
            offsets = code_point_offsets(
                np.frombuffer(texts[row], np.uint8), matches[:, 1:]
            ).tolist()
            results[row] = [
                (self.rules[rule_idx].kind, *span)
                for rule_idx, span in zip(matches[:, 0], offsets)
            ]
        return results

    def redact(self, texts: list[bytes], placeholder: bytes) -> list[bytes]:
        redacted = list(texts)
        for row, matches in self._matches(texts).items():
            segments, redacted_end = [], 0
            for start, end in sorted(matches[:, 2:].tolist()):
                if start >= redacted_end:
                    segments.append(texts[row][redacted_end:start])
                redacted_end = max(redacted_end, end)
            redacted[row] = placeholder.join([*segments, texts[row][redacted_end:]])
        return redacted

    def _matches(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """Map each matching text's index to rows of ``(rule_idx, start, secret_start, end)``, with offsets in bytes."""
        data = SEPARATOR.join(texts)
        states = self.starts.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
        starts = np.flatnonzero((self.starts.accepts != 0).take(states))
        rule_masks = self.starts.accepts[states[starts]]
        matches = [
            (rule_idx, *span)
            for rule_idx in range(len(self.rules))
            for span in self._measure(
                rule_idx, data, starts[(rule_masks >> rule_idx) & 1 == 1]
            )
        ]
        matches = np.array(
            sorted(matches, key=lambda match: match[1]), np.int64
        ).reshape(-1, 4)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        rows = np.searchsorted(text_starts, matches[:, 1], side="right") - 1
        matches[:, 1:] -= text_starts[rows, None]
        rows, first_indices = np.unique(rows, return_index=True)
        return dict(zip(rows.tolist(), np.split(matches, first_indices[1:])))

    def _measure(
        self, rule_idx: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        context, secret = self._parts[rule_idx]
        end = 0
        while (next_idx := np.searchsorted(starts, end)) < len(starts):
            start = int(starts[next_idx])
            candidates = (
                (offset, secret.ends(data, offset))
                for offset in reversed(context.ends(data, start))
            )
            secret_start, end = next(
                (offset, ends[-1]) for offset, ends in candidates if ends
            )
            if end - secret_start >= self.rules[rule_idx].min_length:
                yield start, secret_start, end
