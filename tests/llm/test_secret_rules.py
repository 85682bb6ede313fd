"""Test the combined automaton against Python's regular expressions. All credentials are fake test data."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.automaton import PrefixMatcher, compile_patterns
from rollcall.llm.queries import secret_scan
from rollcall.llm.secret_rules import (
    BASE_RULES,
    DEFAULT_RULES,
    Scanner,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    sorted_rows,
    table,
    with_conflicting_columns,
)

HEX = "0123456789abcdef" * 2
BASE_SCANNER = Scanner(BASE_RULES)
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


def reference_matches(text):
    matches = [
        (kind, match.start(), match.start(1), match.end())
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


FRAGMENTS = "token|ToKeN|toKen|passwd|password|api_key|APIKEY|secret|=|:| |'|\"|AKIA|ABCDEF|abc|é|🌱|\n".split(
    "|"
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, HEX[:15], " " * 300]), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_scanner_matches_individual_regexes(texts):
    assert BASE_SCANNER.spans([text.encode() for text in texts]) == [
        reference_matches(text) for text in texts
    ]


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "[ab]", "[^a]", "[^ac]", ".", r"\d", r"\W", "(?i:A)", "(?:é)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,2}"])
        ),
    ),
    max_leaves=5,
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(PATTERNS, min_size=1, max_size=3),
    st.text("abc1é\n", max_size=8).map(str.encode),
)
def test_compiled_patterns_match_python_re(patterns, data):
    automaton = compile_patterns(patterns, find_starts=True)
    accept_masks = automaton.accepts[
        automaton.run(np.frombuffer(data, np.uint8)[::-1])[::-1]
    ]
    for bit, pattern in enumerate(patterns):
        regex = re.compile(pattern.encode())
        assert (accept_masks >> bit & 1).tolist() == [
            bool(regex.match(data, start)) for start in range(len(data))
        ]
        assert PrefixMatcher(pattern).ends(data, 0) == [
            n for n in range(len(data) + 1) if regex.fullmatch(data, 0, n)
        ]


def test_automaton_is_minimal():
    # The textbook DFA has four states, plus a dead state for all other bytes.
    for pattern in ("(a|b)*abb", "(a*b*)*(ab|ab)b"):
        assert len(compile_patterns([pattern]).transitions) == 5


@pytest.mark.parametrize("pattern", ["^a", "a(?=b)", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="not supported|empty text"):
        Scanner([SecretRule("odd", pattern)])


def test_discarded_match_still_consumes_input():
    assert BASE_SCANNER.spans([b"token=token = abcdefghij"]) == [[]]


def test_detects_known_secret_formats():
    examples = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "0-" * 10,
        "stripe": "sk_test_" + "X" * 24,
        "google": "AIza" + "X" * 35,
        "jwt": "eyJ" + "X" * 10 + ".eyJ" + "X" * 10 + ".XXXX",
        "bearer": "Authorization: Bearer " + "X" * 20,
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
    }
    matches = Scanner(DEFAULT_RULES).spans(
        [f"é {example}, ghp_short".encode() for example in examples.values()]
    )
    expected = [(kind, 2, 2 + len(example)) for kind, example in examples.items()]
    assert [(kind, start, end) for ((kind, start, _, end),) in matches] == expected


def test_edge_case_rows_are_scanned_without_truncation(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{LONG_TEXT} 🌱 token: {HEX}"),
        (2, "f" * 100_000),
        (3, HEX[:20]),
        (4, HEX[:20]),
    ]
    scanned = scan_secrets(
        with_conflicting_columns(table(spark, rows)), keep=["doc_id", "secrets"]
    )
    assert sorted_rows(scanned) == sorted_rows(
        (doc_id, reference_matches(text)) for doc_id, text, *_ in rows
    )
    assert scan_secrets(table(spark, [])).isEmpty()


def test_redaction_replaces_only_secrets(spark):
    raw_text = f'é token = "{HEX}" and {HEX}.'
    expected_text = 'é token = "[REDACTED]" and [REDACTED].'
    redacted = redact_secrets(
        with_conflicting_columns(table(spark, [*EDGE_CASE_DOCUMENTS, (1, raw_text)]))
    )
    assert sorted_rows(redacted) == sorted_rows(
        with_conflicting_columns(
            table(spark, [*EDGE_CASE_DOCUMENTS, (1, expected_text)])
        )
    )
    assert redact_secrets(table(spark, [])).isEmpty()


def test_secret_scan_query_counts_and_hashes_base_rule_matches(spark, medium):
    expected = []
    for doc in pq.read_table(f"{medium}/documents.parquet").to_pylist():
        matches = reference_matches(doc["text"])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, _, end in matches)
        counts = [
            sum(match[0] == rule.kind for match in matches) for rule in BASE_RULES
        ]
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert any(row[-1] for row in expected)
    assert sorted_rows(secret_scan(spark, medium)) == sorted(expected)
