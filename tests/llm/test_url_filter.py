"""Test the Bloom filter cascade against set membership, and URL verdicts against brute force. All hosts are fake."""

import random

import duckdb
import pyarrow as pa
import pytest

from rollcall.llm import batches
from rollcall.llm.bloom_cascade import build_cascade
from rollcall.llm.queries import URL_RULES, url_verdicts
from rollcall.llm.url_filter import build_host_blocklist, classify_urls
from rollcall.sql_specs import spec_sql
from tests.comparing import assert_results_equal
from tests.llm.corpora import sorted_rows, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def test_cascade_is_exact_despite_high_false_positive_rates(spark):
    universe = [f"key {number}" for number in range(6000)]
    member_keys = [*universe[::9], "never asked for"]
    tables = [
        table(spark, zip([*keys, *keys[:50], None]), "key string")
        for keys in (member_keys, universe)
    ]
    cascade = build_cascade(*tables, first_probes=2, later_probes=3)
    assert len(cascade.levels) > 3
    assert cascade.contains(pa.array(universe, pa.binary())).tolist() == [
        number % 9 == 0 for number in range(6000)
    ]
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * len(member_keys)
    with pytest.raises(ValueError, match="needs over 100 bytes"):
        build_cascade(*tables, max_bytes=100)


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def random_host_and_path(label_count, segment_count):
        return ".".join(rng.choices(["a", "b", "ab"], k=label_count)), "".join(
            rng.choices(["/", "/x", "/é"], k=segment_count)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *random_host_and_path(rng.randint(1, 3), rng.randint(1, 2)),
        )
        for _ in range(30)
    ]
    url_parts = [
        random_host_and_path(rng.randint(1, 4), rng.randint(0, 3)) for _ in range(1000)
    ]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        fallback = "block" if f".{host}".endswith(".a.b") else "allow"
        expected.append(
            (
                page_id,
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else fallback,
            )
        )
    pages = table(
        spark,
        enumerate(f"http://{host.upper()}{path}?q" for host, path in url_parts),
        PAGE_SCHEMA,
    )
    blocked_hosts = table(spark, [("A.b",)], "host string")
    assert (
        sorted_rows(
            classify_urls(pages, table(spark, rules, RULE_SCHEMA), blocked_hosts)
        )
        == expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "a." * 20_000 + "org"
    long_path = "/" + "p" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://Example.ORG", "example.org", "", None, "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://notexample.org/es/#x", "notexample.org", "/es/", "org/", "allow"),
        (
            "://É.example.org/es/\n?a=http://b.com/fr/",
            "É.example.org",
            "/es/\n",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "http://my-casino.example.com/en/",
            "my-casino.example.com",
            "/en/",
            None,
            "block",
        ),
        (
            "http://my-casino.example.com/fr/",
            "my-casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("http://roads.example.net/", "roads.example.net", "/", None, "allow"),
        (f"http://{long_host}{long_path}", long_host, long_path, "org/", "allow"),
    ] * 2
    invalid_rules = [
        (None, "net", "/"),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "ne", "t/"),
        ("ask", "net", "/"),
    ]
    rules = table(spark, [*URL_RULES, *URL_RULES, *invalid_rules], RULE_SCHEMA)
    pages = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA)
    )
    assert sorted_rows(
        classify_urls(pages, rules, build_host_blocklist(pages), keep=["url", "host"])
    ) == sorted_rows(cases)
    assert sorted_rows(
        classify_urls(pages, rules.limit(0)).select("rule", "verdict").distinct()
    ) == [(None, "allow")]
    assert classify_urls(table(spark, [], PAGE_SCHEMA), rules).isEmpty()


def test_url_verdicts_query_matches_sql_spec_without_join(
    spark, medium, monkeypatch, capsys
):
    monkeypatch.setattr(batches, "_SMALL_BYTES_PER_CORE", 0)
    verdicts = url_verdicts(spark, medium)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{medium}/pages.parquet'")
        assert_results_equal(
            verdicts, connection.sql(spec_sql("url_verdicts")).to_arrow_table()
        )
    verdicts.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
