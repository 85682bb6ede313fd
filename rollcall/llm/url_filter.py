"""Classify URLs as allowed or blocked using rules and a host blocklist, without joining the pages to either."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from rollcall.llm.batches import map_values, quoted_col, text_or_empty
from rollcall.llm.bloom_cascade import build_cascade
from rollcall.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, drug sales, advertising or spam.
BLOCKLIST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Each URL needs one lookup per entry shape: a distinct (action, host label count, path length) combination.
MAX_SHAPES = 10_000

# Key prefixes that encode the action. Ties between entries of equal length are broken alphabetically.
_BLOCKING_RULE = "a"
_ALLOWING_RULE = "b"
_LISTED_HOST = "c"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return _lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def build_host_blocklist(
    pages: DataFrame,
    keywords: Sequence[str] = BLOCKLIST_KEYWORDS,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Build a fallback blocklist of the distinct page hosts that contain any of ``keywords`` as a whole word."""
    hosts = pages.select(url_host(text_or_empty(url_column)).alias("host"))
    return hosts.filter(
        arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    ).distinct()


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    url_column: str = "url",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each URL's ``host``, ``path``, matched ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict`` of allow or block. It matches that host and its subdomains
    by path prefix. Precedence is longest rule, then longest host, then block over allow. If no rule matches,
    ``rule`` is null and the URL is blocked if its ``host`` or a parent domain is in ``blocked_hosts``.

    All entries are stored in one Bloom filter cascade, built over every candidate key of these pages. Lookups
    are therefore exact, and pages are never shuffled, regardless of host skew.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Entries with a missing host,
    an unknown verdict or a path without a leading slash match nothing; a null path matches every path.
    Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    entries = materialize(_build_rule_entries(rules, blocked_hosts))
    shape_columns = ["action", size(split("host", r"\.")), length("path")]
    shapes = entries.select(*shape_columns).distinct().take(MAX_SHAPES + 1)
    if len(shapes) > MAX_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_SHAPES} combinations of verdict, host labels and path length"
        )

    passthrough = [
        name for name in keep if name.lower() not in ("host", "path", "rule", "verdict")
    ]
    url = text_or_empty(url_column)
    urls = pages.select(
        *map(quoted_col, passthrough),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    candidates = _candidate_keys(sorted(shapes))
    cascade = build_cascade(
        entries.select(concat("action", "host", "path").alias("key")),
        urls.select(explode(candidates).alias("key")),
    )

    def find_first_match(keys_by_url: pa.Array) -> list[pa.Array]:
        keys = keys_by_url.flatten()
        hits = np.flatnonzero(cascade.contains(keys))
        url_indices, first_hits = np.unique(
            pc.list_parent_indices(keys_by_url).to_numpy()[hits], return_index=True
        )
        match_indices = np.full(len(keys_by_url), -1)
        match_indices[url_indices] = hits[first_hits]
        return [keys.take(pa.array(match_indices, mask=match_indices < 0))]

    classified = map_values(
        urls,
        candidates.cast("array<binary>"),
        find_first_match,
        "rule binary",
        urls.columns,
    )
    key = col("rule").cast("string")
    action = left(key, lit(1))
    return classified.withColumns(
        {
            "rule": when(action != _LISTED_HOST, substr(key, lit(2))),
            "verdict": when(action != _ALLOWING_RULE, BLOCK).otherwise(ALLOW),
        }
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    action = when(col("verdict") == BLOCK, _BLOCKING_RULE).when(
        col("verdict") == ALLOW, _ALLOWING_RULE
    )
    entries = rules.select(
        action.alias("action"), "host", text_or_empty("path").alias("path")
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(_LISTED_HOST), "host", lit(""))
        )
    is_valid = (
        col("action").isNotNull()
        & col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
    )
    return entries.filter(is_valid).withColumn("host", _lower_ascii(col("host")))


def _candidate_keys(shapes: Sequence[tuple[str, int, int]]) -> Column:
    """Return all lookup keys that could match the row's ``host`` and ``path``, in order of precedence."""

    def build_candidate(shape: Column) -> Column:
        host = array_join(
            reverse(F.slice(reverse(split("host", r"\.")), 1, shape.labels)), "."
        )
        key = concat(shape.action, host, left("path", shape.length))
        precedence = [shape.action == _LISTED_HOST, -length(key), -length(host)]
        return struct(
            *(rank.alias(f"rank_{idx}") for idx, rank in enumerate(precedence)),
            key.alias("key"),
        )

    shape_array = array(*(struct(*map(lit, shape)) for shape in shapes))
    ranked = sort_array(
        transform(
            shape_array.cast("array<struct<action string, labels int, length int>>"),
            build_candidate,
        )
    )
    return ranked["key"]
