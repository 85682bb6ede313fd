"""Test the pipeline stages in sequence on a corpus with injected defects. The spam and the credential are fake."""

from collections import Counter

import pytest

import corpus_pipeline
from rollcall.llm.bpe import Vocabulary, decode_ids
from rollcall.llm.queries import read_table
from rollcall.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    sorted_rows,
    table,
    with_conflicting_columns,
)

CLEAN_DOCUMENTS = [
    (seed, generate_text(seed), "aa", "books" if seed % 4 else "web")
    for seed in range(120)
]
TEXT_WITH_SECRET = (
    f"{generate_text(203, 900)} password: not-a-real-password {generate_text(204, 900)}"
)
INJECTED_DOCUMENTS = [
    (200, "BUY!! NOW!! " * 40, "aa", "books"),
    (201, generate_text(5), "aa", "books"),
    (202, generate_text(6).replace(" ", "  ", 1), "aa", "books"),
    (203, TEXT_WITH_SECRET, "aa", "books"),
]


def write_corpus(spark, corpus_dir, rows, trusted_ids):
    with_conflicting_columns(table(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [*((doc_id, 1, 0) for doc_id in trusted_ids), (None, None, None)]
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS,
        range(100),
    )
    docs = read_table(spark, corpus_dir, "documents")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, corpus_dir))
    return results


def collect_doc_ids(docs):
    return [doc_id for (doc_id,) in sorted_rows(docs.select("doc_id"))]


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        docs.dtypes == outputs["input"].dtypes for docs in list(outputs.values())[:-1]
    )


def test_filters_low_quality_documents_then_deduplicates(outputs):
    assert collect_doc_ids(outputs["quality_classifier"]) == [
        None,
        *range(120),
        201,
        202,
        203,
        1011,
        1100,
        1100,
        1101,
        1101,
    ]
    assert collect_doc_ids(outputs["simhash_near_dedup"]) == [
        None,
        *range(120),
        203,
        1011,
        1100,
        1101,
        1101,
    ]


def test_redacts_only_the_secret(outputs):
    before, after = (
        outputs[name].select("doc_id", "text")
        for name in ("simhash_near_dedup", "secret_scan")
    )
    unchanged = [row for row in before.collect() if row.doc_id != 203]
    assert sorted_rows(after) == sorted_rows(
        [
            *unchanged,
            (203, TEXT_WITH_SECRET.replace("not-a-real-password", "[REDACTED]")),
        ]
    )
    assert outputs["secret_scan"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_small_sources_are_upsampled_at_most_three_times(outputs):
    copies = Counter(collect_doc_ids(outputs["source_mix"]))
    assert max(copies.values()) == copies[1] == copies[203] == copies[1100] == 3
    assert sum(copies[doc_id] for doc_id in range(0, 120, 4)) < 30


def test_tokens_decode_to_source_mix_output(outputs):
    decoded = decode_ids(outputs["byte_bpe"], Vocabulary.load()).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert sorted_rows(decoded) == sorted_rows(
        outputs["source_mix"].select("doc_id", "text")
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    tokens = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert tokens.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
    assert tokens.isEmpty()
