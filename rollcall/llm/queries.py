"""Queries that run each operator on a full table from a folder of Parquet tables and return easily compared results."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from rollcall.llm.batches import map_values
from rollcall.llm.bpe import Vocabulary, encode_and_decode
from rollcall.llm.embeddings import cluster_embeddings
from rollcall.llm.language import identify_languages, train_language_id_model
from rollcall.llm.main_text import extract_main_text, train_extractor
from rollcall.llm.mixing import assign_cyclic_weights, plan_mix
from rollcall.llm.quality import classify_quality
from rollcall.llm.repetition import evaluate_repetition
from rollcall.llm.secret_rules import BASE_RULES, scan_secrets
from rollcall.llm.simhash import group_near_duplicates
from rollcall.llm.url_filter import ALLOW, BLOCK, build_host_blocklist, classify_urls

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, folder, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, its language threshold and its verdict."""
    return classify_quality(
        read_table(spark, folder, "documents"), trusted_ids(spark, folder)
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match counts and digest for the base rules, and its match spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages that mark up their main content."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train_extractor(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, the minimum id in its cluster and whether it has that id."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the longest matching rule in ``URL_RULES``, falling back to the host blocklist."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["verdict", "host", "path"])
    )
    return classify_urls(pages, rules, build_host_blocklist(pages))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the repetition rules."""
    return evaluate_repetition(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count and the number of words used by a mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).usage()


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""

    def digest_ids(sequences: pa.Array) -> list[list]:
        id_arrays = [sequence.values.to_numpy().astype("<u4") for sequence in sequences]
        return [
            [len(ids) for ids in id_arrays],
            [hashlib.sha256(ids).hexdigest() for ids in id_arrays],
        ]

    decoded = encode_and_decode(
        read_table(spark, folder, "documents"), Vocabulary.load()
    )
    decoded = decoded.withColumn("decoded_sha256", sha2("decoded", 256))
    schema = "n_tokens bigint, ids_sha256 string"
    keep = ["doc_id", "decoded_sha256"]
    digests = map_values(decoded, col("ids"), digest_ids, schema, keep)
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_id_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model, keep=["doc_id", "held_out"]).drop(
        "probabilities"
    )
