"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages except the last
preserve the ``documents`` schema. See each operator's docstring for edge case handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from rollcall.llm.bpe import Vocabulary, encode_texts
from rollcall.llm.mixing import assign_cyclic_weights, mix_documents
from rollcall.llm.quality import drop_low_quality
from rollcall.llm.queries import read_table, trusted_ids
from rollcall.llm.secret_rules import redact_secrets
from rollcall.llm.simhash import drop_near_duplicates
from rollcall.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or whose surprisal is too high for their language."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Preserves all rows and null texts."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave whole documents, cycling source weights through 1, 2 and 3 (null source last)."""
    return mix_documents(docs, assign_cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ``ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    encoded = encode_texts(docs, Vocabulary.load(), keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scan", redact_credentials),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet on shared cluster storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
