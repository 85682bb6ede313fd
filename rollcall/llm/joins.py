"""Join narrow lookup tables to wide rows, broadcasting to avoid a shuffle when the lookup's row count allows it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    min_by,
    struct,
    xxhash64,
)

from rollcall.llm.batches import quoted_col, text_or_empty
from rollcall.operators.skew import salted_join
from rollcall.storage.scratch import materialize

# Lookup tables hold a few numeric values per row, so this limit corresponds to 15-150 MB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small. Larger tables are shuffled."""
    lookup_df = materialize(lookup_df)
    return (
        broadcast(lookup_df) if lookup_df.count() <= MAX_BROADCAST_ROWS else lookup_df
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on a possibly skewed integer ``key``, broadcasting a small lookup and salting the join otherwise."""
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, "left")


def row_key(*columns: str) -> Column:
    """Hash ``doc_id``, ``columns`` and the text into a ``key`` that distinguishes rows with duplicate or null IDs."""
    return xxhash64("doc_id", *columns, text_or_empty("text")).alias("key")


def exclude_listed_rows(
    docs: DataFrame, key: Column, listed_df: DataFrame
) -> DataFrame:
    """Drop rows whose ``doc_id`` and :func:`row_key` appear in ``listed_df``. The ID comparison is null-safe."""
    return (
        _mark_listed(docs, key, listed_df).filter(~col("listed")).select("document.*")
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, listed_df: DataFrame
) -> DataFrame:
    """Deterministically select one row, as a ``document`` struct, per ``doc_id`` and ``key`` in ``listed_df``."""
    selected_doc = min_by("document", xxhash64(col("document").cast("string"))).alias(
        "document"
    )
    matched_df = _mark_listed(docs, key, listed_df).filter("listed")
    return (
        matched_df.groupBy("key", "document.doc_id")
        .agg(selected_doc)
        .select("key", "document")
    )


def _mark_listed(docs: DataFrame, key: Column, listed_df: DataFrame) -> DataFrame:
    """Flag rows that appear in ``listed_df``. Hash keys collide across billions of rows, so IDs are compared too."""
    keyed_df = docs.select(
        key, struct(*map(quoted_col, docs.columns)).alias("document")
    )
    ids_df = listed_df.groupBy("key").agg(collect_set(struct("doc_id")).alias("ids"))
    is_listed = array_contains("ids", struct(col("document.doc_id").alias("doc_id")))
    return join_lookup(keyed_df, ids_df, "key").withColumn(
        "listed", is_listed.eqNullSafe(True)
    )
