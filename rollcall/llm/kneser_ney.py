"""Interpolated modified Kneser-Ney byte n-gram model (Chen and Goodman, 1998), trained and applied with joins.

Byte-level modelling needs no tokenizer for any script and has no out-of-vocabulary words. Each n-gram is packed into
an integer with nine bits per symbol and the predicted symbol in the lowest bits, so keys never collide. ``BOUNDARY``
pads the start of a text and is predicted as its end-of-text symbol.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollcall.llm.batches import (
    chunk_slices,
    map_values,
    quoted_col,
    lengths_to_offsets,
    ensure_min_parallelism,
    utf8_bytes,
)
from rollcall.storage.scratch import materialize

BOUNDARY = 256
SYMBOLS = 257
SYMBOL_BITS = 9

BLOCK_BYTES = 16 * 2**20
ENTRIES_PER_SHARD = 2**14

# Per-row overhead used when sizing blocks, so that short and empty texts also count towards the block size.
_ROW_BYTES = 64
_MAX_PENDING_COUNTS = 3_000_000
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class KneserNeyModel:
    """``P(symbol | context) = share + backoff * P(symbol | context without its first symbol)``.

    ``entries`` is a materialized DataFrame with one row per observed ``gram`` of length ``n``, holding its discounted
    probability (``share``) and its context's ``backoff`` weight. It stays distributed; only the fixed 257 x 257
    ``bigram_probabilities`` matrix is sent to every task.
    """

    order: int
    entries: DataFrame
    bigram_probabilities: np.ndarray


def train_kneser_ney(
    docs: DataFrame, order: int = 5, *, text_column: str = "text"
) -> KneserNeyModel:
    """Train the model on the full text of every row, treating null as empty. Empty input gives a uniform model.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct preceding symbols.
    """
    if not 3 <= order <= 7:
        raise ValueError(f"The order must be from 3 to 7, not {order}")
    texts_df = ensure_min_parallelism(
        docs.select(utf8_bytes(text_column).alias("text"))
    )
    partial_df = texts_df.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "gram bigint, count bigint"
    )
    level_df = materialize(
        partial_df.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    counts_df = level_df.withColumn("n", lit(order))
    for n in range(order - 1, 0, -1):
        level_df = level_df.groupBy(_last_symbols(col("gram"), n).alias("gram")).count()
        counts_df = counts_df.unionByName(level_df.withColumn("n", lit(n)))
    counts_df = materialize(counts_df)

    count = col("count")
    count_of_counts = (
        counts_df.where(count <= 4).groupBy("n", count.alias("times")).count().collect()
    )
    discounts = [
        _estimate_discounts(
            {freq: num_grams for n, freq, num_grams in count_of_counts if n == i + 1}
        )
        for i in range(order)
    ]
    discount = lit(discounts)[col("n") - 1][least(count, lit(3)) - 1]
    # Window partitions stay small: each context has at most one row per symbol.
    context_window = Window.partitionBy("n", shiftright("gram", SYMBOL_BITS))
    total = F.sum(count).over(context_window)
    discounted_prob = (count - discount) / total
    backoff = F.sum(discount).over(context_window) / total
    entries_df = materialize(
        counts_df.select(
            "n", "gram", discounted_prob.alias("share"), backoff.alias("backoff")
        )
    )

    bigrams = (np.arange(SYMBOLS)[:, None] << SYMBOL_BITS | np.arange(SYMBOLS)).ravel()
    bigram_index = _NgramIndex(entries_df.where(col("n") <= 2).toArrow())
    return KneserNeyModel(
        order,
        entries_df,
        bigram_index.interpolate(bigrams, 1 / SYMBOLS).reshape(SYMBOLS, SYMBOLS),
    )


def score_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns with the ``n_bytes`` and per-symbol ``perplexity`` of each full text.

    Null text is treated as empty.

    Joining on every n-gram occurrence would shuffle many times the corpus size. Instead, the compressed texts are
    hash-partitioned into blocks, and each block requests each of its distinct n-grams once. Requests are joined with
    the model shards, and the responses are joined back to the block, which reads its shuffle output a second time.

    The model is sharded by the last two context symbols, so an n-gram's backoff entries are all in one shard (Brants
    et al., 2007). A task holds one block or one shard in memory, and neither grows with the corpus.
    """
    order = model.order
    bigram_probabilities = model.bigram_probabilities
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    total_bytes = (
        docs.agg(F.sum(octet_length(utf8_bytes(text_column)) + _ROW_BYTES)).first()[0]
        or 0
    )
    block_count = max(parallelism, math.ceil(total_bytes / block_bytes))
    shard_count = max(parallelism, math.ceil(model.entries.count() / ENTRIES_PER_SHARD))

    def build_requests(block: pa.Table) -> pa.Table:
        grams = np.sort(_distinct(grams for grams, _ in _block_ngrams(block, order)))
        shard_ids = _shard_id(grams >> SYMBOL_BITS, shard_count)
        sort_indices = np.argsort(shard_ids, kind="stable")
        shards, shard_starts = np.unique(shard_ids[sort_indices], return_index=True)
        packed_grams = [
            _pack_sorted(part)
            for part in np.split(grams[sort_indices], shard_starts[1:])
        ]
        return pa.table(
            {
                "shard": shards,
                "block": pa.repeat(block["block"][0], len(shards)),
                "grams": packed_grams,
            }
        )

    def lookup_log_probs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for row in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            shard = row["shard"][0].as_py()
            if row["entries"][0].is_valid:
                shard_cache = {
                    shard: _NgramIndex(
                        pa.Table.from_struct_array(row["entries"].flatten())
                    )
                }
                continue
            grams = _unpack_sorted(row["grams"][0].as_py())
            probs = bigram_probabilities[
                _last_symbols(grams >> SYMBOL_BITS, 1), _last_symbols(grams, 1)
            ]
            if shard in shard_cache:
                probs = shard_cache[shard].interpolate(grams, probs)
            yield row.select(["block", "grams"]).append_column(
                "logs", [np.log(probs).astype(np.float32).tobytes()]
            )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        gram_index = pd.Index(
            np.concatenate(
                [_unpack_sorted(grams) for grams in responses["grams"].to_pylist()]
            )
        )
        log_probs = np.frombuffer(
            b"".join(responses["logs"].to_pylist()), np.float32
        ).astype(np.float64)
        means = []
        for grams, offsets in _block_ngrams(block, order):
            indices = gram_index.get_indexer(grams)
            if indices.min() < 0:
                raise ValueError(
                    "The texts changed between two readings; store them before scoring"
                )
            means.append(
                np.add.reduceat(log_probs[indices], offsets[:-1]) / np.diff(offsets)
            )
        return block.select(["carried", "n_bytes"]).append_column(
            "perplexity", [np.exp(-np.concatenate(means))]
        )

    keep_cols = [name for name in keep if name.lower() not in ("n_bytes", "perplexity")]
    input_df = docs.select(
        struct(*map(quoted_col, keep_cols)).alias("carried"),
        utf8_bytes(text_column).alias("text"),
    )
    blocks_df = assign_blocks(input_df, block_count).repartition("block")
    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, "shard bigint, block bigint, grams binary"
    )
    shards_df = (
        model.entries.where(col("n") > 2)
        .groupBy(_shard_id(shiftright("gram", SYMBOL_BITS), shard_count).alias("shard"))
        .agg(collect_list(struct(*model.entries.columns)).alias("entries"))
    )
    # Manual sort-merge join: each shard is sent to Python once, ahead of its requests, instead of once per request.
    responses_df = (
        shards_df.unionByName(requests_df, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", col("block").asc_nulls_first())
        .mapInArrow(lookup_log_probs, "block bigint, grams binary, logs binary")
    )
    schema = StructType(
        [
            input_df.schema["carried"],
            *StructType.fromDDL("n_bytes bigint, perplexity double"),
        ]
    )
    scores_df = (
        blocks_df.groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scores_df.select("carried.*", "n_bytes", "perplexity")


def assign_blocks(df: DataFrame, block_count: int) -> DataFrame:
    """Compress each ``text`` and assign it to a block, returning ``carried``, ``n_bytes``, ``packed`` and ``block``.

    The row hash is salted with the input partition ID, so each block receives a row's exact duplicates from only a
    few partitions. Unlike a random salt, this is deterministic across task retries.
    """
    compressed_df = map_values(
        df, col("text"), _compress, "n_bytes bigint, packed binary", ["carried"]
    )
    hash_bucket = pmod(xxhash64("carried", "packed"), lit(block_count))
    return compressed_df.withColumn(
        "block", (hash_bucket + spark_partition_id()) % block_count
    )


def ngrams(texts: Sequence[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text symbol, and the offsets delimiting each text's n-grams."""
    byte_offsets = lengths_to_offsets([len(text) for text in texts])
    offsets = byte_offsets + np.arange(len(byte_offsets))
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16)
    symbols = np.insert(data, byte_offsets[1:], BOUNDARY)
    lags = [symbols]
    for _ in range(order - 1):
        lags.append(np.roll(lags[-1], 1))
        lags[-1][offsets[:-1]] = BOUNDARY
    grams = lags.pop().astype(np.int64)
    for lagged_symbols in reversed(lags):
        grams <<= SYMBOL_BITS
        grams |= lagged_symbols
    return grams, offsets


class _NgramIndex:
    """A subset of the model's entries, indexed by n-gram and by context."""

    def __init__(self, table: pa.Table) -> None:
        self._orders = []
        for n, rows in table.to_pandas().groupby("n"):
            contexts, first_idx = np.unique(
                rows["gram"].to_numpy() >> SYMBOL_BITS, return_index=True
            )
            # Missing keys map to index -1, so append defaults: probability 0 for n-grams, backoff 1 for contexts.
            probs = np.append(rows["share"], 0.0)
            backoffs = np.append(rows["backoff"].to_numpy()[first_idx], 1.0)
            self._orders.append(
                (int(n), pd.Index(rows["gram"]), probs, pd.Index(contexts), backoffs)
            )

    def interpolate(
        self, grams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Interpolate the indexed orders with ``lower_order_probs`` to get each n-gram's last-symbol probability."""
        probs = np.broadcast_to(lower_order_probs, grams.shape)
        for n, gram_index, discounted_probs, context_index, backoffs in self._orders:
            suffixes = _last_symbols(grams, n)
            backoff = backoffs[context_index.get_indexer(suffixes >> SYMBOL_BITS)]
            probs = discounted_probs[gram_index.get_indexer(suffixes)] + backoff * probs
        return probs


def _estimate_discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if len(count_of_counts) < 4:
        return _FALLBACK_DISCOUNTS
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = [
        k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
        for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _last_symbols(grams: Column | np.ndarray, n: int) -> Column | np.ndarray:
    mask = 2 ** (SYMBOL_BITS * n) - 1
    return grams & mask if isinstance(grams, np.ndarray) else grams.bitwiseAND(mask)


def _shard_id(contexts: Column | np.ndarray, shard_count: int) -> Column | np.ndarray:
    """Map contexts to shards with a multiplicative hash. Plain arithmetic gives the same result in Spark and NumPy."""
    return _last_symbols(contexts, 2) * 2_654_435_761 % 4_294_967_291 % shard_count


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing partial counts to bound memory use."""

    def merge_counts(parts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_struct_array(pa.chunked_array(parts)).group_by(
            "values", use_threads=False
        )
        return (
            grouped.aggregate([("counts", "sum")])
            .rename_columns(["gram", "count"])
            .to_batches()
        )

    pending = []
    for texts in (batch["text"] for batch in batches):
        for chunk in chunk_slices(pc.binary_length(texts).to_numpy()):
            pending.append(pc.value_counts(ngrams(texts[chunk].to_pylist(), order)[0]))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)


def _distinct(chunks: Iterable[np.ndarray]) -> np.ndarray:
    return pd.unique(np.concatenate([pd.unique(chunk) for chunk in chunks]))


def _compress(texts: pa.Array) -> list:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        pc.binary_length(texts).to_numpy(),
        [compressor.compress(text) for text in texts.to_pylist()],
    ]


def _block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    for chunk in chunk_slices(block["n_bytes"].to_numpy()):
        yield ngrams(
            [
                decompressor.decompress(packed)
                for packed in block["packed"][chunk].to_pylist()
            ],
            order,
        )


def _pack_sorted(grams: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(grams, prepend=0).tobytes(), 1)


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64))
