"""Mix sources to target weights in an evenly interleaved order, using only DataFrame functions.

Each source's documents are shuffled into a single word stream, which is repeated until it reaches the source's target
and split into fixed-size blocks. Schedule slot ``i`` maps to the point ``i`` times the golden ratio, modulo 1, and is
assigned to the source whose cumulative weight range contains that point. A source's ``k``-th slot gets its ``k``-th
block. This low-discrepancy sequence keeps each source within a few blocks of its share over any range of slots.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.stats import sum_if
from rollcall.llm.batches import quoted_col, text_or_empty
from rollcall.llm.joins import join_lookup, select_one_row_per_key, row_key
from rollcall.operators.ordering import add_row_numbers
from rollcall.operators.skew import salted_join
from rollcall.storage.scratch import materialize

# Fractional part of the golden ratio, stored as a decimal to avoid losing precision at large slot numbers.
_GOLDEN_FRACTION = Decimal("0.618033988749894848")

# Duplicates of a row are shuffled individually up to this count; beyond it they are grouped into this many bundles.
MAX_BUNDLES = 100_000

_ROWS_PER_SLICE = 100_000
_BLOCKS_PER_CELL = 256


@dataclass(frozen=True)
class MixOptions:
    """Mix settings: the target size is ``share`` times the corpus word count, capped at ``max_epochs`` per document."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A mixing plan, consisting of the input documents and their block schedule.

    ``documents`` has every input row: a unique ``row_no``, ``doc_id``, ``size``, ``source_size`` and ``target``.

    ``pieces`` is the schedule. Each row places ``words`` words of a document, starting at ``first_word``, at word
    offset ``position`` of the block in ``slot``, for the given ``epoch``. All indices are zero-based. ``key`` is a
    hash of the document's id, source and text, and ``repeated`` flags rows that are duplicates on those columns.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document with its number of words ``taken`` across all epochs and its ``first_slot``."""
        usage_df = self.pieces.groupBy("row_no").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(usage_df, "row_no", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "first_slot",
        )


def count_words(text: Column) -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(
        lit(0).alias("all"), col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    numbered = add_row_numbers(sources, "all", ["unnamed", "source"], "source_no")
    return numbered.select(
        "source", lit(list(cycle))[col("source_no") % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> Mix:
    """Schedule the words of ``docs`` so that each ``source`` meets its target, rounded to a whole word.

    Targets are proportional to each source's ``weight`` and capped at ``max_epochs`` times its size; the excess is
    redistributed to the other sources by weight. Texts are read once and never shuffled, and no task sorts an entire
    source. The result is deterministic for the same rows and ``seed``, regardless of partitioning.

    Null and empty texts have size 0, and long texts span multiple blocks. A null source is treated as its own source.
    Sources without a positive weight get no words, and multiple weights for a source are summed. Every row is a
    separate document, including duplicate rows and rows with duplicate or null ids. Columns other than ``doc_id``,
    ``text`` and ``source`` are ignored, and empty input produces empty output.
    """
    if options.share < 0 or options.max_epochs < 1 or options.block_words < 1:
        raise ValueError(
            "The share must not be negative, and there must be at least one epoch and one word per block"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct("source").alias("source")
    doc_stats = docs.select(
        "doc_id",
        source,
        row_key("source"),
        count_words(text_or_empty("text")).alias("size"),
    )
    sizes = materialize(
        doc_stats.groupBy(*doc_stats.columns).agg(count("*").alias("copies"))
    )
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy(source)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(
        F.sum(col("size") * col("copies")).alias("source_size")
    )
    sources = _allocate_targets(
        materialize(sources.join(weights, "source", "left").fillna({"weight": 0})),
        options,
    )

    documents = materialize(_shuffle_documents(sizes, sources, options.seed))
    pieces = _split_into_blocks(documents, options.block_words).join(
        _schedule_blocks(sources, options.block_words), ["source", "block"]
    )
    document_columns = ["source.source", "row_no", "doc_id", "key", "repeated", "size"]
    return Mix(
        documents.select(
            "row_no", "doc_id", "source.source", "size", "source_size", "target"
        ),
        pieces.select(
            "slot", "position", *document_columns, "epoch", "first_word", "words"
        ),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return whole documents with all their columns in :func:`plan_mix` order, one row per document and epoch.

    Each document is placed where its middle word is scheduled, so every source is within half a document of its
    target. Documents with no words are dropped. Duplicates on id, source and text share one representative row.
    """
    midpoint = floor(col("size") / 2) - col("first_word")
    position = (col("slot") * options.block_words + col("position")).alias("place")
    midpoint_pieces = plan_mix(docs, weights, options).pieces.filter(
        (midpoint >= 0) & (midpoint < col("words"))
    )
    positions = materialize(
        midpoint_pieces.select("key", "repeated", "doc_id", position)
    )
    rows = docs.select(
        row_key("source"), struct(*map(quoted_col, docs.columns)).alias("document")
    )

    # A unique row has at most one position per epoch, which bounds the collected list.
    position_list = collect_list(struct("doc_id", "place")).alias("places")
    unique = positions.filter(~col("repeated"))
    duplicates = positions.filter("repeated")
    joined = join_lookup(rows, unique.groupBy("key").agg(position_list), "key").select(
        "document", inline("places")
    )
    if not duplicates.isEmpty():
        representatives = materialize(
            select_one_row_per_key(docs, row_key("source"), duplicates)
        )
        joined = joined.union(
            salted_join(duplicates, representatives, "key").select(joined.columns)
        )
    # Also match on id: with billions of rows, a few hash keys collide.
    return (
        joined.filter(col("doc_id").eqNullSafe(col("document.doc_id")))
        .orderBy("place")
        .select("document.*")
    )


def _shuffle_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Explode ``copies`` into rows with a ``row_no``, an ``offset`` in the shuffled stream and the source's columns."""
    size, copies = col("size"), col("copies")
    num_bundles = least(copies, lit(MAX_BUNDLES))
    num_slices = _slice_count(sizes, sizes.agg(F.sum(num_bundles)).first()[0] or 0)
    shuffled = (
        sizes.withColumn("repeated", copies > 1)
        .withColumn("bundle", explode(sequence(lit(0), num_bundles - 1)))
        .withColumn("copies", _integer_divide(copies + col("bundle"), num_bundles))
        .withColumn("luck", xxhash64("key", "bundle", lit(seed)))
        .withColumn("slice", floor(col("luck") / 2.0**64 * num_slices))
    )
    return (
        _with_offset(
            shuffled,
            ["source"],
            ["luck", "doc_id", "key", "bundle"],
            size * copies,
            details=sources,
        )
        .withColumn("copy", explode(sequence(lit(0), copies - 1)))
        .withColumns(
            {
                "offset": col("offset") + col("copy") * size,
                "row_no": monotonically_increasing_id(),
            }
        )
        .drop("bundle", "copies", "copy", "luck", "slice")
    )


def _allocate_targets(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Add ``target`` and ``quota`` by water-filling: raise the words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = col("source_size") * options.max_epochs
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        num_capped, capped_words, uncapped_weight, total_words = sources.agg(
            count_if(is_capped),
            sum_if(is_capped, cap),
            sum_if(~is_capped, weight),
            F.sum("source_size"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        level = max(
            level, (options.share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
    target = least(cap.cast("double"), level * weight)
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        floor(target + 0.5).alias("quota"),
    )


def _slice_count(df: DataFrame, row_count: int) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(row_count / _ROWS_PER_SLICE))


def _with_offset(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    size: Column,
    details: DataFrame | None = None,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per group, ordered by ``slice`` and then ``order_by``.

    Joins the per-group ``details`` if given. A task sorts only one slice of a group, or one total per slice.
    ``df`` is read twice.
    """
    totals = df.groupBy(*group_by, "slice").agg(F.sum(size).alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("slice")
    ) - col("total")
    slice_offsets = totals.select(*group_by, "slice", preceding_total.alias("offset"))
    if details is not None:
        slice_offsets = slice_offsets.join(details, list(group_by))
    slice_window = (
        Window.partitionBy(*group_by, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("offset") + F.sum(size).over(slice_window) - size
    return df.join(slice_offsets, [*group_by, "slice"]).withColumn("offset", offset)


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries into one row per document, epoch and block, up to the source's quota."""
    offset = col("offset")
    size = col("size")
    quota = col("quota")
    begin = col("begin")
    end = col("end")
    block_begin = col("block") * block_words
    piece_begin = greatest(begin, block_begin)
    piece_end = least(end, block_begin + block_words)
    return (
        documents.filter((size > 0) & (offset < quota))
        .withColumn(
            "epoch",
            explode(
                sequence(
                    lit(0), _integer_divide(quota - offset - 1, col("source_size"))
                )
            ),
        )
        .withColumn("begin", offset + col("epoch") * col("source_size"))
        .withColumn("end", least(begin + size, quota))
        .withColumn(
            "block",
            explode(
                sequence(
                    _integer_divide(begin, block_words),
                    _integer_divide(end - 1, block_words),
                )
            ),
        )
        .withColumns(
            {
                "position": piece_begin - block_begin,
                "first_word": piece_begin - begin,
                "words": piece_end - piece_begin,
            }
        )
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``source`` to each ``slot``, with the slot's rank within that source as ``block``.

    Every gap between ``n`` golden ratio points is smaller than ``2 / n``, so twice as many slots as blocks guarantees
    enough slots for every source. Nearly all blocks fall in the first half, and unused slots stay empty.
    """
    spark = sources.sparkSession
    blocks = col("blocks")
    start = col("offset")
    block_counts = sources.filter(col("quota") > 0).select(
        lit(0).alias("all"),
        shiftright(xxhash64("source"), 54).alias("slice"),
        "source",
        (_integer_divide(col("quota") - 1, block_words) + 1).alias("blocks"),
    )
    total_blocks = block_counts.agg(F.sum(blocks)).first()[0] or 0
    # Binning into cells turns the range join into an equi-join and spreads a large source over many join keys.
    cells = sequence(
        _integer_divide(start, _BLOCKS_PER_CELL),
        _integer_divide(start + blocks - 1, _BLOCKS_PER_CELL),
    )
    source_ranges = _with_offset(block_counts, ["all"], ["source"], blocks).withColumn(
        "cell", explode(cells)
    )

    fraction = col("slot").cast("decimal(19,0)") * lit(_GOLDEN_FRACTION) % 1
    point = floor(
        fraction.cast("decimal(18,18)") * lit(total_blocks).cast("decimal(19,0)")
    ).cast("bigint")
    slots_per_slice = 2 * total_blocks // _slice_count(sources, 2 * total_blocks) + 1
    slots = (
        spark.range(2 * total_blocks)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", _integer_divide(col("point"), _BLOCKS_PER_CELL))
        .join(source_ranges, "cell")
        .filter(col("point").between(start, start + blocks - 1))
        .select(
            "source",
            "slot",
            _integer_divide(col("slot"), slots_per_slice).alias("slice"),
        )
    )
    ranked = _with_offset(materialize(slots), ["source"], ["slot"], lit(1))
    return ranked.select("slot", "source", col("offset").alias("block"))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
