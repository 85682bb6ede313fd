"""Cluster near-duplicate embeddings with an exact similarity join in epsilon grid order.

Spark sorts the distinct vectors by grid cell and splits them into blocks, identified by the ``run`` column. It bisects
intervals of blocks top-down, several levels per step, and prunes pairs whose bounding boxes are too far apart. Each
remaining pair of blocks is a *tile*, within which ``grid_join`` continues the same recursion.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import FloatType

from rollcall.llm.batches import map_values
from rollcall.llm.components import label_components
from rollcall.llm.grid_join import (
    VectorBlock,
    epsilon,
    join_intervals,
    project,
    normalize_vectors,
)
from rollcall.llm.joins import join_lookup
from rollcall.operators.ordering import add_row_numbers
from rollcall.storage.scratch import materialize

SIMILARITY_THRESHOLD = 0.95
GRID_DIMENSIONS = 16

# Maximum number of vector elements per block. Two full blocks use 200-400 MB per task, regardless of dimensionality.
MAX_BLOCK_ELEMENTS = 2**23

# Memory overhead of each row's metadata, measured in vector elements.
_ROW_OVERHEAD_ELEMENTS = 32
# Smaller blocks would cost more to shuffle than to compare.
_SMALL_BLOCK_VECTORS = 8192
# This fraction of the axes rules out nearly all distant pairs, even for uniformly distributed vectors.
_SKETCH_FRACTION = 3 / 8
_BISECTIONS_PER_STEP = 4


def cluster_embeddings(
    df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    grid_dimensions: int = GRID_DIMENSIONS,
    run_vectors: int | None = None,
) -> DataFrame:
    """Cluster rows by cosine similarity and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``component_id`` is the minimum id in the cluster, and ``kept`` marks the rows with that id. Two rows match if the
    cosine similarity of their ``embedding`` is at least ``threshold`` in double precision, with no false negatives.
    Each task holds two blocks, sized by :func:`vectors_per_block`, and identical vectors are deduplicated first.
    Pruning efficiency depends on the variance captured by the leading ``grid_dimensions``: if the vectors are
    uniformly distributed over many dimensions, no block pair can be pruned and the cost is quadratic in their number.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing. Vectors of different
    dimensionality never match. Duplicate rows are preserved and match each other. ``kept`` is false for rows with a
    null id. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {threshold}")
    is_float32 = df.schema["embedding"].dataType.elementType == FloatType()
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    # The two hashes together identify a vector. The first also serves as a join key that can be salted.
    hash_columns = {"key": xxhash64(vector), "check": xxhash64(size(vector), vector)}
    hashed_df = df.select(
        "vec_id",
        vector.alias("vector"),
        *(when(is_valid, v).alias(k) for k, v in hash_columns.items()),
    )
    distinct_df = materialize(
        hashed_df.filter(col("key").isNotNull())
        .groupBy(*hash_columns, "vector")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "length": size("vector")})
    )

    matches_df = materialize(
        _similarity_join(distinct_df, threshold, grid_dimensions, run_vectors)
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("degree").alias("degree"))
    n_links = (zeroifnull("degree") + col("copies") - 1).alias("n_links")
    nodes_df = distinct_df.join(degrees_df, "node", "left").select(
        "node", *hash_columns, "least_id", n_links
    )
    edges_df = matches_df.filter(col("node") != col("root")).select(
        col("node").alias("high"), col("root").alias("low")
    )
    labelled_df = label_components(
        materialize(nodes_df.filter(col("n_links") > 0)), edges_df
    )

    lookup_df = labelled_df.groupBy("key").agg(
        collect_list(struct("check", "n_links", "component_id")).alias("facts")
    )
    matched_entry = get(
        F.filter("facts", lambda entry: entry["check"] == col("check")), 0
    )
    component_id = coalesce(matched_entry["component_id"], "vec_id")
    return join_lookup(hashed_df.drop("vector"), lookup_df, "key").select(
        "vec_id",
        zeroifnull(matched_entry["n_links"]).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def compute_principal_axes(
    vectors_df: DataFrame, num_axes: int | None = None
) -> np.ndarray:
    """Return the leading principal axes of the normalized ``vector`` values as matrix columns.

    Vectors are truncated or padded to the most common ``length``. Tasks aggregate second moments, so only one square
    matrix of that size is collected to the driver.
    """
    most_common = (
        vectors_df.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return np.ones((1, 1))
    width = most_common["length"]

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a constant 1 to each vector so that the last row holds their sum and count.
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.pad(
                normalize_vectors(batch["vector"], width),
                [(0, 0), (0, 1)],
                constant_values=1,
            )
            sums += augmented.T @ augmented
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], names=["entry", "value"]
        )

    partial_sums_df = vectors_df.select("vector").mapInArrow(
        sum_second_moments, "entry bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    moments = totals["value"].to_numpy().reshape(width + 1, width + 1)
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def vectors_per_block(
    vectors_df: DataFrame, width: int, run_vectors: int | None = None
) -> Column:
    """Return the block size for each row's vector ``length``: ``run_vectors``, capped by the memory limit.

    A vector is shuffled once per candidate block, so the default uses the fewest blocks that still give every core
    a tile. Vectors with fewer dimensions than the axes' ``width`` cost as much memory as vectors of that width.
    """
    if run_vectors is None:
        num_blocks = math.ceil(
            math.sqrt(2 * vectors_df.sparkSession.sparkContext.defaultParallelism)
        )
        run_vectors = max(
            _SMALL_BLOCK_VECTORS, math.ceil(vectors_df.count() / num_blocks)
        )
    max_vectors = ceil(
        MAX_BLOCK_ELEMENTS / (greatest("length", lit(width)) + _ROW_OVERHEAD_ELEMENTS)
    )
    return least(max_vectors, lit(run_vectors))


def find_candidate_block_pairs(boxes_df: DataFrame, reach: float) -> DataFrame:
    """Return block pairs ``one <= other`` of equal vector ``length`` with bounding boxes at most ``reach`` apart.

    ``boxes_df`` must be materialized and hold each block's bounds in ``low`` and ``high``.
    """
    max_block_id, dimensions = boxes_df.agg(F.max("run"), F.max(size("low"))).first()
    pairs_df = boxes_df.select(
        "length",
        lit(0).cast("bigint").alias("one"),
        lit(0).cast("bigint").alias("other"),
    )
    pairs_df = pairs_df.distinct()
    height = (max_block_id or 0).bit_length()
    while height:
        bisections = min(height, _BISECTIONS_PER_STEP)
        height -= bisections
        intervals_df = _merge_bounding_boxes(
            boxes_df.withColumn("run", shiftright("run", height)), dimensions
        )
        for side in ("one", "other"):
            first_child = shiftleft(side, bisections)
            pairs_df = pairs_df.withColumn(
                side, explode(sequence(first_child, first_child + 2**bisections - 1))
            )
            pairs_df = pairs_df.join(
                intervals_df.toDF("length", side, f"{side}_low", f"{side}_high"),
                ["length", side],
            )
        gaps_below = zip_with("one_low", "other_high", lambda low, high: low - high)
        gaps_above = zip_with("other_low", "one_high", lambda low, high: low - high)
        gaps = zip_with(
            gaps_below,
            gaps_above,
            lambda below, above: greatest(below, above, lit(0.0)),
        )
        is_candidate = (
            aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap) <= reach * reach
        )
        pairs_df = materialize(
            pairs_df.filter((col("one") <= col("other")) & is_candidate).select(
                "length", "one", "other"
            )
        )
    return pairs_df


def _merge_bounding_boxes(boxes_df: DataFrame, dimensions: int) -> DataFrame:
    """Merge bounding boxes into one per ``length`` and ``run``."""
    return boxes_df.groupBy("length", "run").agg(
        array(*(F.min(col("low")[axis]) for axis in range(dimensions))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(dimensions))).alias("high"),
    )


def _similarity_join(
    distinct_df: DataFrame,
    threshold: float,
    grid_dimensions: int,
    run_vectors: int | None,
) -> DataFrame:
    """Return one row per tile and matched ``node``, with its ``degree`` and component ``root`` within that tile."""
    all_axes = compute_principal_axes(distinct_df)
    max_distance = epsilon(threshold)
    grid_axes = all_axes[:, :grid_dimensions]
    sketch_axes = all_axes[
        :, : max(grid_dimensions, math.ceil(_SKETCH_FRACTION * len(all_axes)))
    ]

    def assign_grid_cells(vectors: pa.Array) -> list[pa.Array]:
        coordinates = project(vectors, grid_axes).ravel()
        offsets = np.arange(len(vectors) + 1) * grid_axes.shape[1]
        cells = np.floor(coordinates / max_distance).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, coordinates),
            pa.ListArray.from_arrays(offsets, cells),
        ]

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        left_size = int(
            np.count_nonzero(tile["run"].to_numpy() == tile["one"][0].as_py())
        )
        left = range(left_size)
        right = range(left_size, tile.num_rows)
        block = VectorBlock(tile["vector"].combine_chunks(), sketch_axes)
        nodes = tile["node"].to_numpy()
        degrees, roots = join_intervals(
            block, left, right or left, tile["copies"].to_numpy(), threshold
        )
        return pa.table(
            {"node": nodes, "degree": degrees, "root": nodes[roots]}
        ).filter(degrees > 0)

    payload_columns = ["node", "copies", "length", "vector"]
    projected_df = map_values(
        distinct_df,
        col("vector"),
        assign_grid_cells,
        "point array<double>, cell array<int>",
        payload_columns,
    )
    blocks_df = add_row_numbers(projected_df, "length", ["cell", "node"], "place")
    blocks_df = blocks_df.withColumn(
        "run",
        call_function(
            "div",
            col("place"),
            vectors_per_block(distinct_df, len(grid_axes), run_vectors),
        ),
    )
    boxes_df = materialize(
        _merge_bounding_boxes(
            blocks_df.withColumns({"low": col("point"), "high": col("point")}),
            grid_axes.shape[1],
        )
    )
    tiles_df = find_candidate_block_pairs(boxes_df, max_distance).withColumn(
        "run", explode(array_distinct(array("one", "other")))
    )
    return (
        blocks_df.select(*payload_columns, "place", "run")
        .join(tiles_df, ["length", "run"])
        .groupBy("length", "one", "other")
        .applyInArrow(join_tile, "node bigint, degree bigint, root bigint")
    )
