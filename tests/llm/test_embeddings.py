"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm.embeddings import (
    MAX_BLOCK_ELEMENTS,
    find_candidate_block_pairs,
    cluster_embeddings,
    compute_principal_axes,
    vectors_per_block,
)
from rollcall.llm.grid_join import (
    VectorBlock,
    find_candidate_interval_pairs,
    epsilon,
    join_intervals,
)
from rollcall.llm.queries import embedding_groups, read_table
from tests.llm.corpora import (
    connected_component_ids,
    sorted_rows,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def generate_clustered_vectors(count, dimensions, noise_std):
    """Generate clusters wide enough that many pairs fall just above or below the similarity threshold."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(count // 10, dimensions))
    vectors = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, noise_std, (count, dimensions)
    )
    return (vectors * rng.uniform(0.1, 9, (count, 1))).astype(np.float32)


def cosine_adjacency_matrix(vectors, threshold=0.95):
    vectors = np.array(vectors, np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    return (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )


def reference_groups(ids, vectors, threshold=0.95):
    adjacency = cosine_adjacency_matrix(vectors, threshold)
    group_ids = connected_component_ids(ids, zip(*np.nonzero(adjacency)))
    return sorted(
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in zip(ids, adjacency.sum(axis=1), group_ids)
    )


@pytest.mark.parametrize(
    ("dimensions", "threshold", "run_vectors"), [(3, 0.999, 20), (64, 0.95, 300)]
)
def test_degrees_and_groups_match_brute_force(
    spark, dimensions, threshold, run_vectors
):
    vectors = generate_clustered_vectors(900, dimensions, 0.24).tolist()
    vectors += vectors[:1] * 450
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    actual = cluster_embeddings(
        table(spark, zip(ids, vectors), VECTOR_SCHEMA),
        threshold,
        run_vectors=run_vectors,
    )
    assert sorted_rows(actual) == reference_groups(ids, vectors, threshold)


def test_prunes_distant_intervals_without_losing_edges():
    angles = np.linspace(0, 2 * np.pi, 1024, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    block = VectorBlock(pa.array(circle.tolist()), np.eye(2))
    full_range = range(1024)
    assert (
        len(
            list(
                find_candidate_interval_pairs(
                    block, full_range, full_range, epsilon(0.95), leaf=16
                )
            )
        )
        < 64 * 65 / 2 / 5
    )
    degrees, roots = join_intervals(
        block, full_range, full_range, np.ones(1024, np.int64), 0.95, leaf=16
    )
    assert degrees.tolist() == cosine_adjacency_matrix(circle).sum(axis=1).tolist()
    assert not roots.any()


@pytest.mark.parametrize("axis_count", [1, 6, 16])
def test_sketches_preserve_all_edges_for_any_axis_count(axis_count):
    vectors = generate_clustered_vectors(600, 16, 0.24)
    full_range = range(600)
    axes = np.linalg.qr(np.random.default_rng(0).normal(size=(16, axis_count))).Q
    degrees, roots = join_intervals(
        VectorBlock(pa.array(vectors.tolist()), axes),
        full_range,
        full_range,
        np.ones(600, int),
        0.95,
        32,
    )
    assert list(zip(degrees, roots)) == [
        row[1:3] for row in reference_groups(full_range, vectors)
    ]


def test_block_size_scales_with_table_up_to_memory_limit(spark):
    vectors = spark.range(3_000_000).selectExpr(
        "element_at(array(2, 64, 4096), int(id % 3) + 1) AS length"
    )
    block_sizes = dict(
        vectors.select("length", vectors_per_block(vectors, width=64)).take(3)
    )
    assert block_sizes[2] == block_sizes[64]
    assert all(
        MAX_BLOCK_ELEMENTS / 2 < length * block_sizes[length] <= MAX_BLOCK_ELEMENTS
        for length in (64, 4096)
    )


def test_prunes_distant_block_pairs(spark):
    schema = "length int, run bigint, low array<double>, high array<double>"
    bounding_boxes = table(
        spark,
        [(1, block_id, [float(block_id)], [block_id + 0.5]) for block_id in range(300)],
        schema,
    )
    expected = [
        (1, left, right)
        for left in range(300)
        for right in (left, left + 1)
        if right < 300
    ]
    assert (
        sorted_rows(find_candidate_block_pairs(bounding_boxes, reach=0.5)) == expected
    )


def test_first_principal_axis_has_highest_variance(spark):
    rows = [
        (3, [9.0, sign * 3.0, noise]) for sign in (1, -1) for noise in (0.1, -0.1)
    ] + [(1, [1.0])]
    axes = compute_principal_axes(
        table(spark, rows, "length int, vector array<double>"), 2
    )
    assert np.abs(axes[:, 0]) == pytest.approx([0, 1, 0], abs=1e-9)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    isolated_rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 4.0, 0.0]),
        (21, [-3.0, -4.0]),
        (22, [1.0] * 5000),
    ]
    clustered_rows = [
        (30, [3.0, 4.0]),
        (30, [3.0, 4.0]),
        (31, [3e300, 4e300]),
        (32, [3e-300, 4e-300]),
        (None, [6.0, 8.0]),
    ]
    df = with_conflicting_columns(
        table(
            spark,
            isolated_rows + clustered_rows,
            "vec_id bigint, embedding array<double>",
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in isolated_rows] + [
        (vec_id, 4, 30, vec_id == 30) for vec_id, _ in clustered_rows
    ]
    assert sorted_rows(cluster_embeddings(df)) == sorted_rows(expected)
    assert cluster_embeddings(table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_cosine_threshold_is_inclusive_and_exact():
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [1.0, 1.0, 1.0, 1.0],
        [1.0, -1.0, -1.0, -1.000000001],
    ]
    degrees, _ = join_intervals(
        VectorBlock(pa.array(vectors), np.eye(4)),
        range(3),
        range(3),
        np.ones(3, np.int64),
        0.5,
    )
    assert degrees.tolist() == [1, 1, 0]


def test_embedding_groups_query_matches_brute_force(spark, small):
    ids, vectors = zip(
        *read_table(spark, small, "embeddings").select("vec_id", "embedding").collect()
    )
    assert sorted_rows(embedding_groups(spark, small)) == reference_groups(ids, vectors)
