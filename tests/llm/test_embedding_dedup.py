"""Test multi-index near-duplicate search against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from lanewright.llm import queries
from lanewright.llm.embedding_dedup import (
    VECTORS_PER_TILE,
    measure_recall,
    find_near_duplicate_vectors,
)
from lanewright.llm.multi_index import MultiIndex
from lanewright.llm.vectors import normalize_rows
from tests.llm.support import components, embeddings, with_conflicting_columns
from tests.support import collect_sorted_rows, settings


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_nearest_cells_are_ordered_by_distance():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((300, 7)))
    index = MultiIndex.fit(vectors, centroids=5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    assert np.array_equal(
        index.nearest_cells(vectors, 25),
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(),
    )


def test_recall_holds_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base,
            3 * rotate_vectors(base[:1000], 0.9501, rng),
            rotate_vectors(base[1000:], 0.9499, rng),
        ]
    )
    embeddings_df = embeddings(spark, vectors.tolist())
    result_df = find_near_duplicate_vectors(embeddings_df, cell_rows=16)
    actual_counts = np.array(collect_sorted_rows(result_df))[:, 1]
    true_counts = brute_force_adjacency(vectors).sum(axis=1)
    assert (actual_counts <= true_counts).all()
    assert measure_recall(embeddings_df, result_df) == pytest.approx(
        actual_counts.sum() / true_counts.sum()
    )
    assert actual_counts.sum() / true_counts.sum() > 0.95


def test_counts_are_exact_for_dense_cluster_spanning_many_tiles(spark):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((200, 16)))
    cluster = rotate_vectors(np.repeat(base[:1], 150, axis=0), 0.97, rng)
    vectors = rng.permutation(
        np.vstack([base, cluster, np.repeat(cluster[:2], 60, axis=0)])
    )
    adjacency = brute_force_adjacency(vectors)
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    with settings(spark, {VECTORS_PER_TILE.key: "10"}):
        result_df = find_near_duplicate_vectors(
            embeddings(spark, vectors.tolist()), recall=1, cell_rows=100
        )
    assert collect_sorted_rows(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    vectors = [
        *invalid_vectors,
        [1e300, 0.0],
        [1e-300],
        [0.0, 1.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [1.0, 0.0],
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, vectors, [*range(9), 9, 9, 10, None])
    )
    assert collect_sorted_rows(find_near_duplicate_vectors(embeddings_df)) == [
        *((n, 0, n, True) for n in range(7)),
        (7, 1, 7, True),
        (8, 1, 7, False),
        *[(9, 1, 9, True)] * 2,
        (10, 0, 10, True),
        (None, 0, None, True),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings_df.where("vec_id = 8"))
    ) == [(8, 0, 8, True)]
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).isEmpty()


def test_job_returns_one_row_per_vector(spark, small_dir):
    embeddings_df = queries.read_corpus_table(spark, small_dir, "embeddings")
    result_df = queries.near_duplicate_embeddings(spark, small_dir)
    assert collect_sorted_rows(result_df, "vec_id") == collect_sorted_rows(
        embeddings_df, "vec_id"
    )
    assert measure_recall(embeddings_df, result_df) >= 0.9
