"""Tests for threshold-algorithm top-k search against a brute-force reference."""

import numpy as np
import pytest

from lanewright.llm import queries
from lanewright.llm.top_k import BLOCK_COMPONENTS, SortedLists, quantize, top_k_search
from tests.llm.support import (
    assert_matches_sql_file,
    embeddings,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in enumerate(vectors)
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "kind", "block_rows"),
    [
        (2, "bigint", 40),
        (300, "int", 10_000),
        (10**9, "bigint", 150),
        (9, "double", 90),
    ],
)
def test_matches_brute_force_and_breaks_ties_by_id(spark, largest, kind, block_rows):
    vectors = (
        np.random.default_rng(1).integers(-largest, largest + 1, (400, 4)).tolist()
    )
    df = embeddings(spark, vectors, kind=kind)
    with settings(spark, {BLOCK_COMPONENTS.key: str(64 * block_rows)}):
        result = top_k_search(df.where("vec_id % 5 = 0"), df, k=7)
    assert collect_sorted_rows(result) == brute_force_top_k(
        vectors, range(0, 400, 5), 7
    )


def test_search_terminates_early_when_bound_allows():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((20_000, 4)) * rng.lognormal(size=(20_000, 1))
    top_k = SortedLists(np.arange(20_000), vectors).search(vectors[:30], k=5)
    assert np.array_equal(top_k.rows, np.argsort(-vectors[:30] @ vectors.T)[:, :5])
    assert top_k.scored.max() < 1_000


def test_handles_edge_case_inputs(spark):
    vectors = [
        [1.0, 0.5],
        [1.0, 0.5],
        None,
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [],
        [-0.001],
        [9.0],
    ]
    df = quantize(
        with_conflicting_columns(
            embeddings(spark, vectors, [0, 0, 2, 3, 4, 5, 6, 7, None], "float")
        ),
        256,
    )
    assert collect_sorted_rows(top_k_search(df, df, k=5)) == [
        (0, 1, 6, 0),
        (0, 2, 7, -256),
        (6, 1, 0, 0),
        (6, 2, 7, 0),
        (7, 1, 6, 0),
        (7, 2, 0, -256),
    ]
    assert collect_sorted_rows(
        top_k_search(df.where("vec_id = 0"), df, k=1, skip_own=False)
    ) == [(0, 1, 0, 256**2 + 128**2)]
    assert top_k_search(df, df.limit(0), k=5).isEmpty()
    assert top_k_search(df.limit(0), df, k=5).isEmpty()


def test_clamps_score_on_long_overflow(spark):
    df = quantize(embeddings(spark, [[1e30], [-1e30]]), 256)
    assert collect_sorted_rows(top_k_search(df, df, k=1), "score") == [(1 - 2**63,)] * 2


def test_nearest_embeddings_matches_reference_sql(spark, small_dir):
    result = queries.nearest_embeddings(spark, small_dir)
    assert_matches_sql_file(result, small_dir, "embeddings", "nearest_embeddings")
