"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanewright import tuning
from lanewright.llm import jaccard_join, queries
from lanewright.llm.arrays import TextBatch
from lanewright.llm.crowded_ids import ROWS_PER_ID
from lanewright.llm.jaccard_join import (
    BLOCK_DOCUMENTS,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from lanewright.llm.shingles import TokenOrders, count_shingles, build_shingle_sets
from tests.llm.support import (
    assert_matches_sql_file,
    components,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import by_key, collect_sorted_rows, settings

LARGE_INPUT_CONF = {
    BLOCK_DOCUMENTS.key: "8",
    tuning.BROADCAST_BYTES.key: "0",
    tuning.ROWS_PER_TASK.key: "30",
}


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_similar_pairs(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and y
    )
    return {
        (a, b): similarity
        for a, b, similarity in pairs
        if similarity >= Fraction(str(threshold))
    }


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with a near-threshold cluster, exact duplicates, sliding windows, a shared prefix and small clusters."""
    rng = random.Random(7)

    def apply_random_edits(base, num_edits):
        edited = list(base)
        for _ in range(num_edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = rng.choices(
                ["a", "b", "c"], k=rng.randrange(2)
            )
        return edited

    template = words(rng, 90)
    passage = words(rng, 60)
    chain = words(rng, 260)
    token_lists = [
        apply_random_edits(template, rng.randrange(7)) for _ in range(150)
    ] + [passage] * 40
    token_lists += [chain[start : start + 150] for start in range(0, 100, 6)]
    token_lists += [passage + words(rng, rng.randrange(40)) for _ in range(40)]
    for _ in range(60):
        base = words(rng, rng.randrange(5, 120))
        token_lists += [
            apply_random_edits(base, rng.randrange(4)) for _ in range(rng.randint(1, 3))
        ]
    rng.shuffle(token_lists)
    return [" ".join(tokens) for tokens in token_lists]


@pytest.mark.parametrize(
    ("width", "threshold", "limits"), [(3, 0.9, {}), (5, 0.8, LARGE_INPUT_CONF)]
)
def test_groups_match_brute_force(spark, texts, width, threshold, limits):
    component_ids = components(
        range(len(texts)), brute_force_similar_pairs(texts, width, threshold)
    )
    with settings(spark, limits):
        result_df = find_similarity_groups(
            documents(spark, texts).repartition(3), width, threshold
        )
    assert collect_sorted_rows(result_df) == [
        (n, len(shingles(text, width)), component_ids[n])
        for n, text in enumerate(texts)
    ]


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark, texts):
    with settings(spark, {BLOCK_DOCUMENTS.key: "16"}):
        result = find_similar_pairs(
            documents(spark, texts), width=2, threshold=0.7, orders=2
        )
    duplicates = by_key(result.copies, "id", "representative")
    expected = brute_force_similar_pairs(texts, 2, 0.7)
    representatives = components(
        range(len(texts)),
        (pair for pair, similarity in expected.items() if similarity == 1),
    )
    assert duplicates == {
        n: min_id for n, min_id in representatives.items() if n != min_id
    }
    expected_edges = [
        (a, b, float(similarity))
        for (a, b), similarity in expected.items()
        if not {a, b} & duplicates.keys()
    ]
    assert collect_sorted_rows(result.links) == sorted(expected_edges)


def test_connects_dense_near_duplicate_cluster_with_linear_work(spark, monkeypatch):
    rng = random.Random(4)
    base = words(rng, 100)
    near_duplicates = [
        " ".join([*base[: n % 100], f"edit{n}", *base[n % 100 + 1 :]])
        for n in range(1500)
    ]
    original_map_groups = jaccard_join.map_groups
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    with settings(spark, {BLOCK_DOCUMENTS.key: "64"}):
        result_df = find_similarity_groups(
            documents(spark, near_duplicates), width=3, threshold=0.8
        )
    assert set(collect_sorted_rows(result_df, "component_id")) == {(0,)}
    assert sum(row_counts) < 3 * len(near_duplicates)


def test_additional_token_orders_prune_false_positive_candidates(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, 60, "ka lo mi nu pe ra")) for _ in range(150)]
    orders = TokenOrders.from_counts(
        np.zeros_like(count_shingles(documents(spark, []), 1)), 3
    )
    candidates, counts = set(combinations(range(len(texts)), 2)), []
    for prefixes in orders.prefixes(
        build_shingle_sets(TextBatch.of(pa.array(texts)), 1), Fraction(9, 10)
    ):
        prefix_sets = [set(prefix) for prefix in prefixes.to_arrow().to_pylist()]
        candidates = {(a, b) for a, b in candidates if prefix_sets[a] & prefix_sets[b]}
        counts.append(len(candidates))
    assert counts[0] > counts[1] > counts[2]


def test_handles_edge_case_rows(spark):
    nine_shingle_text = "a b c d e f g h i j k"
    long_text = " ".join(words(random.Random(3), 200_000))
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \t\n", 0, 3),
        (4, "One\vTWO", 1, 4),
        (5, " one two ", 1, 4),
        (6, "one", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, "one\u00a0two", 1, 9),
        # Sharing nine of ten shingles puts the similarity exactly at the threshold.
        (-5, nine_shingle_text, 9, -5),
        (10, nine_shingle_text + " l", 10, -5),
        (10, nine_shingle_text + " l", 10, -5),
        (11, nine_shingle_text[2:], 8, 11),
        (None, nine_shingle_text, 9, None),
        (12, long_text, len(shingles(long_text, 3)), 12),
        (13, "new " + long_text, len(shingles(long_text, 3)) + 1, 12),
        (
            14,
            long_text[: len(long_text) // 2],
            len(shingles(long_text[: len(long_text) // 2], 3)),
            14,
        ),
    ]
    ids, edge_case_texts, _, _ = zip(*rows)
    result_df = find_similarity_groups(
        with_conflicting_columns(documents(spark, edge_case_texts, ids)),
        width=3,
        threshold=0.9,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (n, size, group) for n, _, size, group in rows
    )


def test_texts_with_skewed_id_are_joined_in_small_tiles_and_share_group(
    spark, monkeypatch
):
    rng = random.Random(5)
    skewed_id_texts = [" ".join(words(rng, 40)) for _ in range(60)]
    rows = (
        [(50, text) for text in skewed_id_texts]
        + [(50, skewed_id_texts[0])] * 30
        + [(50, None)]
        + [(60, "alone")] * 20
    )
    rows += [(100 + n, f"{text} more") for n, text in enumerate(skewed_id_texts)] + [
        (7, skewed_id_texts[1]),
        (8, "other"),
        (None, skewed_id_texts[2]),
    ]
    original_map_groups = jaccard_join.map_groups
    tile_sizes = []

    def spy_map_groups(tiled_df, group_by, *args):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy(group_by).count().collect()
        )
        return original_map_groups(tiled_df, group_by, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    ids, input_texts = zip(*rows)
    with settings(spark, {ROWS_PER_ID.key: "10"}):
        result_df = find_similarity_groups(documents(spark, input_texts, ids))
    expected = (
        (n, len(shingles(text, 5)), n if n in (8, 60, None) else 7) for n, text in rows
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert max(tile_sizes) == 2


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_similarity_groups(documents(spark, []))) == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    ids = [4, 2, 2, 3, 5, 6, None]
    docs_df = with_conflicting_columns(
        documents(spark, ["a b", "A B", "a b", "c", None, None, "c"], ids)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "id") == [
        (n, "mine") for n in (2, 3, 5, 6, None)
    ]


def test_job_matches_reference_sql(spark, small_dir):
    result_df = queries.similar_document_groups(spark, small_dir)
    assert_matches_sql_file(
        result_df, small_dir, "documents", "similar_document_groups"
    )
