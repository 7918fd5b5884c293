"""Tests for generic operators against brute-force references, using low thresholds to force large-input code paths."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewright import tuning
from lanewright.operators.batches import split_by_range
from lanewright.operators.dedup import (
    dedupe_with_counts,
    count_identical_rows,
    row_locator,
)
from lanewright.operators.joins import Lookup, size_in_bytes
from lanewright.operators.paths import shortest_paths
from lanewright.operators.quantiles import exact_quantiles, group_medians
from lanewright.operators.ranking import rank_rows, top_rows
from lanewright.operators.sampling import seeded_sample
from lanewright.sources.filesystem import ScratchDir, materialize
from tests.support import (
    by_key,
    dijkstra,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

LARGE_INPUT = {tuning.SMALL_INPUT_BYTES.key: "0"}
NO_BROADCAST = {tuning.BROADCAST_BYTES.key: "0"}


@pytest.fixture
def fully_distributed(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, options):
        yield


@pytest.mark.parametrize("reusable", [False, True])
@pytest.mark.parametrize(
    "limits",
    [{}, LARGE_INPUT, LARGE_INPUT | NO_BROADCAST],
    ids=["small input", "few repeats", "many repeats"],
)
def test_all_dedupe_strategies_return_same_rows(spark, limits, reusable):
    rows = [
        ("a", 2, "x"),
        ("a", None, "a"),
        ("a", 2, None),
        ("b", None, None),
        *[("hot", 1, "z")] * 500,
    ]
    df = make_df(spark, "load_id string, n int, text string", rows)
    with settings(spark, limits):
        deduped_df = dedupe_with_counts(df, reusable=reusable)
    assert collect_sorted_rows(deduped_df) == [
        ("a", 2, "x", 3),
        ("b", None, None, 1),
        ("hot", 1, "z", 500),
    ]


def test_dedupe_prunes_join_when_duplicate_count_is_unused(spark):
    df = spark.range(1000).selectExpr("id % 900 AS load_id", "id % 7 AS n")
    with settings(spark, LARGE_INPUT | NO_BROADCAST):
        assert "Join" not in get_physical_plan(dedupe_with_counts(df).drop("copies"))


def test_dedupe_counts_many_duplicate_keys_only_once(spark):
    df = spark.range(1000).selectExpr("id % 900 AS load_id", "id % 7 AS n")
    with settings(spark, LARGE_INPUT | NO_BROADCAST):
        assert get_physical_plan(dedupe_with_counts(df)).count("Range (") == 1


def test_join_on_row_key_skips_hot_key_scan(spark):
    unreadable_df = spark.range(9).selectExpr(
        "IF(id < 0, id, raise_error('scanned')) AS load_id"
    )
    with settings(spark, NO_BROADCAST):
        assert "_salt" not in get_physical_plan(
            Lookup(spark.range(9).toDF("load_id"), "load_id").join(unreadable_df)
        )


def test_count_identical_rows_distinguishes_null_positions(spark):
    df = make_df(
        spark,
        "key int, a string, b string",
        [(1, "x", None), (1, None, "x"), (1, "", "x"), (1, "x", None)],
    )
    assert collect_sorted_rows(count_identical_rows(df, ["key"]), "key", "twins") == [
        (1, 1),
        (1, 1),
        (1, 2),
    ]


def test_partially_deduplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr(
        "IF(id < 900, 0, id) AS load_id", "id % 7 AS n"
    )
    assert "row_number(), 1, Partial" in get_physical_plan(dedupe_with_counts(df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_plain_join(spark, how):
    df = spark.range(600).selectExpr(
        "id AS load_id", "IF(id < 250, 1, IF(id > 400, id % 9, NULL)) AS key"
    )
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(1, "hot"), (2, "two"), (50, "unused"), (None, "none")],
    )
    lookup = Lookup(lookup_df, "key")
    with settings(spark, NO_BROADCAST | {tuning.ROWS_PER_TASK.key: "20"}):
        assert not lookup.fits_broadcast
        assert collect_sorted_rows(lookup.join(df, how)) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.usefixtures("fully_distributed")
def test_hot_key_is_salted_across_partitions(spark):
    df = spark.range(4000).selectExpr("id AS load_id", "IF(id < 3600, 0, id) AS key")
    with settings(spark, NO_BROADCAST | {tuning.ROWS_PER_TASK.key: "50"}):
        joined = Lookup(spark.range(4000).toDF("key"), "key").join(df)
    partition_sizes = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1600


def test_size_estimate_includes_full_string_length(spark):
    assert (
        size_in_bytes(
            materialize(spark.range(100).selectExpr("repeat('x', 10000) AS text"))
        )
        > 1_000_000
    )


@pytest.mark.parametrize("data_type", ["decimal(18,2)", "double"])
def test_exact_quantiles_match_numpy(spark, data_type):
    rng = random.Random(1)
    groups = {
        "wide": [
            round(rng.choice([-1, 1]) * 10 ** rng.uniform(-2, 12), 2)
            for _ in range(700)
        ],
        "narrow": [round(5e9 + rng.random(), 2) for _ in range(400)],
        "ties": [rng.choice([-1.0, 0.0, 0.0, 7.5]) for _ in range(301)],
        "single": [3.25],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    probabilities = [0, 0.01, 0.25, 0.5, 0.333, 0.99, 1]
    result = exact_quantiles(
        make_df(spark, f"name string, x {data_type}", rows),
        ["name"],
        "x",
        probabilities,
    ).collect()
    assert len(result) == len(groups) * len(probabilities)
    for row in result:
        assert row.n == len(groups[row.name])
        assert float(row.quantile) == pytest.approx(
            np.quantile(groups[row.name], probabilities[row["index"]]), rel=1e-12
        )


def test_decimal_quantiles_scan_input_once(spark):
    amounts = materialize(
        spark.range(1000).selectExpr("id % 3 AS name", "CAST(id AS DECIMAL(18,2)) AS x")
    )
    result = exact_quantiles(amounts, ["name"], "x", [0.5])
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


@pytest.mark.parametrize("small_group_rows", [0, 10, 10_000])
def test_group_medians_are_independent_of_group_size_threshold(spark, small_group_rows):
    rng = random.Random(2)
    sizes = {"hot": 400, "odd": 7, "even": 4, "one": 1}
    groups = {
        key: [
            (Decimal(rng.randrange(-999, 9999)) / 100, rng.random())
            for _ in range(size)
        ]
        for key, size in sizes.items()
    }
    rows = [(key, *pair) for key, pairs in groups.items() for pair in pairs] + [
        ("empty", None, None)
    ] * 20
    df = make_df(spark, "key string, money decimal(18,2), rate double", rows)
    with settings(spark, {tuning.SMALL_GROUP_ROWS.key: str(small_group_rows)}):
        result = group_medians(df, "key", ["money", "rate"], "rate")
    medians = by_key(result, "key", "money_median", "rate_median")
    assert medians.pop("empty") == (None, None)
    for key, pairs in groups.items():
        amounts, rates = zip(*pairs)
        assert medians[key] == (
            statistics.median(amounts),
            pytest.approx(statistics.median(rates)),
        )


@pytest.mark.usefixtures("fully_distributed")
def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(1000, numPartitions=5).selectExpr(
        "id", "IF(id < 900, 'hot', 'rest') AS name"
    )
    group_ranks = by_key(rank_rows(df, ["name"], [F.desc("id")]), "id", "position")
    assert group_ranks == {n: (900 if n < 900 else 1000) - n for n in range(1000)}
    assert by_key(rank_rows(df, [], [F.asc("id")]), "id", "position") == {
        n: n + 1 for n in range(1000)
    }
    assert collect_sorted_rows(top_rows(df, [F.desc("id")], 3), "position", "id") == [
        (1, 999),
        (2, 998),
        (3, 997),
    ]


def test_sample_is_deterministic_and_unbiased_for_duplicate_rows(spark):
    population = spark.range(30_000).selectExpr(
        "CASE WHEN id >= 10000 THEN id DIV 2 END AS value"
    )
    sample = collect_sorted_rows(seeded_sample(population, 3000))
    assert sample == collect_sorted_rows(
        seeded_sample(population.orderBy(F.desc("value")).repartition(7), 3000)
    )
    assert sample != collect_sorted_rows(seeded_sample(population, 3000, seed=1))
    value_counts = Counter(value for (value,) in sample)
    assert len(sample) == 3000
    assert value_counts.pop(None) / 3000 == pytest.approx(1 / 3, abs=0.03)
    assert max(value_counts.values()) <= 2
    assert sum(
        count for value, count in value_counts.items() if value < 10_000
    ) / 3000 == pytest.approx(1 / 3, abs=0.03)


def test_sample_returns_all_rows_when_size_exceeds_population(spark):
    population = make_df(
        spark, "a int, b int", [(1, None), (1, None), (None, 1), (2, 2)]
    )
    assert collect_sorted_rows(seeded_sample(population, 10)) == collect_sorted_rows(
        population
    )


@pytest.mark.parametrize(
    ("longest", "hubs"), [(Decimal(500), 64), (Decimal("9999999999999999.99"), 2)]
)
def test_shortest_paths_match_dijkstra(spark, longest, hubs):
    rng = random.Random(3)
    edges = [
        (rng.randrange(20), rng.randrange(20), Decimal(rng.randrange(1, 5)))
        for _ in range(45)
    ]
    edges += [(0, node, Decimal(6)) for node in range(20)]
    edges += [(node, node + 1, Decimal("0.01")) for node in range(30, 37)] + [
        (30, 37, Decimal(1))
    ]
    edges += [(40, 41, longest), (41, 42, longest)]
    pairs = [(rng.randrange(20), rng.randrange(20)) for _ in range(30)]
    pairs += [(30, 37), (37, 30), (42, 40), (5, 5), (1, 40), (1, 99)]
    graph = make_df(spark, "a int, b int, length decimal(18,2)", edges)
    with settings(
        spark, {tuning.LINKS_PER_SHARD.key: "4", tuning.ROUTING_HUBS.key: str(hubs)}
    ):
        result = shortest_paths(graph, make_df(spark, "a int, b int", pairs))
    expected = {
        (a, b, *dijkstra(edges, a)[b]) for a, b in pairs if b in dijkstra(edges, a)
    }
    assert collect_sorted_rows(result) == sorted(expected)


def test_intermediate_results_stay_bounded_with_hubs_and_unreachable_targets(
    spark, monkeypatch
):
    edges = [
        (hub, hub + n, 5)
        for hub, size in ((0, 400), (1000, 300))
        for n in range(1, size)
    ]
    edges += [(node, node + 1, 7) for _, node, _ in edges if node % 2 == 0]
    pairs = [
        (a + n, b + n)
        for a, b in ((0, 1), (0, 1000), (1000, 1001))
        for n in range(1, 200)
    ]
    original_keep, row_counts = ScratchDir.keep, []

    def materialize_and_count(scratch, df):
        row_counts.append((materialized_df := original_keep(scratch, df)).count())
        return materialized_df

    monkeypatch.setattr(ScratchDir, "keep", materialize_and_count)
    graph = make_df(spark, "a int, b int, length decimal(18,2)", edges)
    with settings(spark, {tuning.ROUTING_HUBS.key: "1"}):
        result = shortest_paths(graph, make_df(spark, "a int, b int", pairs))
    assert collect_sorted_rows(result) == [
        (a, b, *((10, 2) if a % 2 else (7, 1))) for a, b in sorted(pairs) if b == a + 1
    ]
    assert max(row_counts) <= 2 * len(edges)


def test_split_by_range_includes_every_row_exactly_once(spark):
    df = make_df(
        spark,
        "at timestamp_ntz",
        [(f"2024-03-10 0{hour}:30:00.000001",) for hour in range(7)],
    )
    batches = [collect_sorted_rows(batch) for batch in split_by_range(df, "at")]
    assert [len(batch) for batch in batches] == [3, 2, 2]
    assert sum(batches, []) == collect_sorted_rows(df)


def test_duplicate_in_memory_rows_get_unique_locators(spark):
    df = make_df(spark, "a int", [(1,)] * 10)
    assert df.select(row_locator(df)).distinct().count() == 10
