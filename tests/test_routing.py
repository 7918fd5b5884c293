"""Tests that shortest-path search shuffles narrow rows and stays exact when hub distances exceed the broadcast limit."""

import random

import pytest

from lanewright import tuning
from lanewright.operators.paths import shortest_paths
from tests.support import (
    dijkstra,
    make_df,
    get_operator_input_columns,
    collect_sorted_rows,
    settings,
)


def assert_routes_are_exact(spark):
    rng = random.Random(5)
    edges = [
        (node, rng.randrange(30), rng.randrange(5, 12))
        for node in range(30)
        for _ in range(4)
    ]
    pairs = [(a, b) for a in range(30) for b in range(a)]
    edges_df = make_df(spark, "a int, b int, length decimal(18,2)", edges)
    paths_df = shortest_paths(edges_df, make_df(spark, "a int, b int", pairs))
    assert collect_sorted_rows(paths_df) == [
        (a, b, *dijkstra(edges, a)[b]) for a, b in pairs
    ]


def test_search_shuffles_exclude_hub_distances(spark, written):
    with settings(
        spark,
        {tuning.ROUTING_HUBS.key: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_routes_are_exact(spark)
        shuffle_inputs = [
            columns
            for df in written
            for columns in get_operator_input_columns(df, "Exchange")
            if "cost" in columns
        ]
    assert shuffle_inputs and not any(
        columns & {"hubs", "goal_hubs"} for columns in shuffle_inputs
    )


@pytest.mark.parametrize("limit", [0, 3000], ids=["no hub fits", "some hubs fit"])
def test_routes_are_exact_regardless_of_broadcast_limit(spark, limit):
    conf = {
        tuning.ROUTING_HUBS.key: "4",
        tuning.LINKS_PER_SHARD.key: "4",
        tuning.BROADCAST_BYTES.key: str(limit),
    }
    with settings(spark, conf):
        assert_routes_are_exact(spark)
