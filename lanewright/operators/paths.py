"""Shortest paths between given node pairs in an undirected graph, computed with iterative joins.

First, distances are computed from every node to a fixed number of *hubs* (landmarks), the highest-degree nodes. This
work is proportional to the graph size. It identifies the connected pairs and gives each an initial path through a hub.
A per-pair search then looks for a shorter path, pruning a node as soon as the triangle inequality over the hubs shows
that no shorter path passes through it (Goldberg and Harrelson, 2005). Nearly all candidates are pruned, so the check
runs map-side, before any shuffle. Each iteration is checkpointed to shared storage, so query plans stay short and
losing an executor repeats at most one iteration.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewright.functions.logic import is_true
from lanewright.operators.joins import Lookup
from lanewright.operators.ranking import top_rows
from lanewright.operators.reshape import stack, union_all
from lanewright.schema import TOTAL
from lanewright.sources.filesystem import ScratchDir, materialize
from lanewright.tuning import BROADCAST_BYTES, LINKS_PER_SHARD, ROUTING_HUBS

# Once fewer nodes than this are reached per hub, the remaining components are searched without hubs.
_SMALL_PART = 8

# Broadcast size per node, and per cost value by data type.
_BYTES_PER_NODE = 80
_BYTES_PER_COST = {"bigint": 8, "decimal(38,0)": 24}


def shortest_paths(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` between ``a`` and ``b`` for each pair, breaking ties by fewest ``legs``.

    ``links`` has ``a``, ``b`` and a positive ``length`` with two decimal places. Disconnected pairs and self-pairs
    are omitted. The result is exact, and there is no limit on the number of legs.
    """
    with ScratchDir(links.sparkSession) as scratch:
        edges = scratch.keep(_build_bidirectional_edges(links))
        edge_count, total_length = edges.agg(F.count("*"), F.sum("length")).first()
        # Encode cost as length * 100 * scale + legs, so that a single minimum orders by length and then by legs.
        scale = 2 * edge_count + 1
        cost_type = (
            "bigint" if (total_length or 0) * 100 * scale < 2**61 else "decimal(38,0)"
        )
        edge_cost = (F.col("length") * 100).cast(cost_type) * scale + 1
        costs = _Graph(
            edges.withColumn("step", edge_cost).drop("length"), cost_type, scratch
        ).least_costs(pairs)

        length = F.expr(
            f"(cost - cost % {scale}) / CAST({scale * 100} AS DECIMAL(18,0))"
        ).cast(TOTAL)
        legs = (F.col("cost") % scale).cast("int")
        return materialize(
            costs.select("a", "b", length.alias("length"), legs.alias("legs"))
        )


def _build_bidirectional_edges(links: DataFrame) -> DataFrame:
    directions = (
        {"node": F.col("a"), "next": F.col("b")},
        {"node": F.col("b"), "next": F.col("a")},
    )
    edges = stack(links.where("a <> b"), directions, keep=["length"])
    return edges.groupBy("node", "next").agg(F.min("length").alias("length"))


class _Graph:
    """Materialized nodes and edges. Edges of high-degree nodes are sharded across tasks to avoid skew."""

    def __init__(self, edges: DataFrame, cost_type: str, scratch: ScratchDir):
        self._keep = scratch.keep
        self._zero = F.lit(0).cast(cost_type)
        self._hubs = ROUTING_HUBS.of(edges)
        self._cost_type = cost_type
        num_shards = F.ceil(F.count("*") / LINKS_PER_SHARD.of(edges))
        self._nodes = self._keep(
            edges.groupBy("node").agg(
                F.count("*").alias("degree"), num_shards.alias("shards")
            )
        )
        sharded = Lookup(self._nodes, "node").join(edges, "inner", spread_by="next")
        sharded = sharded.select(
            *edges.columns, F.pmod(F.xxhash64("next"), "shards").alias("shard")
        )
        # Co-locate edges by destination so that candidates are partially aggregated before the shuffle.
        self._edges = self._keep(sharded.repartitionByRange("next", "node"))

    def least_costs(self, pairs: DataFrame) -> DataFrame:
        """Return the minimum ``cost`` of each connected pair. Large components without a hub get their own hubs."""
        for end in "ab":
            pairs = pairs.join(
                self._nodes.selectExpr(f"node AS {end}", f"degree AS {end}_degree"), end
            )
        endpoints = (
            "IF(a_degree <= b_degree, a, b) AS origin",
            "IF(a_degree <= b_degree, b, a) AS goal",
        )
        pairs = pairs.where("a <> b").selectExpr("a", "b", *endpoints).distinct()
        nodes = self._nodes
        results = []
        while not (pairs := self._keep(pairs)).isEmpty():
            distances = self._hub_distances(nodes)
            for end in ("origin", "goal"):
                pairs = pairs.join(
                    distances.selectExpr(f"node AS {end}", f"hubs AS {end}_hubs"),
                    end,
                    "left",
                )
            bounded = pairs.withColumn(
                "best",
                F.array_min(F.zip_with("origin_hubs", "goal_hubs", lambda x, y: x + y)),
            )
            connected = self._keep(
                bounded.where("best IS NOT NULL").drop("origin_hubs", "goal_hubs")
            )
            num_reached = distances.count()
            results.append(
                self._search(connected, self._guides(distances, num_reached))
            )

            pairs = pairs.where("origin_hubs IS NULL AND goal_hubs IS NULL").drop(
                "origin_hubs", "goal_hubs"
            )
            nodes = nodes.join(distances, "node", "left_anti")
            if num_reached < _SMALL_PART * self._hubs:
                results.append(
                    self._search(
                        pairs.withColumn("best", F.lit(None).cast(self._cost_type)),
                        guides=[],
                    )
                )
                break
        return union_all(results or [pairs.withColumn("cost", self._zero)])

    def _hub_distances(self, nodes: DataFrame) -> DataFrame:
        """Pick hubs by degree and return the nodes they reach, with per-hub costs in ``hubs`` (null if unreachable)."""
        hub_indices = range(self._hubs)
        min_costs = F.array(*(F.expr(f"min(hubs[{i}] + step)") for i in hub_indices))

        def relax(state: DataFrame) -> DataFrame:
            candidates = self._steps_from(state, "hubs").selectExpr(
                "next AS node", "hubs", "step"
            )
            previous = state.select(
                "node",
                "hubs",
                self._zero.alias("step"),
                _costs_checksum(F.col("hubs")).alias("before"),
            )
            grouped = previous.unionByName(
                candidates, allowMissingColumns=True
            ).groupBy("node")
            updated = grouped.agg(
                min_costs.alias("hubs"), F.min("before").alias("before")
            ).join(self._nodes, "node")
            return updated.withColumn(
                "fresh", ~_costs_checksum(F.col("hubs")).eqNullSafe(F.col("before"))
            )

        initial_costs = F.array(
            *(F.when(F.col("position") == i + 1, self._zero) for i in hub_indices)
        )
        hubs = top_rows(nodes, [F.desc("degree"), F.col("node")], self._hubs)
        return self._until_settled(
            hubs.withColumns({"hubs": initial_costs, "fresh": F.lit(True)}), relax
        )

    def _guides(self, distances: DataFrame, num_nodes: int) -> list[DataFrame]:
        """Return the hub distance tables used for pruning, in the order they are applied.

        The first holds as many hubs as fit in a broadcast. Candidates that pass it are joined to any remaining hubs.
        """
        num_broadcast = (
            BROADCAST_BYTES.of(distances) // max(num_nodes, 1) - _BYTES_PER_NODE
        ) // _BYTES_PER_COST[self._cost_type]
        num_broadcast = min(max(num_broadcast, 0), self._hubs)
        hub_tables = (
            [F.broadcast(distances.select("node", F.slice("hubs", 1, num_broadcast)))]
            if num_broadcast
            else []
        )
        if num_broadcast < self._hubs:
            hub_tables.append(
                distances.select("node", F.slice("hubs", num_broadcast + 1, self._hubs))
            )
        return hub_tables

    def _search(self, pairs: DataFrame, guides: Sequence[DataFrame]) -> DataFrame:
        """Search from each pair's lower-degree endpoint for a cost below ``best``, tracked in the goal's row.

        ``rest`` is a lower bound on the remaining cost to the goal. A converged pair keeps only its goal's row.
        """
        at_goal = F.col("node") == F.col("goal")
        pair_window = Window.partitionBy("a", "b")
        can_improve = ~is_true(F.col("cost") + F.col("rest") >= F.col("best"))
        improved = F.expr("node <> goal AND NOT min(cost) <=> min(before)")

        def relax(state: DataFrame) -> DataFrame:
            candidates = self._steps_from(state, "a", "b", "goal", "best", "cost")
            candidates = candidates.selectExpr(
                "a", "b", "goal", "best", "next AS node", "cost + step AS cost"
            )
            candidates = candidates.withColumn("rest", self._zero).where(can_improve)
            for distances in guides:
                candidates = _prune_by_landmark_bounds(candidates, distances)
            previous = state.selectExpr(
                "a", "b", "goal", "node", "cost", "rest", "cost AS before"
            )
            return (
                previous.unionByName(candidates.drop("best"), allowMissingColumns=True)
                .groupBy("a", "b", "goal", "node")
                .agg(
                    F.min("cost").alias("cost"),
                    F.max("rest").alias("rest"),
                    improved.alias("fresh"),
                )
                .withColumn(
                    "best", F.min(F.when(at_goal, F.col("cost"))).over(pair_window)
                )
                .where(at_goal | can_improve)
                .withColumn("unsettled", F.bool_or("fresh").over(pair_window))
                .where(at_goal | F.col("unsettled"))
                .join(self._nodes, "node")
                .drop("unsettled", "degree")
            )

        endpoints = (
            {
                "node": F.col("origin"),
                "cost": self._zero,
                "rest": self._zero,
                "fresh": True,
            },
            {
                "node": F.col("goal"),
                "cost": F.col("best"),
                "rest": self._zero,
                "fresh": False,
            },
        )
        initial = stack(pairs, endpoints, keep=["a", "b", "goal", "best"]).join(
            self._nodes, "node"
        )
        return (
            self._until_settled(initial, relax)
            .where("node = goal AND cost IS NOT NULL")
            .select("a", "b", "cost")
        )

    def _steps_from(self, state: DataFrame, *columns: str) -> DataFrame:
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        frontier = state.where("fresh").select("node", *columns, shard.alias("shard"))
        return Lookup(frontier, ["node", "shard"]).join(
            self._edges, "inner", spread_by="shard"
        )

    def _until_settled(
        self, state: DataFrame, relax: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        while not (state := self._keep(state)).where("fresh").isEmpty():
            state = relax(state)
        return state


def _prune_by_landmark_bounds(candidates: DataFrame, distances: DataFrame) -> DataFrame:
    """Use hub lower bounds to drop candidates that cannot beat ``best`` and to tighten ``rest`` for the others."""
    joined = candidates.join(distances.toDF("node", "hubs"), "node").join(
        distances.toDF("goal", "goal_hubs"), "goal"
    )
    prunable = F.expr(
        "exists(sequence(0, size(hubs) - 1), hub -> cost + abs(hubs[hub] - goal_hubs[hub]) >= best)"
    )
    lower_bound = F.expr(
        "array_max(zip_with(hubs, goal_hubs, (here, there) -> abs(here - there)))"
    )
    return (
        joined.where(~is_true(prunable))
        .withColumn("rest", F.greatest("rest", lower_bound))
        .drop("hubs", "goal_hubs")
    )


def _costs_checksum(costs: Column) -> Column:
    """Hash the cost array for change detection. Unlike the array, the hash fits in a hash aggregate buffer."""
    return F.xxhash64(costs)
