"""Distributed connected components using iterative per-partition edge contraction."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewright.llm.batches import map_partitions
from lanewright.operators.joins import Lookup
from lanewright.sources.filesystem import ScratchDir
from lanewright.tuning import IntSetting

# Target number of edges per task in each contraction round.
EDGES_PER_TASK = IntSetting("spark.lanewright.edgesPerTask", 500_000)


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``a[i] - b[i]`` over zero-based node indices."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        a, b = root[a], root[b]
        unmerged = a != b
        a, b = a[unmerged], b[unmerged]
    return root


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its local root: the connected node with the lowest ``(rank, node)``."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    edges = pa.Table.from_batches(non_empty_batches)
    endpoints = [
        edges.select([side, f"{side}_rank"]).rename_columns(["node", "rank"])
        for side in "ab"
    ]
    grouped = pa.concat_tables(endpoints, promote_options="default").group_by(
        ["rank", "node"], use_threads=False
    )
    nodes = grouped.aggregate([]).sort_by(
        [("rank", "ascending"), ("node", "ascending")]
    )
    a, b = (pc.index_in(edges[side], nodes["node"]).to_numpy() for side in "ab")
    roots = nodes.take(find_component_roots(nodes.num_rows, a, b))
    yield from pa.table(
        {"node": nodes["node"], "root": roots["node"], "rank": roots["rank"]}
    ).to_batches()


def _contract_edges(edges: DataFrame, seed: int | None) -> DataFrame:
    ranks = {
        f"{side}_rank": (
            F.lit(0).cast("long") if seed is None else F.xxhash64(side, F.lit(seed))
        )
        for side in "ab"
    }
    node_type = edges.schema["a"].dataType.simpleString()
    return map_partitions(
        edges.withColumns(ranks),
        _find_local_roots,
        f"node {node_type}, root {node_type}, rank long",
    )


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a - b`` with the smallest node in its ``component``.

    Nodes can be numbers or strings. Self-loops and edges with a null endpoint are ignored. The result is materialized
    in ``scratch``.

    Each round partitions the edges evenly, regardless of node degree, and contracts each partition's components to
    their roots. Conflicting roots assigned to a node by different partitions become the next round's edges. Roots are
    chosen with a new seed each round so that long chains also shrink geometrically. Every round is materialized.
    """
    with ScratchDir(edges.sparkSession) as temp_dir:
        edges = temp_dir.keep(edges.where(F.col("a") != F.col("b")).select("a", "b"))
        parents_by_round = []
        while (n_partitions := ceil(edges.count() / EDGES_PER_TASK.of(edges))) > 1:
            roots = temp_dir.keep(
                _contract_edges(
                    edges.repartition(n_partitions, "a", "b"),
                    seed=len(parents_by_round),
                )
            )
            parent = F.min_by("root", F.struct("rank", "root")).alias("parent")
            parents_by_round.append(temp_dir.keep(roots.groupBy("node").agg(parent)))
            conflicts = roots.join(parents_by_round[-1], "node").where(
                F.col("root") != F.col("parent")
            )
            edges = temp_dir.keep(
                conflicts.select(
                    F.col("root").alias("a"), F.col("parent").alias("b")
                ).distinct()
            )
        labels = _contract_edges(edges.coalesce(1), seed=None).drop("rank")
        if not parents_by_round:
            return scratch.keep(labels.toDF("node", "component"))
        for parents in reversed(parents_by_round):
            joined = Lookup(
                temp_dir.keep(labels.toDF("parent", "root")), "parent"
            ).join(parents, spread_by="node")
            labels = joined.select("node", F.coalesce("root", "parent").alias("root"))
        labels = temp_dir.keep(labels)
        min_nodes = temp_dir.keep(
            labels.groupBy("root").agg(F.min("node").alias("component"))
        )
        return scratch.keep(
            Lookup(min_nodes, "root")
            .join(labels, "inner", spread_by="node")
            .drop("root")
        )
