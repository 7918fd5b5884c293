"""Near-duplicate detection for embeddings by cosine similarity, using an inverted multi-index.

Each distinct vector is indexed in its nearest cell and probes as many nearby cells as the target recall requires.
A pair is only probed from the side with the lower cell id, so it is verified and counted once. Cells are split into
tiles of bounded size, and each tile emits link counts and a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewright.llm.arrays import Ragged, lengths_to_offsets
from lanewright.llm.batches import column, map_groups, map_partitions, prepare_workers
from lanewright.llm.components import connected_components, find_component_roots
from lanewright.llm.multi_index import MultiIndex
from lanewright.llm.training import lot
from lanewright.llm.vectors import as_matrix, is_finite, assign_tiles, normalize_rows
from lanewright.operators.joins import Lookup
from lanewright.sources.filesystem import ScratchDir, materialize
from lanewright.tuning import IntSetting

# Target number of indexed vectors per tile. One task compares them with four times as many query vectors.
VECTORS_PER_TILE = IntSetting("spark.lanewright.tileResidents", 1_024)

_RESIDENT, _AT_HOME = 0, 1
_BATCH_ROWS = 1_024


def _rows(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, setting the vector to null if it is invalid or the id is null."""
    vector = column(vector_column)
    is_valid = (
        column(id_column).isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.select(
        column(id_column).cast("long").alias("id"),
        F.when(is_valid, vector).alias("vector"),
    )


def _vector_fingerprint() -> list[Column]:
    return [F.xxhash64(F.lit(seed), "vector").alias(f"hash_{seed}") for seed in (1, 2)]


def _sample_vectors(vectors: DataFrame, n_vectors: int, max_rows: int) -> pa.Table:
    return (
        vectors.where(lot("id") * n_vectors < 2 * max_rows)
        .orderBy(lot("id"))
        .limit(max_rows)
        .toArrow()
    )


def _plan_cell_probes(
    vectors: DataFrame, threshold: float, recall: float, cell_rows: int, max_sample: int
) -> Column:
    """Fit the index and return an array column: each vector's own cell, then the cells it probes (its own first)."""
    n_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors:
        return F.array().cast("array<long>")
    sample = normalize_rows(
        as_matrix(_sample_vectors(vectors, n_vectors, max_sample)["vector"], dim)
    )
    index = MultiIndex.fit(sample, ceil(sqrt(n_vectors / cell_rows)))
    n_probes = index.cells_for_recall(sample, threshold, recall)
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(index)
    prepare_workers(vectors.sparkSession)

    @F.arrow_udf("array<long>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        nearest = broadcast_index.value.nearest_cells(
            normalize_rows(as_matrix(batch, dim)), n_probes
        )
        cells = np.hstack([nearest[:, :1], nearest])
        probe_mask = cells >= cells[:, :1]
        return Ragged(
            cells[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        ).to_arrow()

    return assign_cells("vector")


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the link count and local component root for each row that has a match in the tile."""
    ids, roles, copies = (tile[name].to_numpy() for name in ("id", "role", "copies"))
    vectors = normalize_rows(as_matrix(tile["vector"]))
    indexed_rows = np.flatnonzero(roles == _RESIDENT)
    query_rows = np.flatnonzero(roles != _RESIDENT)
    matches = np.nonzero(vectors[query_rows] @ vectors[indexed_rows].T >= threshold)
    a = query_rows[matches[0]]
    b = indexed_rows[matches[1]]
    is_unique_pair = np.where(roles[a] == _AT_HOME, ids[a] < ids[b], ids[a] != ids[b])
    a, b = a[is_unique_pair], b[is_unique_pair]
    n_links = (
        np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    ).astype(np.int64)
    return pa.table(
        {"id": ids, "root": ids[find_component_roots(len(ids), a, b)], "links": n_links}
    ).filter(n_links > 0)


def _search(vectors: DataFrame, threshold: float, scratch: ScratchDir) -> DataFrame:
    entries = vectors.select(
        "id", "copies", "vector", F.posexplode("cells").alias("role", "cell")
    )
    is_indexed = F.col("role") == _RESIDENT
    limit = VECTORS_PER_TILE.of(vectors)
    grids = entries.groupBy("cell").agg(
        F.ceil(F.count_if(is_indexed) / limit).alias("rows"),
        F.ceil(F.count_if(~is_indexed) / (4 * limit)).alias("columns"),
    )
    searchable_entries = Lookup(scratch.keep(grids.where("rows > 0")), "cell").join(
        entries, "inner", spread_by="id"
    )
    tile = assign_tiles(F.col("id"), is_indexed, F.col("rows"), F.col("columns"))
    tiled = searchable_entries.withColumn("tile", tile).drop("rows", "columns")
    return map_groups(
        tiled,
        ["cell", "tile"],
        partial(_compare_tile, threshold),
        "id long, root long, links long",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    cell_rows: int = 256,
    max_sample: int = 32_768,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` flag.

    Every link has a cosine similarity of at least ``threshold`` in double precision, and ``recall`` is the target
    recall for pairs right at the threshold. The index has about one cell per ``cell_rows`` vectors. It is fitted on
    at most ``max_sample`` vectors, but indexes the full input.

    Identical vectors, including duplicate rows, are always linked. A vector that is null, empty, all zeros or has a
    null or non-finite element is never linked; a row with a null id also has a null component. Shorter vectors are
    zero-padded. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be in (0, 1].")
    rows = _rows(embeddings, id_column, vector_column)
    with ScratchDir(embeddings.sparkSession) as scratch:
        distinct = (
            rows.dropna()
            .groupBy("vector")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        vectors = scratch.keep(distinct.select("*", *_vector_fingerprint()))
        cells = _plan_cell_probes(vectors, threshold, recall, cell_rows, max_sample)
        matches = scratch.keep(
            _search(
                scratch.keep(vectors.withColumn("cells", cells)), threshold, scratch
            )
        )

        components = connected_components(
            matches.select("id", "root").toDF("a", "b"), scratch
        ).toDF("id", "component")
        link_counts = (
            matches.groupBy("id")
            .agg(F.sum("links").alias("links"))
            .join(components, "id")
        )
        labelled = vectors.join(link_counts, "id", "left").select(
            "hash_1",
            "hash_2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        duplicates = Lookup(
            materialize(labelled.where("n_links > 0")), ["hash_1", "hash_2"]
        )
    component = F.coalesce("component", "id")
    return duplicates.join(
        rows.select("id", *_vector_fingerprint()), spread_by="id"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    result: DataFrame,
    threshold: float = 0.95,
    max_queries: int = 4_096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Estimate the recall of a ``find_near_duplicate_vectors`` result. Return 1 if there are no true links.

    Ground truth comes from a brute-force comparison of at most ``max_queries`` sampled vectors against all rows.
    """
    spark = embeddings.sparkSession
    rows = _rows(embeddings, id_column, vector_column).dropna()
    n_vectors, dim = rows.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    queries = _sample_vectors(rows, n_vectors, max_queries)
    broadcast_queries = spark.sparkContext.broadcast(
        normalize_rows(as_matrix(queries["vector"], dim))
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                block = normalize_rows(
                    as_matrix(batch["vector"][start : start + _BATCH_ROWS], dim)
                )
                yield pa.record_batch(
                    {
                        "close": [
                            np.count_nonzero(
                                block @ broadcast_queries.value.T >= threshold
                            )
                        ]
                    }
                )

    n_matches = (
        map_partitions(rows, count_matches, "close long").agg(F.sum("close")).first()[0]
        or 0
    )
    query_ids = F.broadcast(
        spark.createDataFrame(queries.select(["id"])).toDF(id_column)
    )
    n_found = (
        result.join(query_ids, id_column, "left_semi").agg(F.sum("n_links")).first()[0]
    )
    return (
        n_found / (n_matches - queries.num_rows)
        if n_matches > queries.num_rows
        else 1.0
    )
