"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates and queries are partitioned into blocks, and each task searches one block of each. A task sorts its
candidates by every dimension and scans the sorted lists in lockstep, in the direction given by the sign of each query
component. Every visited candidate is fully scored. The values at the current depth give an upper bound on the score
of unseen candidates, and a query terminates once its k-th score exceeds that bound. Each task emits at most k rows
per query, and Spark merges them.

Early termination depends on the data: it works well when norms vary or a few dimensions dominate, but unstructured
unit vectors need nearly a full scan. No candidate is scored twice, so the work never exceeds that of a full scan.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lanewright.llm.batches import column, map_groups
from lanewright.llm.vectors import as_matrix, is_finite, assign_tiles
from lanewright.sources.filesystem import materialize
from lanewright.tuning import IntSetting

# Number of vector components per candidate or query block.
BLOCK_COMPONENTS = IntSetting("spark.lanewright.blockComponents", 1 << 20)

# Minimum vector width used to size blocks, since a block's scores also take up memory.
_MIN_VECTOR_WIDTH = 64
_QUERY_BATCH_SIZE = 256
_MAX_LONG = 2**63 - 1


class TopKResult(NamedTuple):
    """Per-query top-k row indices and scores, in descending score order, and the number of candidates scored."""

    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and scores for each query, breaking ties by the lower row index."""
    query_idx, positions = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    rows = rows[query_idx, positions]
    top_scores = scores[query_idx, positions]
    order = np.lexsort((rows, -top_scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx, np.arange(len(scores)))[:, None] + np.arange(k)
    ]
    return rows[top_idx], top_scores[top_idx]


class SortedLists:
    """A block of candidates in id order, with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors.T, axis=1)

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> TopKResult:
        """Run the threshold algorithm for a batch of queries, doubling the depth in each round.

        ``exclude_ids`` holds one candidate id to exclude per query. Unfilled result positions have a score of ``-inf``.
        """
        size = len(self._ids)
        dimensions = np.arange(queries.shape[1])
        shape = len(queries), k
        best = TopKResult(
            np.zeros(shape, np.int64),
            np.full(shape, -np.inf, queries.dtype),
            np.zeros(len(queries), np.int64),
        )
        seen, active, depth = np.zeros(size, bool), np.arange(len(queries)), 0
        while len(active) and not seen.all():
            weights, depth = queries[active], min(size, max(2 * depth, k))
            within_depth = np.zeros(size, bool)
            within_depth[self._lists[(weights >= 0).any(axis=0), -depth:]] = True
            within_depth[self._lists[(weights < 0).any(axis=0), :depth]] = True
            new_rows = np.flatnonzero(within_depth & ~seen)
            seen[new_rows] = True

            scores = weights @ self._vectors[new_rows].T
            if exclude_ids is not None:
                scores[np.equal.outer(exclude_ids[active], self._ids[new_rows])] = (
                    -np.inf
                )
            rows = np.hstack(
                [best.rows[active], np.broadcast_to(new_rows, scores.shape)]
            )
            best.rows[active], best.scores[active] = _select_top_k(
                rows, np.hstack([best.scores[active], scores]), k
            )
            best.scored[active] += len(new_rows)

            highest, lowest = (
                self._vectors[self._lists[:, position], dimensions]
                for position in (-depth, depth - 1)
            )
            upper_bound = (weights * np.where(weights >= 0, highest, lowest)).sum(
                axis=1
            )
            # An unseen candidate whose score equals the bound could still win the tie-break on id.
            active = active[best.scores[active, -1] <= upper_bound]
        return best


def _search_tile(k: int, skip_own: bool, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = as_matrix(tile["vector"])
    is_integral = np.issubdtype(vectors.dtype, np.integer)
    # Doubles represent integer sums exactly up to 2^53 and are much faster than the arbitrary-precision fallback.
    needs_bigint = (
        is_integral and np.square(vectors, dtype=np.float64).max(axis=0).sum() >= 2**52
    )
    vectors = vectors.astype(object if needs_bigint else np.float64)
    candidate_ids = ids[~is_query]
    query_ids = ids[is_query]
    queries = vectors[is_query]
    index = SortedLists(candidate_ids, vectors[~is_query])

    batches = np.split(
        np.arange(len(queries)),
        range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE),
    )
    results = [
        index.search(queries[batch], k, query_ids[batch] if skip_own else None)
        for batch in batches
    ]
    rows, scores, _ = map(np.concatenate, zip(*results))
    valid_idx = np.nonzero(scores > -np.inf)
    scores = (
        scores[valid_idx].clip(-_MAX_LONG, _MAX_LONG).astype(np.int64)
        if is_integral
        else scores[valid_idx]
    )
    return pa.table(
        {
            "query_id": query_ids[valid_idx[0]],
            "id": candidate_ids[rows[valid_idx]],
            "score": scores,
        }
    )


def quantize(
    embeddings: DataFrame, scale: int, vector_column: str = "embedding"
) -> DataFrame:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``. Non-finite vectors become null."""
    vector = column(vector_column)
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return embeddings.withColumn(vector_column, F.when(is_finite(vector), quantized))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, one-based ``rank``, id and ``score``.

    Ties are broken by the smaller integer id, and ``skip_own`` excludes candidates with the query's id. Integer
    vectors produce exact scores, clamped to the range of a long; other vectors produce doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded,
    and input rows are deduplicated. A query returns fewer than ``k`` rows if there are too few candidates, so the
    result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "long" if is_integral else "double"

    def select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
        valid_df = df.where(
            column(id_column).isNotNull() & is_finite(column(vector_column))
        )
        vector = column(vector_column).cast(f"array<{numeric_type}>")
        return valid_df.select(
            column(id_column).cast("long"), vector, F.lit(is_query)
        ).toDF("id", "vector", "is_query")

    rows = materialize(
        select_valid_vectors(queries, True)
        .union(select_valid_vectors(candidates, False))
        .distinct()
    )
    n_queries, n_rows, width = rows.agg(
        F.count_if("is_query"), F.count("*"), F.max(F.size("vector"))
    ).first()
    rows_per_block = ceil(
        BLOCK_COMPONENTS.of(rows) / max(width or 0, _MIN_VECTOR_WIDTH)
    )
    grid_shape = (
        F.lit(max(1, ceil(count / rows_per_block)))
        for count in (n_queries, n_rows - n_queries)
    )
    tiled = rows.withColumn(
        "tile", assign_tiles(F.struct("id", "vector"), F.col("is_query"), *grid_shape)
    )
    matches = map_groups(
        tiled,
        ["tile"],
        partial(_search_tile, k, skip_own),
        f"query_id long, id long, score {numeric_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    ).where(F.col("rank") <= k)
