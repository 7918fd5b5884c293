"""Vector utilities shared by the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check whether a vector is non-null and has no null, NaN or infinite component."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width`` or the longest vector's length, whichever is greater."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix, dtype=np.float64).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def assign_tiles(
    key: Column, is_left: Column, n_rows: Column, n_cols: Column
) -> Column:
    """Replicate records across grid tiles for a block cross join, so each left-right pair shares exactly one tile.

    Where ``is_left`` is true, the hash of ``key`` selects one of ``n_rows`` grid rows; otherwise it selects one of
    ``n_cols`` grid columns. The record is assigned to every tile in that row or column.
    """
    row_idx = F.pmod(F.xxhash64(key), n_rows)
    col_idx = F.pmod(F.xxhash64(key), n_cols)
    row_tiles = F.sequence(row_idx * n_cols, (row_idx + 1) * n_cols - 1)
    col_tiles = F.sequence(
        col_idx, col_idx + (n_rows - 1).cast("long") * n_cols, n_cols.cast("long")
    )
    return F.explode(F.when(is_left, row_tiles).otherwise(col_tiles))
