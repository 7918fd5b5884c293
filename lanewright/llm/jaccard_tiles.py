"""Task-level kernels for the Jaccard similarity join: document signatures and per-tile pair verification."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast

from lanewright.llm.arrays import Ragged, TextBatch, splitmix64
from lanewright.llm.batches import to_struct_array
from lanewright.llm.components import find_component_roots
from lanewright.llm.shingles import build_shingle_sets

_MATRIX_COLUMNS = 2_048


class JaccardConfig(NamedTuple):
    """Settings each task needs to build shingle sets and their prefixes."""

    width: int
    threshold: Fraction
    orders: Broadcast


def sign(config: JaccardConfig, texts: TextBatch) -> pa.StructArray:
    """Compute each text's signature: shingle count, two checksums of its shingle set, and one prefix per ordering."""
    shingle_sets = build_shingle_sets(texts, config.width)
    primary_prefix, *secondary_prefixes = config.orders.value.prefixes(
        shingle_sets, config.threshold
    )
    # Secondary orderings only confirm candidates, so tokens truncated to 32 bits are sufficient.
    truncated = [
        Ragged(prefix.values.astype(np.int32), prefix.offsets).to_arrow()
        for prefix in secondary_prefixes
    ]
    return to_struct_array(
        size=shingle_sets.lengths,
        sum_1=shingle_sets.sums().view(np.int64),
        sum_2=Ragged(splitmix64(~shingle_sets.values), shingle_sets.offsets)
        .sums()
        .view(np.int64),
        prefix=primary_prefix.to_arrow(),
        **{f"prefix_{order}": prefix for order, prefix in enumerate(truncated, 1)},
    )


def _count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the values shared by each pair of left and right rows by multiplying incidence matrices."""
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    side_codes = codes[: len(left.values)], codes[len(left.values) :]
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(uniques)) for side in side_codes)
    )
    code_to_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    n_shared = int(is_shared.sum())
    entries = [
        (len(rows), rows.owners, code_to_column[side])
        for rows, side in zip((left, right), side_codes)
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_shared, _MATRIX_COLUMNS):
        end = min(start + _MATRIX_COLUMNS, n_shared)
        matrices = []
        for n_rows, row_indices, column_indices in entries:
            in_chunk = (column_indices >= start) & (column_indices < end)
            matrices.append(np.zeros((n_rows, end - start), np.float32))
            matrices[-1][row_indices[in_chunk], column_indices[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def verify(config: JaccardConfig, spanning: bool, documents: pa.Table) -> pa.Table:
    """Return the pairs of host and guest documents in a tile that meet the Jaccard threshold.

    If ``spanning`` is set, return only enough edges to preserve the connected components.
    """
    ids = documents["id"].to_numpy()
    is_host = documents["block"].to_numpy() == documents["host"].to_numpy()
    left = np.flatnonzero(is_host)
    right = np.flatnonzero(documents["is_guest"].to_numpy())
    shingle_sets = build_shingle_sets(TextBatch.of(documents["text"]), config.width)

    candidates = (
        np.less.outer(ids[left], ids[right])
        | np.greater.outer(ids[left], ids[right]) & ~is_host[right]
    )
    for prefixes in config.orders.value.prefixes(shingle_sets, config.threshold):
        candidates &= _count_overlaps(prefixes.take(left), prefixes.take(right)) > 0
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        candidates = candidates[row_mask][:, column_mask]

    intersection = _count_overlaps(shingle_sets.take(left), shingle_sets.take(right))
    union = (
        np.add.outer(shingle_sets.lengths[left], shingle_sets.lengths[right])
        - intersection
    )
    matches = np.nonzero(
        candidates
        & (
            intersection * config.threshold.denominator
            >= union * config.threshold.numerator
        )
    )
    a, b = left[matches[0]], right[matches[1]]
    if spanning:
        roots = ids[find_component_roots(len(ids), a, b)]
        return pa.table({"a": roots[roots != ids], "b": ids[roots != ids]})
    jaccard = intersection[matches] / union[matches]
    return pa.table(
        {
            "a": np.minimum(ids[a], ids[b]),
            "b": np.maximum(ids[a], ids[b]),
            "jaccard": jaccard,
        }
    )
