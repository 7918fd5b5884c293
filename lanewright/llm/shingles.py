"""Word shingling and global token orderings for prefix filtering in similarity joins."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewright.llm.arrays import (
    NOT_SPACE,
    Ragged,
    TextBatch,
    hash_ranges,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)
from lanewright.llm.batches import iter_text_chunks, map_partitions

# Extra prefix length in the first ordering. Similar sets must then share this many additional prefix tokens.
EXTRA_TOKENS = 2

_PAGES, _PAGE_SIZE = 1024, 4096
_NUM_COUNTERS = _PAGES * _PAGE_SIZE
_LEVEL_SHIFT = 56
_COMMON_COUNT = 1_000


def build_shingle_sets(texts: TextBatch, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words
    produces one shingle, and a text without words produces none.
    """
    words = texts.runs(NOT_SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that its last windows do not overlap the next text.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hash_ranges(
        texts.data.lower(), words.starts, words.ends
    )
    window_hashes = np.zeros(starts[-1], np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(1, width + 1)) | 1):
        window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    return Ragged(
        splitmix64(window_hashes[concat_ranges(starts[:-1], sizes)]),
        lengths_to_offsets(sizes),
    ).distinct()


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles & (_NUM_COUNTERS - 1)).view(np.int64)


def _serialize_pages(pages: dict[int, np.ndarray]) -> pa.RecordBatch:
    buffers = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for counts in pages.values()
    ]
    return pa.record_batch(
        {
            "page": pa.array(list(pages), pa.int32()),
            "counts": pa.array(buffers, pa.binary()),
        }
    )


def _deserialize_pages(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for page, counts in zip(batch["page"].to_pylist(), batch["counts"].to_pylist()):
        yield page, np.frombuffer(counts, f"u{len(counts) // _PAGE_SIZE}")


def _sum_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_PAGE_SIZE, np.uint64))
    for batch in batches:
        for page, counts in _deserialize_pages(batch):
            totals[page] += counts
    yield _serialize_pages(totals)


def count_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Count shingle document frequencies in the ``text`` column, hashed into a fixed number of counters."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.uint32)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                np.add.at(
                    counters,
                    _counter_indices(build_shingle_sets(chunk, width).values),
                    np.uint32(1),
                )
        yield _serialize_pages(
            {
                page: counts
                for page, counts in enumerate(counters.reshape(_PAGES, -1))
                if counts.any()
            }
        )

    schema = "page int, counts binary"
    partial_counts = map_partitions(texts.select("text"), count_partition, schema)
    counters = np.zeros((_PAGES, _PAGE_SIZE), np.int64)
    for page, counts in _deserialize_pages(
        map_partitions(partial_counts.repartition("page"), _sum_pages, schema).toArrow()
    ):
        counters[page] = counts
    return counters.ravel()


def _frequency_level(excess_count: np.ndarray | int) -> np.ndarray:
    return np.minimum(
        4 * np.log2(np.maximum(excess_count, 0) + 1, dtype=np.float32), 126
    ).astype(np.uint8)


@dataclass(frozen=True)
class TokenOrders:
    """Total orderings of all shingles. The choice of orderings affects the candidate count but not correctness.

    A shingle's *token* is its integer sort key in an ordering: a frequency level followed by a hash specific to that
    ordering. The first ordering sorts by ascending frequency. The others put only high-frequency shingles last and
    permute the rest, so that false-positive pairs from one ordering are unlikely to recur in the next.

    Attributes:
        levels: Each counter's log-scaled count above the noise floor caused by hash collisions.
        usual_level: The 90th percentile of ``levels``.
        count: The number of orderings.
    """

    levels: np.ndarray
    usual_level: int
    count: int

    @classmethod
    def from_counts(cls, counters: np.ndarray, n_orders: int) -> Self:
        """Build the orderings from the result of ``count_shingles``."""
        noise_floor, p90 = np.quantile(counters, [0.01, 0.9], method="lower")
        return cls(
            _frequency_level(counters - noise_floor),
            int(_frequency_level(p90 - noise_floor)),
            n_orders,
        )

    @property
    def first_common_token(self) -> int:
        """The cutoff in the first ordering below which a token occurs in few enough documents for one task."""
        return (
            max(int(_frequency_level(_COMMON_COUNT)), self.usual_level + 1)
            << _LEVEL_SHIFT
        )

    def prefixes(self, sets: Ragged, threshold: Fraction) -> Iterator[Ragged]:
        """Yield each set's prefix for every ordering, long enough that two similar sets must share a token."""
        sizes = sets.lengths
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        levels = self.levels[_counter_indices(sets.values)]
        for order in range(self.count):
            level = np.maximum(levels, self.usual_level) if order else levels
            tokens = (
                level.astype(np.uint64) << _LEVEL_SHIFT
                | splitmix64(sets.values + order) >> 64 - _LEVEL_SHIFT
            )
            prefix_lengths = np.minimum(
                sizes, max_unmatched + 1 + (0 if order else EXTRA_TOKENS)
            )
            yield Ragged(tokens.view(np.int64), sets.offsets).sorted().heads(
                prefix_lengths
            )
