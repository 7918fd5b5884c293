"""Vectorized NumPy primitives for processing batches of text without per-word Python loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_lookup(byte_values: Iterable[int]) -> bytes:
    """Build a translation table that maps the given byte values to 1 and all others to 0."""
    selected = set(byte_values)
    return bytes(value in selected for value in range(256))


NOT_SPACE = make_byte_lookup(set(range(256)) - set(b" \t\n\v\f\r"))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Return the first ``lengths[i]`` values of each row ``i``."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return Ragged(values, self.offsets)

    def distinct(self) -> "Ragged":
        """Return a copy with each row deduplicated and sorted in ascending order."""
        values = self.sorted().values
        is_first_occurrence = np.ones(len(values) + 1, bool)
        is_first_occurrence[1:-1] = values[1:] != values[:-1]
        is_first_occurrence[self.offsets] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class VectorizedHashTable:
    """A hash table mapping unique integer keys to numeric rows, with batched lookups."""

    def __init__(
        self, keys: np.ndarray, rows: np.ndarray, default: np.ndarray | float = 0
    ):
        self._keys = pd.Index(keys)
        self._rows = np.concatenate(
            [rows, np.full((1, *rows.shape[1:]), default, rows.dtype)]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._rows.take(self._keys.get_indexer(keys), axis=0)


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of the rows for each key."""
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    sums = np.zeros((len(unique_keys), *rows.shape[1:]), rows.dtype)
    np.add.at(sums, inverse_indices, rows)
    return unique_keys, sums


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in a contiguous byte buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from an Arrow string or binary column, which must not contain nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def runs(self, byte_lookup: bytes) -> Spans:
        """Find the maximal runs of bytes within each text that match a ``make_byte_lookup`` table."""
        is_match = np.frombuffer(self.data.translate(byte_lookup), bool)
        continues_run = np.zeros(len(is_match) + 1, bool)
        np.logical_and(is_match[1:], is_match[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(is_match > continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(is_match > continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def leading_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Read up to the first eight bytes of each range as a little-endian integer."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each range."""
    lengths = ends - starts
    hashes = splitmix64(leading_bytes(data, starts, ends)) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = leading_bytes(
        data,
        np.repeat(starts[long_indices], tail_block_counts) + block_offsets,
        np.repeat(ends[long_indices], tail_block_counts),
    )
    hashes[long_indices] += Ragged(
        splitmix64(tail_blocks ^ splitmix64(block_offsets)),
        lengths_to_offsets(tail_block_counts),
    ).sums()
    return splitmix64(hashes)
