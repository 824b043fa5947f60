"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# Number of columns per batch when building dense set-membership matrices.
_COLUMN_BATCH_SIZE = 2048


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored flat: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        lists = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def unpack(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
    ) -> RaggedArray:
        """Deserialise a binary column produced by :meth:`pack`."""
        packed = column.to_pylist()
        values = np.frombuffer(b"".join(packed), dtype)
        return cls(
            values, lengths_to_offsets([len(row) for row in packed]) // values.itemsize
        )

    def pack(self, dtype: DTypeLike) -> pa.Array:
        """Serialise each list to bytes, which avoids per-element overhead in Spark."""
        downcast = RaggedArray(self.values.astype(dtype), self.offsets)
        return pa.array(
            [downcast[row].tobytes() for row in range(len(self))], pa.binary()
        )

    def as_longs(self) -> pa.Array:
        """Reinterpret lists of 64-bit hashes as an Arrow column of signed longs for Spark."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter every list by a boolean mask over ``values``."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])


def count_intersections(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes of two collections of sets by matrix multiplication."""
    common = np.intersect1d(left.values, right.values)
    sides = []
    for sets in (left, right):
        order = np.argsort(sets.values)
        sides.append((len(sets), sets.values[order], sets.owners()[order]))

    def to_multi_hot(
        columns: np.ndarray, n_sets: int, values: np.ndarray, set_ids: np.ndarray
    ):
        starts = np.searchsorted(values, columns)
        ends = np.searchsorted(values, columns, "right")
        column_indices = np.repeat(np.arange(len(columns)), ends - starts)
        matrix = np.zeros((n_sets, len(columns)), np.float32)
        matrix[set_ids[concat_ranges(starts, ends - starts)], column_indices] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        cols = common[start : start + _COLUMN_BATCH_SIZE]
        sizes += (
            to_multi_hot(cols, *sides[0]) @ to_multi_hot(cols, *sides[1]).T
        ).astype(np.int64)
    return sizes
