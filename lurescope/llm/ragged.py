"""Ragged arrays: variable-length rows stored as flat NumPy values and offsets, as in Arrow."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Self:
        """Build byte rows from UTF-8 or binary strings, mostly zero-copy. Nulls become empty."""
        _, offsets, data = (
            filled := strings.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build rows from a numeric Arrow list array. Nulls become empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return type(self)(values, self.offsets)

    def translate(self, table: bytes) -> Self:
        """Map every byte through a 256-entry lookup table."""
        return self.with_values(
            np.frombuffer(self.values.tobytes().translate(table), np.uint8)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at the given indices, in that order."""
        lengths = self.lengths[indices]
        return type(self)(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate consecutive rows, using the row indices in `group_offsets` as boundaries."""
        return type(self)(self.values, self.offsets[group_offsets])

    def distinct(self) -> Self:
        """Deduplicate each row's values and return them in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(sorted_rows.values) + 1, bool)
        np.not_equal(
            sorted_rows.values[1:], sorted_rows.values[:-1], out=is_first[1:-1]
        )
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
