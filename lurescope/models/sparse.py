"""A batch of sparse rows, as tasks hold it between Arrow and NumPy."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_VALUES_PER_PRODUCT = 250_000


class SparseRows(NamedTuple):
    """Compressed sparse rows: row `i` owns the entries from `starts[i]` up to `starts[i + 1]`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ):
        """Build from entries in any row order; each row keeps the order of its own entries."""
        order = np.argsort(rows, kind="stable")
        starts = np.searchsorted(rows[order], np.arange(shape[0] + 1))
        return cls(
            starts.astype(np.int32),
            columns[order].astype(np.int32),
            values[order],
            shape[1],
        )

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]):
        """The rows of one or more equally wide parts, one part below the other."""
        lengths = np.concatenate([[0], *(np.diff(part.starts) for part in parts)])
        return cls(
            lengths.cumsum().astype(np.int32),
            np.concatenate([part.columns for part in parts]),
            np.concatenate([part.values for part in parts]),
            parts[0].width,
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def entry_rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def between(self, start: int, end: int) -> "SparseRows":
        """The rows from `start` up to `end`, or up to the last."""
        starts = self.starts[start : end + 1]
        entries = slice(starts[0], starts[-1])
        return self._replace(
            starts=starts - starts[0],
            columns=self.columns[entries],
            values=self.values[entries],
        )

    def transposed(self) -> "SparseRows":
        return self.from_entries(
            self.columns, self.entry_rows(), self.values, (self.width, self.height)
        )

    def dense(self) -> np.ndarray:
        matrix = np.zeros((self.height, self.width))
        matrix[self.entry_rows(), self.columns] = self.values
        return matrix

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Each row's inner product with a vector."""
        products = np.zeros(self.height)
        filled = np.flatnonzero(np.diff(self.starts))
        entries = self.values * vector.take(self.columns)
        products[filled] = np.add.reduceat(entries, self.starts[filled])
        return products

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the rows, each times its weight."""
        return np.bincount(
            self.columns, self.values * weights.repeat(np.diff(self.starts)), self.width
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix, in which equal rows agree exactly.

        Rows with the same number of entries are stacked and multiplied in one batch.
        """
        product = np.zeros((self.height, matrix.shape[1]))
        lengths = np.diff(self.starts)
        for length in np.unique(lengths[lengths > 0]).tolist():
            alike = np.flatnonzero(lengths == length)
            step = _VALUES_PER_PRODUCT // (length * matrix.shape[1] + 1) + 1
            for rows in np.split(alike, range(step, len(alike), step)):
                entries = self.starts[rows, None] + np.arange(length)
                stacked = (
                    self.values[entries][:, None, :] @ matrix[self.columns[entries]]
                )
                product[rows] = stacked[:, 0]
        return product


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a dense matrix as an Arrow array of lists."""
    starts = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(starts, matrix.ravel())


def from_lists(rows: pa.ListArray, width: int) -> np.ndarray:
    """An Arrow array of equally long lists as a dense matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), width)
