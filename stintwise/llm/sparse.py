"""Compressed sparse row (CSR) matrices for the corpus slice processed by a single task."""

from dataclasses import dataclass

import numpy as np

from stintwise.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class Csr:
    """CSR matrix. Row `r` holds `values[bounds[r]:bounds[r + 1]]`, with matching sorted indices in `columns`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    columns_n: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> "Csr":
        """Build the incidence matrix of contiguous ranges starting at 0: each row has ones across its range."""
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.ones(offsets[-1], np.int32),
            int(offsets[-1]),
        )

    @classmethod
    def of_cells(
        cls,
        flat_indices: np.ndarray,
        values: np.ndarray,
        num_rows: int,
        num_columns: int,
    ) -> "Csr":
        """Build a matrix from values at flat indices (`row * num_columns + column`), summing duplicates."""
        if (flat_indices[1:] < flat_indices[:-1]).any():
            order = np.argsort(flat_indices, kind="stable")
            flat_indices = flat_indices[order]
            values = values[order]
        group_starts = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        rows, columns = np.divmod(flat_indices[group_starts], num_columns)
        sums = np.add.reduceat(values, group_starts, dtype=values.dtype)
        return cls(
            lengths_to_offsets(np.bincount(rows, minlength=num_rows)),
            columns,
            sums,
            num_columns,
        )

    @property
    def rows_n(self) -> int:
        return len(self.bounds) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(self.rows_n), np.diff(self.bounds))

    def transposed(self) -> "Csr":
        order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(self.columns, minlength=self.columns_n)
        )
        return Csr(offsets, self.rows()[order], self.values[order], self.rows_n)

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply using Gustavson's algorithm (1978): each output row is a weighted sum of rows of `other`."""
        lengths = np.diff(other.bounds)[self.columns]
        left_idx = np.repeat(np.arange(len(lengths)), lengths)
        right_idx = (
            np.arange(len(left_idx))
            + (other.bounds[self.columns] - lengths_to_offsets(lengths)[:-1])[left_idx]
        )
        flat_indices = (
            self.rows()[left_idx] * other.columns_n + other.columns[right_idx]
        )
        return Csr.of_cells(
            flat_indices,
            self.values[left_idx] * other.values[right_idx],
            self.rows_n,
            other.columns_n,
        )
