"""Sparse feature matrix for a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from playlens.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like matrix with per-row entry counts in `lengths` and column indices in `slots`."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        return cls(
            np.concatenate([matrix.lengths for matrix in matrices]),
            np.concatenate([matrix.slots for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return replace(self, values=values.astype(np.float32, copy=False))

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        entry_idx = concat_ranges(
            lengths_to_offsets(self.lengths)[row_idx], self.lengths[row_idx]
        )
        return SparseRows(
            self.lengths[row_idx], self.slots[entry_idx], self.values[entry_idx]
        )

    def narrowed(self) -> tuple["SparseRows", np.ndarray]:
        """Drop empty columns; return the matrix and the original indices of its columns."""
        used_columns, column_idx = np.unique(self.slots, return_inverse=True)
        return replace(self, slots=column_idx), used_columns

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, self.lengths, axis=-1)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self))
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            entry_values, lengths_to_offsets(self.lengths[is_nonempty])[:-1]
        )
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the inner product of each vector in `weights` with each row."""
        return np.array(
            [self.row_sums(vector[self.slots] * self.values) for vector in weights]
        )

    def weighted_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows for each vector in `row_weights`."""
        scaled = self.per_entry(row_weights) * self.values
        return np.array(
            [np.bincount(self.slots, entries, width) for entries in scaled], float
        )
