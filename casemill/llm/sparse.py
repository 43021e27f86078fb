"""Sparse matrices of hashed text features for the linear classifiers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row `i` spans `bounds[i]:bounds[i + 1]` of `slots` and `values`. Slot 0 (intercept) is always 1."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls,
        occurrences: Iterable[tuple[np.ndarray, np.ndarray]],
        n_rows: int,
        bits: int,
    ) -> "SparseRows":
        """Count features, given as arrays of row indices and unsigned hashes, into `2 ** bits` slots.

        Each value is the square root of the slot's relative frequency in its row. This gives long and short texts the
        same norm and keeps a heavily repeated feature from dominating.
        """
        key_dtype = np.promote_types(np.min_scalar_type(n_rows << bits), np.uint32)
        keys = [np.arange(n_rows, dtype=key_dtype) << bits]
        for rows, hashes in occurrences:
            slots = (hashes >> (8 * hashes.itemsize - bits)).astype(
                key_dtype, copy=False
            )
            keys.append(
                (rows.astype(key_dtype, copy=False) << bits) | np.maximum(slots, 1)
            )
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        bounds = np.append(np.searchsorted(unique_keys, keys[0]), len(unique_keys))
        values = np.sqrt(
            counts / np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
        )
        values[bounds[:-1]] = 1
        return cls(
            bounds,
            (unique_keys & ((1 << bits) - 1)).astype(np.int32),
            values.astype(np.float32),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (self.slots[start:end], self.values[start:end])
            for start, end in pairwise(self.bounds)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a dense vector."""
        return np.add.reduceat(
            weights.take(self.slots) * self.values, self.bounds[:-1], dtype=np.float64
        )

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Filter rows by a boolean mask."""
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(row_mask, sizes)
        return SparseRows(
            np.cumsum([0, *sizes[row_mask]]),
            self.slots[entry_mask],
            self.values[entry_mask],
        )
