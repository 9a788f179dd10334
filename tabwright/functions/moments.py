"""Multi-column running moments that can be computed per batch and merged."""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CoMoments(NamedTuple):
    """Row count, column means, and sums of cross-products of deviations from the means."""

    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "CoMoments":
        """Compute the moments, skipping rows that contain non-finite values."""
        rows = rows[np.isfinite(rows).all(axis=1)]
        n_rows, n_columns = rows.shape
        if not n_rows:
            return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))
        # Shift by the first row so constant columns are exactly 0, with no rounding error.
        shifted = rows - rows[0]
        offsets = shifted.mean(axis=0)
        shifted -= offsets
        return cls(n_rows, rows[0] + offsets, shifted.T @ shifted)

    def merge(self, other: "CoMoments") -> "CoMoments":
        """Merge two summaries using the pairwise update of Chan, Golub and LeVeque (1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.means - self.means
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return CoMoments(n, self.means + delta * (other.n / n), products)

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.n], self.means, self.products.ravel()])

    @classmethod
    def unpack(cls, packed: np.ndarray, n_columns: int) -> "CoMoments":
        return cls(
            int(packed[0]),
            packed[1 : n_columns + 1],
            packed[n_columns + 1 :].reshape(n_columns, n_columns),
        )
