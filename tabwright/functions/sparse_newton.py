"""Per-block contributions to the Newton step of a logistic regression with high-cardinality one-hot features.

Each row has at most one active indicator per column, so the Hessian of a column's indicators is diagonal. A block
contains every row of its local (``own``) indicators and can therefore eliminate them from the Newton system (Schur
complement). Only the ``shared`` coefficients remain: the other indicators, then the dense features, then the intercept.
"""

import sys
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tabwright.functions.logistic import log_losses, sigmoid

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SparseBlock(NamedTuple):
    """Rows sorted into runs with identical indicators, with the offset of each run in ``starts``.

    ``measures`` has one row per dense feature, plus a row of ones for the intercept. For each run, ``own_of`` is an
    index into ``own`` and ``shared_of`` holds indices into the shared coefficients. The index one past the end is a
    sentinel for no indicator.
    """

    labels: np.ndarray
    measures: np.ndarray
    starts: np.ndarray
    own: np.ndarray
    own_of: np.ndarray
    shared_of: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, shared: np.ndarray, size: int) -> Self:
        active = rows["active"].combine_chunks()
        positions = np.full(size + 1, len(shared), np.int32)
        lengths, positions[shared] = active.value_lengths().to_numpy(), np.arange(
            len(shared)
        )
        indices = np.full((len(rows), max(1, lengths.max())), size)
        indices[np.arange(indices.shape[1]) < lengths[:, None]] = (
            active.flatten().to_numpy()
        )
        order = np.lexsort(indices.T)
        starts = np.flatnonzero(np.diff(indices[order], axis=0, prepend=-1).any(axis=1))
        indices = indices[order[starts]]
        own, own_of = np.unique(
            np.where(positions[indices] < len(shared), size, indices).min(axis=1),
            return_inverse=True,
        )
        measures = (
            rows["measures"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)[order]
            .T.copy()
        )
        return cls(
            rows["label"].to_numpy()[order],
            measures,
            starts,
            own[own < size],
            own_of,
            positions[indices].T.copy(),
        )

    def _per_run(
        self, coefficients: np.ndarray, shared: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return per-row margins, errors and Hessian-weighted dense features, and per-run sums of the last two."""
        run_margins = np.append(coefficients[shared], 0)[self.shared_of].sum(axis=0)
        run_margins += np.append(coefficients[self.own], 0)[self.own_of]
        margins = run_margins.repeat(np.diff(self.starts, append=len(self.labels)))
        margins += coefficients[-len(self.measures) :] @ self.measures
        probs = sigmoid(margins)
        errors = probs - self.labels
        weighted = probs * (1 - probs) * self.measures
        return (
            margins,
            errors,
            weighted,
            np.add.reduceat(errors, self.starts),
            np.add.reduceat(weighted, self.starts, 1),
        )

    def _per_own(self, run_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.own_of, run_values, len(self.own) + 1)[:-1]

    def equations(
        self, coefficients: np.ndarray, shared: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Return the log loss, and the shared coefficients' gradient and Hessian after eliminating the local ones."""
        margins, errors, weighted, run_errors, run_weighted = self._per_run(
            coefficients, shared
        )
        size = len(shared) + 1
        dense = slice(size - 1 - len(weighted), size - 1)
        gradient = np.zeros(size)
        hessian = np.zeros((size, size))
        cross_hessian = np.zeros((len(self.own) + 1, size))
        for positions in self.shared_of:
            gradient += np.bincount(positions, run_errors, size)
            hessian[:, dense] += np.column_stack(
                [np.bincount(positions, weights, size) for weights in run_weighted]
            )
            np.add.at(
                cross_hessian.ravel(), self.own_of * size + positions, run_weighted[-1]
            )
            for other_positions in self.shared_of:
                np.add.at(
                    hessian.ravel(),
                    positions * size + other_positions,
                    run_weighted[-1],
                )
        hessian[dense] = hessian[:, dense].T
        gradient[dense], hessian[dense, dense] = (
            self.measures @ errors,
            weighted @ self.measures.T,
        )
        cross_hessian[:-1, dense] = np.column_stack(
            list(map(self._per_own, run_weighted))
        )
        scales = (self._per_own(run_weighted[-1]) + penalty) ** -0.5
        cross_hessian = cross_hessian[:-1]
        cross_hessian *= scales[:, None]
        gradient -= (
            scales * (self._per_own(run_errors) + penalty * coefficients[self.own])
        ) @ cross_hessian
        hessian -= cross_hessian.T @ cross_hessian
        return [
            log_losses(margins, self.labels).sum(),
            gradient[:-1],
            hessian[:-1, :-1],
        ]

    def own_step(
        self,
        coefficients: np.ndarray,
        shared: np.ndarray,
        penalty: float,
        shared_step: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the local indicators, their step given ``shared_step``, and their share of the predicted decrease."""
        *_, run_errors, run_weighted = self._per_run(coefficients, shared)
        gradient_delta = run_weighted[-1] * np.append(shared_step, 0)[
            self.shared_of
        ].sum(axis=0)
        gradient_delta += shared_step[-len(run_weighted) :] @ run_weighted
        gradient = self._per_own(run_errors) + penalty * coefficients[self.own]
        hessian_diag = self._per_own(run_weighted[-1]) + penalty
        return (
            self.own,
            -(gradient + self._per_own(gradient_delta)) / hessian_diag,
            gradient @ (gradient / hessian_diag) / 2,
        )
