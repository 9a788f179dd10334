"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each feature of an item adds its weight to the emission score of label 1. Each pair of adjacent items adds a transition
score for its labels, using one transition matrix if the items are tied and another if they are not.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tabwright.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class LinearChainCRF:
    weights: dict[str, float]
    # Indexed as [is_tied][previous label][current label].
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], is_tied: Sequence[bool]
    ) -> list[bool]:
        """Return the most probable label sequence using the Viterbi algorithm. Equal scores resolve to label 0."""
        best_0, best_1, backpointers = 0.0, 0.0, []
        for item_features, tied in zip(features, is_tied):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[tied] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            emission = sum(
                [self.weights.get(feature, 0.0) for feature in item_features]
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + emission,
            )
        label, labels = best_1 > best_0, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


@dataclass(frozen=True)
class LabelledSequences:
    """Labelled sequences concatenated into flat arrays. Item ``owners[i]`` has the feature ``names[features[i]]``."""

    lengths: np.ndarray
    labels: np.ndarray
    is_tied: np.ndarray
    owners: np.ndarray
    features: np.ndarray
    names: list[str]


def fit_crf(sequences: LabelledSequences, penalty: float = 1.0) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood minus the L2 term ``penalty * ||w||**2 / 2``."""
    params = _minimise_bfgs(
        make_crf_objective(sequences, penalty), np.zeros(len(sequences.names) + 8)
    )
    return LinearChainCRF(
        dict(zip(sequences.names, params[:-8].tolist())),
        params[-8:].reshape(2, 2, 2).tolist(),
    )


def make_crf_objective(
    sequences: LabelledSequences, penalty: float
) -> Callable[[np.ndarray], tuple[float, np.ndarray]]:
    """Return a function mapping the parameters (weights, then transitions) to loss and gradient by forward-backward."""
    lengths = sequences.lengths[sequences.lengths > 0]
    offsets = lengths_to_offsets(lengths)
    labels = sequences.labels.astype(int)
    n_items = len(sequences.labels)
    items_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    successors = concat_ranges(offsets[:-1] + 1, lengths - 1)
    tied = sequences.is_tied.astype(int)
    observed_counts = np.bincount(
        4 * tied[successors] + 2 * labels[successors - 1] + labels[successors],
        minlength=8,
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.zeros((n_items, 2))
        emissions[:, 1] = np.bincount(
            sequences.owners, params[sequences.features], n_items
        )
        log_potentials = params[-8:].reshape(2, 2, 2)[tied] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros((n_items, 2))
        for items in items_by_step:
            forward[items] = np.logaddexp(
                *(forward[items - 1, :, None] + log_potentials[items]).transpose(
                    1, 0, 2
                )
            )
        for items in reversed(items_by_step):
            backward[items - 1] = np.logaddexp(
                *(log_potentials[items] + backward[items, None, :]).transpose(2, 0, 1)
            )
        log_z = np.logaddexp(*forward[offsets[1:] - 1].T)
        backward -= np.repeat(log_z, lengths)[:, None]
        pair_marginals = np.exp(
            forward[successors - 1, :, None]
            + log_potentials[successors]
            + backward[successors, None, :]
        )
        expected_counts = np.concatenate(
            [
                pair_marginals[tied[successors] == flag].sum(axis=0).ravel()
                for flag in (0, 1)
            ]
        )
        residuals = np.exp(forward[:, 1] + backward[:, 1]) - labels
        feature_gradient = np.bincount(
            sequences.features, residuals[sequences.owners], len(sequences.names)
        )
        loss = log_z.sum() - emissions[:, 1] @ labels - params[-8:] @ observed_counts
        gradient = np.concatenate([feature_gradient, expected_counts - observed_counts])
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return loss_and_gradient


def _minimise_bfgs(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise a strictly convex objective by BFGS with backtracking, until the predicted decrease is negligible."""
    loss, gradient = objective(params)
    inverse_hessian = np.eye(len(params))
    while True:
        step = -inverse_hessian @ gradient
        if -gradient @ step <= tolerance * max(loss, 1.0):
            return params
        step /= max(1.0, np.linalg.norm(step))
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 3
        gradient_delta = trial[1] - gradient
        projection = np.eye(len(params)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        params, (loss, gradient) = params + step, trial
