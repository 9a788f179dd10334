"""An impact-ordered inverted index of integer vectors with exact score-at-a-time search (Anh and Moffat, 2006)."""

from collections.abc import Iterator

import numpy as np

from tabwright.llm.arrays import run_start_mask

IMPACT_LEVELS = 16
# A query terminates early once its candidates shrink to this fraction of the vectors, or once rescoring them is cheaper
# than reading the remaining postings. Rescoring one component costs about as much as RESCORING_COST postings.
RESCORE_FRACTION = 1 / 64
RESCORING_COST = 2
# Check for early termination before any level that would put at least 1 / PROOF_ATTEMPTS of the postings between checks.
PROOF_ATTEMPTS = 8


class ImpactIndex:
    """An inverted index whose segments each list the vectors that share a quantised value (impact) in one dimension.

    ``n_read`` is the total number of postings read by all queries so far. Each query reads at most ``n_postings``.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        step = max(1, -(-int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS))
        impacts = np.rint(vectors / step).astype(np.int8)
        self.n_postings = np.count_nonzero(impacts)
        self.n_read = 0
        # Allow for rounding error in the float32 accumulators, whose terms are at most twice the exact terms.
        margin = np.linalg.norm(vectors, axis=1) * (vectors.shape[1] + 8) * 2.0**-21
        residuals = vectors.astype(float)
        self.levels = []
        for level in range(IMPACT_LEVELS, 0, -1):
            dimensions, vector_ids = np.nonzero(np.abs(impacts.T) == level)
            values = impacts[vector_ids, dimensions].astype(float) * step
            residuals[vector_ids, dimensions] -= values
            order = np.argsort(values, kind="stable")
            dimensions = dimensions[order]
            vector_ids = vector_ids[order]
            values = values[order]
            starts = np.flatnonzero(run_start_mask(dimensions) | run_start_mask(values))
            segments = list(
                zip(
                    dimensions[starts],
                    values[starts].astype(np.float32),
                    np.split(vector_ids, starts[1:]),
                )
            )
            self.levels.append(
                (
                    segments,
                    len(vector_ids),
                    (np.linalg.norm(residuals, axis=1) + margin).astype(np.float32),
                )
            )

    def best(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index, top ``k`` vector ids by inner product (lowest id first on ties), and scores."""
        for query_index, candidates in self.possible_members(queries, k):
            scores = self.vectors[candidates] @ queries[query_index]
            order = np.argsort(-scores, kind="stable")[:k]
            yield query_index, candidates[order], scores[order]

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and top-k candidates, accumulating segments by descending impact until few remain.

        By the Cauchy-Schwarz inequality, a score differs from its accumulator by at most the query norm times the norm
        of the vector's residual. A vector is pruned once its upper bound is below all exact scores of the current top k.
        """
        (n_vectors, n_dims), n_remaining = self.vectors.shape, self.n_postings
        active = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T, np.float32)
        query_norms = np.linalg.norm(queries, axis=1).astype(np.float32)
        accumulators = np.zeros((n_vectors, len(queries)), np.float32)
        n_since_check = 0
        for n_levels_read, (segments, n_postings, residual_norms) in enumerate(
            self.levels, 1
        ):
            for dimension, impact, vector_ids in segments:
                accumulators[vector_ids] += impact * weights[dimension]
            n_since_check = n_since_check + n_postings
            n_remaining = n_remaining - n_postings
            self.n_read += n_postings * len(active)
            is_last = n_levels_read == len(self.levels)
            if (
                not is_last
                and (n_since_check + self.levels[n_levels_read][1]) * PROOF_ATTEMPTS
                < self.n_postings
            ):
                continue
            estimates = np.ascontiguousarray(accumulators.T)
            error_bounds = np.outer(query_norms[active], residual_norms)
            top_k = np.argpartition(estimates, -min(k, n_vectors), axis=1)[:, -k:]
            thresholds = np.einsum(
                "qkd,qd->qk", self.vectors[top_k], queries[active]
            ).min(axis=1, keepdims=True)
            is_candidate = estimates + error_bounds >= np.nextafter(
                thresholds.astype(np.float32), -np.inf
            )
            max_candidates = max(
                k,
                n_vectors * RESCORE_FRACTION,
                n_remaining / (RESCORING_COST * max(n_dims, 1)),
            )
            is_done = is_last | (
                np.count_nonzero(is_candidate, axis=1) <= max_candidates
            )
            yield from zip(active[is_done], map(np.flatnonzero, is_candidate[is_done]))
            active, n_since_check = active[~is_done], 0
            weights = weights.compress(~is_done, axis=1)
            accumulators = accumulators.compress(~is_done, axis=1)
            if not len(active):
                return
