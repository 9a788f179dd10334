"""A path-compressed trie of ordered sets for Jaccard set-similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import Self

import numpy as np

from tabwright.llm.arrays import run_start_mask

# Probes are processed in batches whose token membership matrix has at most this many cells.
MEMBERSHIP_CELLS = 32 * 1024 * 1024


@dataclass(frozen=True)
class OrderedSets:
    """Sets of tokens in ascending order. ``sizes`` also counts tokens omitted because they occur in no other set."""

    tokens: list[np.ndarray]
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.tokens)

    def take(self, members: np.ndarray) -> Self:
        return type(self)(
            [self.tokens[member] for member in members], self.sizes[members]
        )


@dataclass
class _Node:
    edge: np.ndarray
    ending_here: np.ndarray
    # Pruning bounds over the subtree's sets: min and max remaining tokens, and min set size excluding those tokens.
    least_remaining: int
    most_remaining: int
    least_passed: int
    children: list[Self] = field(default_factory=list)


class PrefixTree:
    def __init__(self, sets: OrderedSets):
        self.sizes = sets.sizes
        self.vocabulary = np.sort(np.concatenate(sets.tokens))
        self.vocabulary = self.vocabulary[run_start_mask(self.vocabulary)]
        paths = [self.vocabulary.searchsorted(tokens) for tokens in sets.tokens]
        lengths = np.array([len(path) for path in paths])
        sorted_members = np.array(
            sorted(
                range(len(paths)),
                key=lambda member: paths[member].astype(">u4").tobytes(),
            )
        )
        self.roots: list[_Node] = []
        stack = [(self.roots, sorted_members, 0)]
        while stack:
            siblings, members, start = stack.pop()
            first_path = paths[members[0]]
            end = start + _common_prefix_length(
                first_path[start:], paths[members[-1]][start:]
            )
            remaining = lengths[members] - end
            consumed = self.sizes[members] - remaining
            node = _Node(
                first_path[start:end],
                members[remaining == 0],
                remaining.min(),
                remaining.max(),
                consumed.min(),
            )
            siblings.append(node)
            if len(child_members := members[remaining > 0]):
                branch_starts = np.flatnonzero(
                    run_start_mask(
                        np.array([paths[member][end] for member in child_members])
                    )
                )
                stack.extend(
                    (node.children, branch, end)
                    for branch in np.split(child_members, branch_starts[1:])
                )

    def matches(
        self, probes: OrderedSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for probes with Jaccard similarity to the set of at least ``threshold``."""
        batch_size = max(1, MEMBERSHIP_CELLS // len(self.vocabulary))
        for start in range(0, len(probes), batch_size):
            batch = np.arange(start, min(start + batch_size, len(probes)))
            for member, matched in self._descend(probes.take(batch), threshold):
                yield member, batch[matched]

    def _descend(
        self, probes: OrderedSets, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Search the trie depth-first, computing each edge's overlap once for all sets below it. A probe is pruned
        from a subtree as soon as even the best-case remaining length cannot reach the threshold.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        n_tokens = len(self.vocabulary)
        tokens = np.concatenate(probes.tokens)
        probe_ids = np.repeat(
            np.arange(len(probes)),
            [len(probe_tokens) for probe_tokens in probes.tokens],
        )
        token_ids = self.vocabulary.searchsorted(tokens) % n_tokens
        is_known = self.vocabulary[token_ids] == tokens
        probe_ids = probe_ids[is_known]
        token_ids = token_ids[is_known]
        membership = np.zeros((n_tokens, len(probes)), np.uint8)
        membership[token_ids, probe_ids] = 1
        probe_token_keys = probe_ids * n_tokens + token_ids
        probe_ends = np.cumsum(np.bincount(probe_ids, minlength=len(probes)))

        stack = [(root, np.arange(len(probes)), 0) for root in self.roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[
                active
            ].astype(np.int64)
            last_token_id = node.edge[-1] if len(node.edge) else -1
            probe_remaining = probe_ends[active] - probe_token_keys.searchsorted(
                active * n_tokens + last_token_id, "right"
            )
            best_remaining = np.minimum(
                np.maximum(probe_remaining, node.least_remaining), node.most_remaining
            )
            sizes = probes.sizes[active]
            can_match = meets_threshold(
                overlap + np.minimum(probe_remaining, best_remaining),
                sizes + node.least_passed + best_remaining,
            )
            if not can_match.any():
                continue
            active, overlap, sizes = (
                active[can_match],
                overlap[can_match],
                sizes[can_match],
            )
            for member in node.ending_here:
                yield member, active[
                    meets_threshold(overlap, sizes + self.sizes[member])
                ]
            stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
