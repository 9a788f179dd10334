"""Decision trees over binned features. A tree is serialized to one byte string, both for tasks and for saved models."""

import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel feature indices for leaves: an OPEN leaf can still be split, a CLOSED leaf cannot.
OPEN, CLOSED = -1, -2
# The top levels of a tree are traversed with bitmaps, 64 rows at a time. Deeper levels have too many nodes to benefit.
BITWISE_LEVELS = 7
# Bitwise traversal is also not worthwhile below this row count or above this total bin count across features.
MIN_BITWISE_ROWS = 16_000
MAX_BITWISE_BINS = 2_048
# Linear search beats binary search for up to this many bin edges, given at least this many rows per edge.
MAX_LINEAR_SEARCH_EDGES = 32
ROWS_PER_EDGE = 200


class BinnedRows(NamedTuple):
    """Binned feature matrix. ``bins`` has shape (n_features, n_rows), and ``widths`` is the bin count per feature.

    ``at_least`` holds one bitmap per bin of each feature, with a bit set for every row in that bin or a higher one.
    """

    bins: np.ndarray
    widths: np.ndarray
    at_least: np.ndarray | None

    @classmethod
    def of(cls, bins: np.ndarray, bin_counts: np.ndarray) -> Self:
        n_rows = bins.shape[1]
        if n_rows < MIN_BITWISE_ROWS or bin_counts.sum() > MAX_BITWISE_BINS:
            return cls(bins, bin_counts, None)
        at_least = np.empty((bin_counts.sum(), (n_rows + 63) // 64), np.uint64)
        bit_plane = np.zeros_like(at_least[0])
        for feature_bins, bitmaps in zip(
            bins, np.split(at_least, bin_counts.cumsum()[:-1]), strict=True
        ):
            # Process the bin indices from the least significant bit. Each bit doubles the number of bitmaps built.
            bitmaps[0], bit = ~np.uint64(0), 1
            while bit < len(bitmaps):
                bit_plane.view(np.uint8)[: (n_rows + 7) // 8] = np.packbits(
                    feature_bins & bit
                )
                upper = bitmaps[bit : 2 * bit]
                np.bitwise_and(bitmaps[: len(upper)], bit_plane, out=upper)
                bitmaps[:bit] |= bit_plane
                bit *= 2
        return cls(bins, bin_counts, at_least)


class Tree(NamedTuple):
    """A decision tree stored in level order, so the children of the j-th split are nodes 2j + 1 and 2j + 2.

    ``values`` and ``features`` have one entry per node, and ``gains`` one per split. ``sides`` records, for each split
    and each bin of its feature, whether the bin goes right. This supports both numeric and categorical features.
    """

    depth: int
    values: np.ndarray
    gains: np.ndarray
    features: np.ndarray
    sides: np.ndarray

    @classmethod
    def seedling(cls) -> Self:
        return cls(0, np.zeros(1), np.empty(0), np.array([OPEN]), np.empty(0, bool))

    def pack(self) -> bytes:
        floats = np.concatenate(
            [[self.depth, len(self.values), len(self.sides)], self.values, self.gains]
        )
        return b"".join(
            [floats.astype("<f8"), self.features.astype("<i4"), np.packbits(self.sides)]
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Self:
        depth, n_nodes, n_sides = map(int, np.frombuffer(packed, "<f8", 3))
        floats = np.frombuffer(packed, "<f8", 3 + n_nodes + n_nodes // 2)
        features = np.frombuffer(packed, "<i4", n_nodes, floats.nbytes)
        sides = np.unpackbits(
            np.frombuffer(packed, np.uint8, -1, floats.nbytes + features.nbytes),
            count=n_sides,
        )
        return cls(
            depth,
            floats[3 : 3 + n_nodes],
            floats[3 + n_nodes :],
            features,
            sides.view(bool),
        )

    def leaves(
        self, bins: np.ndarray, bin_counts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each row index in ``rows``. ``bins`` has shape (n_features, n_rows)."""
        return take_unchecked(
            *self.walked(BinnedRows.of(bins.take(rows, axis=1), bin_counts), len(rows))
        )

    def walked(self, rows: BinnedRows, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree and return the leaf for each path ID and the path ID of each of the first ``n_rows`` rows."""
        bins, bin_counts, at_least = rows
        n_levels = 0 if at_least is None else min(self.depth, BITWISE_LEVELS)
        path_nodes, paths = self._walked_bitwise(rows, n_rows, n_levels)
        if n_levels == self.depth:
            return path_nodes, paths
        is_split = self.features >= 0
        # Treat a leaf as a self-loop that tests the feature with the fewest bins.
        node_features = np.where(is_split, self.features, bin_counts.argmin())
        sizes = bin_counts[node_features]
        next_nodes = np.where(
            is_split, 2 * is_split.cumsum() - 1, np.arange(len(sizes))
        ).repeat(sizes)
        next_nodes[is_split.repeat(sizes)] += self.sides
        starts = sizes.cumsum() - sizes
        offsets = node_features * bins.shape[1]
        row_indices = np.arange(n_rows)
        # A path ID is a (node, bin) pair. Map it directly to the next node's offset into bins and its first path ID.
        next_offsets = offsets[next_nodes]
        next_paths = starts[next_nodes]
        if n_levels:
            paths = take_unchecked(starts[path_nodes], paths) + take_unchecked(
                bins, take_unchecked(offsets[path_nodes], paths) + row_indices
            )
        else:
            paths = bins[node_features[0], :n_rows].astype(np.intp)
        for _ in range(n_levels + 1, self.depth):
            flat_indices = take_unchecked(next_offsets, paths)
            paths = take_unchecked(next_paths, paths)
            flat_indices += row_indices
            paths += take_unchecked(bins, flat_indices)
        return next_nodes, paths

    def _walked_bitwise(
        self, rows: BinnedRows, n_rows: int, n_levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bitmap version of ``walked`` for the top levels. A path ID has one bit per level, set for a right branch."""
        path_nodes = np.zeros(1, np.intp)
        if not n_levels:
            return path_nodes, np.zeros(n_rows, np.intp)
        is_split = self.features >= 0
        left = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split)))
        children = np.column_stack([left, left + is_split])
        split_features = self.features[is_split]
        # A row goes right if it is at or above an odd number of the bins where the split's direction flips.
        sizes = rows.widths[split_features]
        starts = sizes.cumsum() - sizes
        flips = self.sides.copy()
        flips[1:] ^= self.sides[:-1]
        flips[starts] = self.sides[starts]
        flip_indices = np.flatnonzero(flips)
        split_ids = np.searchsorted(starts, flip_indices, "right") - 1
        bitmap_ids = (
            flip_indices
            + ((rows.widths.cumsum() - rows.widths)[split_features] - starts)[split_ids]
        )
        is_first = np.diff(split_ids, prepend=-1) > 0
        first_bitmap_ids = bitmap_ids[is_first]
        extra_flips = np.column_stack([split_ids, bitmap_ids])[~is_first][::-1].tolist()
        paths = np.zeros(n_rows, np.uint8)
        node_masks = rows.at_least[:1]
        node = 0
        split = 0
        for level in range(1, n_levels + 1):
            parents = np.flatnonzero(is_split[node : node + len(node_masks)])
            level_splits = slice(split, split + len(parents))
            node = node + len(node_masks)
            split = split + len(parents)
            node_masks = (
                node_masks if len(parents) == len(node_masks) else node_masks[parents]
            )
            right = rows.at_least.take(first_bitmap_ids[level_splits], axis=0)
            while extra_flips and extra_flips[-1][0] < split:
                split_id, bitmap_id = extra_flips.pop()
                bits = right[split_id - level_splits.start]
                bits ^= rows.at_least[bitmap_id]
            right &= node_masks
            paths += paths
            paths += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=n_rows
            )
            path_nodes = children[path_nodes].ravel()
            if level < n_levels:
                child_masks = np.empty((2 * len(right), right.shape[1]), np.uint64)
                np.bitwise_xor(node_masks, right, out=child_masks[::2])
                child_masks[1::2], node_masks = right, child_masks
        return path_nodes, paths.astype(np.intp)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in bounds. Wrap mode is a third faster than the default, which raises."""
    return values.take(indices, mode="wrap")


def get_bin_counts(edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.array([len(feature_edges) + 1 for feature_edges in edges])


def bin_values(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Map (n_rows, n_features) values to (n_features, n_rows) bin indices. A value on an edge goes to the higher bin."""
    bins = np.empty(values.shape[::-1], np.min_scalar_type(max(map(len, edges))))
    for feature, feature_edges in enumerate(edges):
        if len(feature_edges) > min(
            MAX_LINEAR_SEARCH_EDGES, len(values) / ROWS_PER_EDGE
        ):
            bins[feature] = np.searchsorted(feature_edges, values[:, feature], "right")
        else:
            column, bins[feature] = np.ascontiguousarray(values[:, feature]), len(
                feature_edges
            )
            for edge in feature_edges:
                bins[feature] -= (column < edge).view(np.uint8)
    return bins


def add_tree_predictions(
    margins: np.ndarray, trees: Iterable[bytes], rows: BinnedRows
) -> np.ndarray:
    """Return ``margins`` plus the per-row predictions of each serialized tree."""
    margins = margins.astype(float)
    for tree in map(Tree.unpack, trees):
        leaves, paths = tree.walked(rows, len(margins))
        margins += take_unchecked(tree.values[leaves], paths)
    return margins


def forest_margins(
    values: np.ndarray,
    edges: Sequence[Sequence[float]],
    start: float,
    trees: Iterable[bytes],
) -> np.ndarray:
    return add_tree_predictions(
        np.full(len(values), start),
        trees,
        BinnedRows.of(bin_values(values, edges), get_bin_counts(edges)),
    )
