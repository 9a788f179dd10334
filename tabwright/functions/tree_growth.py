"""A single gradient boosting pass: build per-block histograms, then find splits from their aggregated sums.

Growing one tree at a time would take a Spark job per level of every tree. Instead, consecutive trees are pipelined,
each one level behind the previous tree, so a pass adds a level to every partial tree (``drafts``) and completes the
oldest. A partial tree selects splits using gradients from the current predictions of the earlier trees. The oldest is
preceded only by complete trees, so every leaf value is an exact Newton step, as in standard boosting.

Gradients are quantised to a grid on which their sums are exact, so the trees do not depend on how rows are partitioned.
"""

import hashlib
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from tabwright.functions.logistic import log_losses, sigmoid, total_log_loss
from tabwright.functions.trees import (
    CLOSED,
    OPEN,
    BinnedRows,
    Tree,
    get_bin_counts,
    bin_values,
    take_unchecked,
    add_tree_predictions,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of distinct bin patterns in a bundle of dependent features, such as the indicators and group means of
# one column. A quarter of this value limits the patterns of other bundles, and the number of features in any bundle.
BUNDLE_PATTERNS = 200
# Rows sampled and candidate bundles considered when choosing a feature's bundle. The choice is verified on all rows.
PROBED_ROWS = 4_096
MAX_BUNDLE_CANDIDATES = 32
# Minimum rows per cell for bundles to share a joint histogram. With fewer, marginalising costs more than another scan.
ROWS_PER_CELL = 4
# If fewer than this fraction of rows contribute to a partial tree, filter to those rows before scanning.
FULL_SCAN_FRACTION = 0.7


class BoostingConfig(NamedTuple):
    """All settings that, together with the data, determine the fitted trees.

    ``start`` is the initial prediction. If ``watches`` is set, validation rows are excluded from training. ``widths``
    is the number of bins per feature, and ``unordered`` lists the categorical features.
    """

    is_logistic: bool
    start: float
    grid: float
    positive_weight: float
    watches: bool
    widths: tuple[int, ...]
    unordered: tuple[int, ...]
    max_depth: int
    learning_rate: float
    min_leaf_rows: int
    row_fraction: float
    feature_fraction: float
    min_split_gain: float
    leaf_penalty: float
    seed: int


class BoostingStep(NamedTuple):
    """State for one pass: ``recent`` trees not yet in the stored margins, and partial trees from ``round_no`` on."""

    recipe: BoostingConfig
    recent: list[bytes]
    round_no: int
    drafts: list[bytes]


class FeatureBundle(NamedTuple):
    """A set of ``features`` encoded as one code per row, with a matrix mapping codes to their ``bins``.

    For a single feature, ``codes`` and ``to_bins`` are None and its bin indices serve as codes. ``most_rows`` is the
    maximum row count of any code.
    """

    features: list[int]
    codes: np.ndarray | None
    bins: np.ndarray
    n_codes: int
    to_bins: np.ndarray | None
    most_rows: int


@dataclass(eq=False)
class BinnedBlock:
    """A block of binned rows, with validation rows last.

    Blocks are sent to a worker on every pass, so two-bin features are bit-packed (``flags``), 0/1 labels are stored as
    booleans, and cached properties are excluded from pickling.
    """

    keys: np.ndarray
    short_labels: np.ndarray
    n_watched: int
    widths: np.ndarray
    lines: np.ndarray
    flags: np.ndarray
    bundles: list[FeatureBundle]

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def labels(self) -> np.ndarray:
        return self.short_labels.astype(float, copy=False)

    @cached_property
    def bins(self) -> np.ndarray:
        bins = np.empty((len(self.widths), len(self.keys)), self.lines.dtype)
        bins[self.widths > 2] = self.lines
        for feature, bits in zip(
            np.flatnonzero(self.widths <= 2), self.flags, strict=True
        ):
            bins[feature] = np.unpackbits(bits, count=len(self.keys))
        return bins

    @cached_property
    def rows(self) -> BinnedRows:
        """The rows in the layout used for tree traversal, shared by all fits in a pass."""
        return BinnedRows.of(self.bins, self.widths)

    @cached_property
    def _joint_codes(self) -> dict[tuple[int, ...], np.ndarray]:
        return {}

    def joint_codes(self, group: Sequence[FeatureBundle]) -> np.ndarray:
        """Combine several bundles into one mixed-radix code per row, with the first bundle least significant.

        Results are cached and shared by the partial trees in a pass.
        """
        cache = self._joint_codes
        key = tuple(bundle.features[0] for bundle in group)
        if key not in cache:
            # Evict the oldest entry so the cache size never exceeds the number of bundles.
            if len(cache) == len(self.bundles):
                del cache[next(iter(cache))]
            *lower, highest = [
                self.bins[bundle.features[0]] if bundle.codes is None else bundle.codes
                for bundle in group
            ]
            cache[key] = highest.astype(
                np.min_scalar_type(math.prod(bundle.n_codes for bundle in group))
            )
            for bundle, codes in zip(group[-2::-1], lower[::-1], strict=True):
                cache[key] *= bundle.n_codes
                cache[key] += codes
        return cache[key]


def binned_block(
    keys: np.ndarray,
    labels: np.ndarray,
    watched: np.ndarray,
    values: np.ndarray,
    edges: Sequence[Sequence[float]],
) -> BinnedBlock:
    order = np.argsort(watched, kind="stable")
    widths = get_bin_counts(edges)
    bins = bin_values(values, edges).take(order, axis=1)
    labels = (
        labels == 1
        if np.array_equal(labels, labels == 1) and not np.signbit(labels).any()
        else labels
    )
    wide_bins = bins[widths > 2]
    flags = np.packbits(bins[widths <= 2], axis=1)
    return BinnedBlock(
        keys[order],
        labels[order],
        int(watched.sum()),
        widths,
        wide_bins,
        flags,
        list(_bundle_features(bins, widths)),
    )


def _bundle_features(bins: np.ndarray, widths: np.ndarray) -> Iterator[FeatureBundle]:
    """Bundle dependent features first, regardless of position, then any others that fit within the size limits."""
    patterns = [
        _BinPatterns([feature], bins[feature], width)
        for feature, width in enumerate(widths.tolist())
    ]
    bin_indices = np.split(np.arange(widths.sum()), widths.cumsum()[:-1])
    patterns = _merge_patterns(patterns, lambda n_wide, n_narrow: n_wide + n_narrow - 1)
    patterns = _merge_patterns(
        patterns, lambda n_wide, n_narrow: n_wide * n_narrow // 4
    )
    for features, codes, n_codes in _merge_patterns(
        patterns, lambda *_: BUNDLE_PATTERNS // 4
    ):
        bundle_bins = np.concatenate([bin_indices[feature] for feature in features])
        to_bins = None
        if len(features) > 1:
            example_rows = np.empty(n_codes, np.intp)
            example_rows[codes] = np.arange(len(codes))
            one_hot = [
                np.arange(widths[feature])[:, None] == bins[feature, example_rows]
                for feature in features
            ]
            to_bins = np.vstack(one_hot).astype(float)
        max_rows = int(np.bincount(codes).max())
        yield FeatureBundle(
            features,
            None if to_bins is None else codes,
            bundle_bins,
            n_codes,
            to_bins,
            max_rows,
        )


class _BinPatterns(NamedTuple):
    features: list[int]
    codes: np.ndarray
    n_codes: int


def _merge_patterns(
    parts: Sequence[_BinPatterns], max_patterns: Callable[[int, int], int]
) -> list[_BinPatterns]:
    """Greedily merge each part into the wider one that gains the fewest patterns, subject to ``max_patterns``."""

    def encode_pairs(
        wide: _BinPatterns, narrow: _BinPatterns, n_rows: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        joint = (
            wide.codes[:n_rows].astype(np.intp) * narrow.n_codes + narrow.codes[:n_rows]
        )
        return joint, np.bincount(joint) > 0

    merged = []
    for part in sorted(parts, key=lambda p: -p.n_codes):
        candidates = []
        for index, wide in enumerate(
            merged[-MAX_BUNDLE_CANDIDATES:], max(0, len(merged) - MAX_BUNDLE_CANDIDATES)
        ):
            limit = min(BUNDLE_PATTERNS, max_patterns(wide.n_codes, part.n_codes))
            if (
                wide.n_codes <= limit
                and len(wide.features + part.features) <= BUNDLE_PATTERNS // 4
            ):
                if (
                    n_distinct := np.count_nonzero(
                        encode_pairs(wide, part, PROBED_ROWS)[1]
                    )
                ) <= limit:
                    candidates.append((n_distinct - wide.n_codes, index, limit))
        for _, index, limit in sorted(candidates):
            joint, is_observed = encode_pairs(wide := merged[index], part)
            if (n_distinct := int(is_observed.sum())) <= limit:
                code_map = (is_observed.cumsum() - is_observed).astype(
                    np.min_scalar_type(n_distinct)
                )
                merged[index] = _BinPatterns(
                    wide.features + part.features,
                    take_unchecked(code_map, joint),
                    n_distinct,
                )
                break
        else:
            merged.append(part)
    return merged


def compute_block_checksum(block: BinnedBlock) -> np.ndarray:
    """Compute an additive checksum of the row keys, labels, validation flags and binned features."""
    hashes = block.keys + block.labels.view(np.uint64)
    hashes[len(hashes) - block.n_watched :] += np.uint64(1)
    for feature_bins, multiplier in zip(
        block.bins,
        _generate_random_numbers("digest", len(block.bins)) | np.uint64(1),
        strict=True,
    ):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * multiplier + feature_bins
    return ((hashes ^ (hashes >> np.uint64(31))) * (block.keys | np.uint64(1))).sum(
        keepdims=True
    )


def current_margins(
    block: BinnedBlock, stored: np.ndarray | None, step: BoostingStep
) -> np.ndarray:
    """Return each row's raw prediction from all completed trees."""
    margins = np.full(len(block.keys), step.recipe.start) if stored is None else stored
    return add_tree_predictions(margins, step.recent, block.rows)


def block_sums(
    block: BinnedBlock, stored: np.ndarray | None, step: BoostingStep
) -> list[np.ndarray]:
    """Compute the current losses, per-leaf derivatives of the oldest partial tree, and histograms for all open leaves.

    A histogram has one row per bin and one column per open leaf. Each gradient and Hessian pair is accumulated as one
    complex number. For squared loss the Hessian sums equal the row counts; for log loss a second histogram holds them.
    """
    recipe, rows = step.recipe, block.rows
    margins = current_margins(block, stored, step)
    partial_trees = list(map(Tree.unpack, step.drafts))
    n_train = len(margins) - recipe.watches * block.n_watched
    totals = [_compute_loss_sums(margins, block.labels, n_train, recipe)]
    margins = margins[:n_train]
    labels = block.labels[:n_train]
    keys = block.keys[:n_train]
    bounds = np.cumsum(
        [0, *(np.count_nonzero(tree.features == OPEN) for tree in partial_trees)]
    ).tolist()
    shape = sum(recipe.widths), bounds[-1]
    histograms = [
        np.zeros(shape, dtype) for dtype in (complex, float)[: 1 + recipe.is_logistic]
    ]
    for index, tree in enumerate(partial_trees):
        (nodes, paths), round_no = tree.walked(rows, n_train), step.round_no + index
        derivatives = _compute_derivatives(margins, labels, recipe)
        is_open = tree.features == OPEN
        tree_histograms = [
            histogram[:, slice(*bounds[index : index + 2])] for histogram in histograms
        ]
        # Open leaves are numbered from 1. Rows in closed leaves and unsampled rows are assigned 0.
        leaf_ids = (is_open.cumsum() * is_open).astype(
            np.min_scalar_type(tree_histograms[0].shape[1])
        )
        leaves = take_unchecked(leaf_ids[nodes], paths)
        is_sampled = np.True_
        if recipe.row_fraction < 1:
            row_hashes = keys * (
                _generate_random_numbers(f"rows {recipe.seed} {round_no}", 1)
                | np.uint64(1)
            )
            is_sampled = row_hashes < np.uint64(recipe.row_fraction * 2**64)
            leaves *= is_sampled
        if leaves.any():
            _fill_histograms(
                tree_histograms,
                block,
                _sample_features(round_no, recipe).tolist(),
                leaves,
                derivatives,
                recipe,
            )
        if not index:
            closed_rows = np.flatnonzero((leaves == 0) & is_sampled)
            totals.append(
                _sum_by_cell(
                    nodes[paths[closed_rows]], derivatives[closed_rows], len(is_open)
                )
            )
            totals[-1][is_open] = tree_histograms[0][: recipe.widths[0]].sum(axis=0)
        if tree is not partial_trees[-1]:
            margins += take_unchecked(tree.values[nodes], paths)
    return totals + histograms


def _fill_histograms(
    histograms: Sequence[np.ndarray],
    block: BinnedBlock,
    feature_mask: Sequence[bool],
    leaves: np.ndarray,
    derivatives: np.ndarray,
    recipe: BoostingConfig,
) -> None:
    """Fill one partial tree's (bin, leaf) histograms with derivative sums and, for log loss, row counts.

    When leaves are few and large, one scan builds a joint histogram of several bundles, which is then marginalised per
    bundle. Bundles with no feature in ``feature_mask`` are not scanned: each feature's first bin gets the leaf total.
    """
    n_leaves = histograms[0].shape[1] + 1
    rows = None
    groups = []
    skipped = []
    if np.count_nonzero(leaves) < FULL_SCAN_FRACTION * len(leaves):
        rows = np.flatnonzero(leaves > 0)
        derivatives = take_unchecked(derivatives, rows)
    max_codes = len(derivatives) / (ROWS_PER_CELL * n_leaves)
    for bundle in sorted(block.bundles, key=lambda b: -b.n_codes):
        eligible_groups = (
            group
            for group in groups
            if bundle.n_codes * math.prod(b.n_codes for b in group) <= max_codes
        )
        if not any(feature_mask[feature] for feature in bundle.features):
            skipped.append(bundle)
        elif group := next(eligible_groups, None):
            group.append(bundle)
        else:
            groups.append([bundle])
    unit, capacity = _get_count_packing_unit(recipe) if recipe.is_logistic else (0, 0)
    packed_derivatives = derivatives + 1j * unit if capacity else None
    sizes = [
        n_leaves * math.prod(bundle.n_codes for bundle in group) for group in groups
    ]
    leaves = leaves.astype(np.min_scalar_type(max(sizes)))
    for group, n_cells in zip(groups, sizes, strict=True):
        cells = block.joint_codes(group)[: len(leaves)] * leaves.dtype.type(n_leaves)
        cells += leaves
        cells = (cells if rows is None else take_unchecked(cells, rows)).astype(np.intp)
        can_pack = [bundle.most_rows <= capacity for bundle in group]
        if any(can_pack):
            tables = [_sum_by_cell(cells, packed_derivatives, n_cells)]
            tables = (
                tables if all(can_pack) else _unpack_sums_and_counts(tables[0], unit)
            )
        else:
            tables = [_sum_by_cell(cells, derivatives, n_cells)]
            tables += [
                np.bincount(cells, minlength=n_cells).astype(float)
                for _ in histograms[1:]
            ]
        for bundle, *marginals in zip(
            group[::-1],
            *(_marginalize_by_bundle(table, group) for table in tables),
            strict=True,
        ):
            for histogram, sums in zip(
                histograms,
                (
                    _unpack_sums_and_counts(*marginals, unit)
                    if all(can_pack)
                    else marginals
                ),
                strict=True,
            ):
                by_bin = (
                    sums
                    if bundle.to_bins is None
                    else (bundle.to_bins @ sums.view(float)).view(sums.dtype)
                )
                histogram[bundle.bins] = by_bin[:, 1:]
    if skipped:
        scanned = groups[0][0]
        starts = block.widths.cumsum() - block.widths
        first_bins = starts[
            [feature for bundle in skipped for feature in bundle.features]
        ]
        for histogram in histograms:
            histogram[first_bins] = histogram[
                scanned.bins[: block.widths[scanned.features[0]]]
            ].sum(axis=0)


def _get_count_packing_unit(recipe: BoostingConfig) -> tuple[float, int]:
    """Return the offset to add to each log-loss Hessian, and the maximum number of rows for which the sum holds the
    row count in its high bits and the exact Hessian sum in its low bits.
    """
    max_steps = int(max(1, recipe.positive_weight) / 4 / recipe.grid) + 2
    unit_steps = 2 ** ((sys.float_info.mant_dig + max_steps.bit_length()) // 2)
    capacity = min(
        (unit_steps - 1) // max_steps,
        2**sys.float_info.mant_dig // (unit_steps + max_steps),
    )
    return unit_steps * recipe.grid, capacity


def _unpack_sums_and_counts(sums: np.ndarray, unit: float) -> list[np.ndarray]:
    """Remove the packed row counts from ``sums`` in place, and return the sums and counts."""
    counts = np.floor(sums.imag / unit)
    np.subtract(sums.imag, counts * unit, out=sums.imag)
    return [sums, counts]


def _marginalize_by_bundle(
    joint: np.ndarray, group: Sequence[FeatureBundle]
) -> Iterator[np.ndarray]:
    """Yield the marginals of a joint histogram in reverse bundle order, each with shape (codes, leaves)."""
    table = joint.view(float)
    n_columns = len(table) // math.prod(bundle.n_codes for bundle in group)
    for bundle in group[:0:-1]:
        table = table.reshape(bundle.n_codes, -1, n_columns)
        yield (np.ones(table.shape[1]) @ table).view(joint.dtype)
        table = np.ones(bundle.n_codes) @ table.reshape(bundle.n_codes, -1)
    yield table.reshape(-1, n_columns).view(joint.dtype)


def _sum_by_cell(
    cells: np.ndarray, derivatives: np.ndarray, n_cells: int
) -> np.ndarray:
    sums = np.zeros(n_cells, complex)
    np.add.at(sums, cells, derivatives)
    return sums


def _compute_derivatives(
    margins: np.ndarray, labels: np.ndarray, recipe: BoostingConfig
) -> np.ndarray:
    derivatives = np.empty(len(margins), complex)
    if recipe.is_logistic:
        probs = sigmoid(margins)
        grid_steps = _compute_sample_weights(labels, recipe) / recipe.grid
        buffer = probs - labels
        buffer *= grid_steps
        np.multiply(np.rint(buffer, out=buffer), recipe.grid, out=derivatives.real)
        probs *= np.subtract(1, probs, out=buffer)
        probs *= grid_steps
        probs += 1
        np.multiply(np.floor(probs, out=probs), recipe.grid, out=derivatives.imag)
    else:
        grid_steps = margins - labels
        grid_steps /= recipe.grid
        derivatives.imag = 1.0
        np.multiply(
            np.rint(grid_steps, out=grid_steps), recipe.grid, out=derivatives.real
        )
    return derivatives


def _compute_sample_weights(
    labels: np.ndarray, recipe: BoostingConfig
) -> np.ndarray | float:
    return (
        1.0
        if recipe.positive_weight == 1
        else np.where(labels == 1, recipe.positive_weight, 1.0)
    )


def _compute_loss_sums(
    margins: np.ndarray, labels: np.ndarray, n_train: int, recipe: BoostingConfig
) -> np.ndarray:
    """Return the total loss and weight of the training rows and of the validation rows."""
    subsets = slice(n_train), slice(n_train, None)
    if recipe.is_logistic and recipe.positive_weight == 1:
        return np.array(
            [
                [total_log_loss(margins[subset], labels[subset]), len(labels[subset])]
                for subset in subsets
            ]
        )
    weights = np.broadcast_to(_compute_sample_weights(labels, recipe), len(labels))
    losses = weights * (
        log_losses(margins, labels)
        if recipe.is_logistic
        else np.square(margins - labels)
    )
    return np.array(
        [[losses[subset].sum(), weights[subset].sum()] for subset in subsets]
    )


def _generate_random_numbers(seed: str, count: int) -> np.ndarray:
    return np.frombuffer(hashlib.shake_128(seed.encode()).digest(8 * count), "<u8")


class _Splits(NamedTuple):
    """The histogram ``columns`` (leaves) to split and the data ``Tree`` needs for each. 2-D arrays are per child."""

    columns: np.ndarray
    features: np.ndarray
    gains: np.ndarray
    derivatives: np.ndarray
    counts: np.ndarray
    sides: np.ndarray
    side_offsets: np.ndarray


def grow(
    sums: Sequence[np.ndarray], step: BoostingStep
) -> tuple[list[float], list[bytes], list[bytes]]:
    """Grow each partial tree by one level using the aggregated sums of all blocks.

    Returns the current training and validation losses, the completed tree if any, and the partial trees. Losses are
    RMSE or mean log loss. Without validation rows, the training loss is reported for both.
    """
    recipe, (losses, leaf_derivatives, *histograms) = step.recipe, sums
    partial_trees = list(map(Tree.unpack, step.drafts))
    partial_trees[0] = partial_trees[0]._replace(
        values=_compute_leaf_values(leaf_derivatives, recipe)
    )
    open_leaves = [np.flatnonzero(tree.features == OPEN) for tree in partial_trees]
    sizes = list(map(len, open_leaves))
    feature_mask = np.column_stack(
        [
            _sample_features(step.round_no + index, recipe)
            for index in range(len(partial_trees))
        ]
    )
    splits = _find_best_splits(histograms, feature_mask.repeat(sizes, axis=1), recipe)
    values = _compute_leaf_values(splits.derivatives, recipe)
    child_states = np.where(splits.counts >= 2 * recipe.min_leaf_rows, OPEN, CLOSED)
    first_columns = np.cumsum([0, *sizes])
    bounds = np.searchsorted(splits.columns, first_columns)
    for index, (tree, leaves) in enumerate(
        zip(partial_trees, open_leaves, strict=True)
    ):
        span = slice(*bounds[index : index + 2])
        depth = tree.depth + (span.start < span.stop)
        features = np.append(tree.features, child_states[span])
        features[leaves] = CLOSED
        features[leaves[splits.columns[span] - first_columns[index]]] = splits.features[
            span
        ]
        if depth == recipe.max_depth:
            features[features == OPEN] = CLOSED
        sides = np.append(
            tree.sides,
            splits.sides[
                splits.side_offsets[span.start] : splits.side_offsets[span.stop]
            ],
        )
        gains = np.append(tree.gains, splits.gains[span])
        partial_trees[index] = Tree(
            depth, np.append(tree.values, values[span]), gains, features, sides
        )
    n_complete = int(OPEN not in partial_trees[0].features)
    packed = [tree.pack() for tree in [*partial_trees, Tree.seedling()]]
    means = [
        float(total / weight) for total, weight in losses[[0, int(recipe.watches)]]
    ]
    return (
        means if recipe.is_logistic else list(map(math.sqrt, means)),
        packed[:n_complete],
        packed[n_complete:],
    )


def _sample_features(round_no: int, recipe: BoostingConfig) -> np.ndarray:
    draws = _generate_random_numbers(
        f"features {recipe.seed} {round_no}", len(recipe.widths)
    )
    return draws <= np.sort(draws)[math.ceil(recipe.feature_fraction * len(draws)) - 1]


def _compute_gradient_ratios(
    derivatives: np.ndarray, recipe: BoostingConfig
) -> np.ndarray:
    return derivatives.real / (
        derivatives.imag + (recipe.leaf_penalty or sys.float_info.min)
    )


def _compute_leaf_values(derivatives: np.ndarray, recipe: BoostingConfig) -> np.ndarray:
    return -recipe.learning_rate * _compute_gradient_ratios(derivatives, recipe)


def _compute_gains(derivatives: np.ndarray, recipe: BoostingConfig) -> np.ndarray:
    """Return twice the loss reduction from a full Newton step on these rows."""
    return derivatives.real * _compute_gradient_ratios(derivatives, recipe)


def _find_best_splits(
    histograms: Sequence[np.ndarray], feature_mask: np.ndarray, recipe: BoostingConfig
) -> _Splits:
    """Find each leaf's best split. Sorting categories by gradient-to-Hessian ratio yields the optimal subset split."""
    widths = np.array(recipe.widths)
    starts = widths.cumsum() - widths
    category_orders = {}
    for feature in recipe.unordered:
        bin_range = slice(starts[feature], starts[feature] + widths[feature])
        category_orders[feature] = _compute_gradient_ratios(
            histograms[0][bin_range], recipe
        ).argsort(axis=0, kind="stable")
        for histogram in histograms:
            histogram[bin_range] = np.take_along_axis(
                histogram[bin_range], category_orders[feature], axis=0
            )
    for histogram in histograms:
        # Every feature's bins sum to the same totals, so subtracting them resets the cumulative sum at each feature.
        histogram[starts[1:]] -= histogram[: widths[0]].sum(axis=0)
        np.cumsum(histogram, axis=0, out=histogram)
    left, n_left = (
        histograms if recipe.is_logistic else (histograms[0], histograms[0].imag)
    )
    parent, n_parent = left[-1], n_left[-1]
    scores = _compute_gains(left, recipe) + _compute_gains(parent - left, recipe)
    has_min_rows = (n_left >= recipe.min_leaf_rows) & (
        n_left <= n_parent - recipe.min_leaf_rows
    )
    scores *= feature_mask.repeat(widths, axis=0) & has_min_rows
    split_bins = scores.argmax(axis=0)
    best_scores = scores[split_bins, np.arange(len(split_bins))]
    parent_scores = _compute_gains(parent, recipe)
    columns = np.flatnonzero(
        best_scores * (1 - 1e-12) > parent_scores + 2 * recipe.min_split_gain
    )
    split_bins = split_bins[columns]
    features = np.searchsorted(starts, split_bins, "right") - 1
    last_left = split_bins - starts[features]
    offsets = np.concatenate([[0], widths[features].cumsum()])
    sides = np.arange(offsets[-1]) > (offsets[:-1] + last_left).repeat(widths[features])
    for feature, order in category_orders.items():
        split_ids = np.flatnonzero(features == feature)
        sides[offsets[split_ids] + order[:, columns[split_ids]]] = (
            np.arange(len(order))[:, None] > last_left[split_ids]
        )
    by_child = [
        np.column_stack(
            [sums[split_bins, columns], sums[-1, columns] - sums[split_bins, columns]]
        )
        for sums in (left, n_left)
    ]
    return _Splits(
        columns,
        features,
        (best_scores - parent_scores)[columns] / 2,
        *by_child,
        sides,
        offsets,
    )
