"""Gradient boosting of any number of models at once, sharing one Spark job per round.

Each row's prediction is cached with the row and updated incrementally, so no round is fitted twice. A fit stops early
as soon as its patience is exhausted, and resumes where it left off after an interruption or a raised round limit.
"""

import hashlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.features.persistence import Saveable
from tabwright.functions.logistic import sigmoid
from tabwright.functions.tree_growth import (
    BoostingConfig,
    BoostingStep,
    compute_block_checksum,
    block_sums,
    current_margins,
    grow,
)
from tabwright.functions.trees import Tree, forest_margins
from tabwright.models.pacing import throttle_checkpoints
from tabwright.models.passes import TrainingMatrix, SharedPasses
from tabwright.operators.value_histogram import TalliedHistogram
from tabwright.runtime import create_local_df
from tabwright.sources.stored import AppendOnlyTable

# Caching predictions costs an extra job, so the passes in between add the newest trees to the cached predictions.
PASSES_PER_STORE = 10
# Repartitioning the rows is only worthwhile if at least this many rounds remain.
ROUNDS_PER_DEAL = 60


def compute_bin_edges(
    rows: DataFrame, values: Sequence[Column], max_bins: int
) -> list[list[float]]:
    """Compute edges between each expression's values that split the rows into at most ``max_bins`` similar-sized bins."""
    if not values:
        return []
    histogram = TalliedHistogram(rows, values)
    feature_indices = range(len(values))
    rows_per_bin = max(histogram.counts()) / max_bins
    while not (
        oversized_cells := pd.concat(map(histogram.cells, feature_indices)).query(
            f"n > {rows_per_bin} and low < high"
        )
    ).empty:
        histogram.split(oversized_cells)

    def compute_edges(cells: pd.DataFrame) -> list[float]:
        n, low, high = (cells[name].to_numpy() for name in ("n", "low", "high"))
        bins = (
            np.arange(len(n))
            if len(n) <= max_bins
            else (n.cumsum() - n / 2) // rows_per_bin
        )
        below = high[:-1][np.diff(bins) > 0]
        above = low[1:][np.diff(bins) > 0]
        return np.maximum(below / 2 + above / 2, np.nextafter(below, above)).tolist()

    return [compute_edges(histogram.cells(index)) for index in feature_indices]


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the first round (1-based) whose loss is not strictly improved on within the next ``patience`` rounds."""
    best = 0
    for index, loss in enumerate(losses):
        if index - best > patience:
            break
        if loss < losses[best]:
            best = index
    return best + 1


@dataclass(eq=False)
class TreeModel(Saveable):
    """Boosted ``trees`` up to the best round. ``curve`` holds the training and validation loss of every fitted round."""

    edges: list[list[float]]
    start: float
    is_logistic: bool
    trees: list[bytes] = field(repr=False)
    curve: list[list[float]] = field(repr=False)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        predict_margins = partial(
            forest_margins, edges=self.edges, start=self.start, trees=self.trees
        )
        return (
            (lambda values: sigmoid(predict_margins(values)))
            if self.is_logistic
            else predict_margins
        )

    def influences(self) -> np.ndarray:
        """Return feature importances as the total gain of the splits on each feature."""
        gains = np.zeros(len(self.edges))
        for tree in map(Tree.unpack, self.trees):
            np.add.at(gains, tree.features[tree.features >= 0], tree.gains)
        return gains


@dataclass(eq=False)
class Booster:
    """Training state of one boosted model. It stops after ``rounds``, or early once a positive ``patience`` runs out.

    ``drafts`` holds partially grown trees. Those beyond the last round are only needed if training ``may_continue`` in
    a later run.
    """

    matrix: TrainingMatrix
    edges: list[list[float]]
    recipe: BoostingConfig
    rounds: int
    patience: int
    trees: list[bytes] = field(default_factory=list)
    drafts: list[bytes] = field(default_factory=lambda: [Tree.seedling().pack()])
    curve: list[list[float]] = field(default_factory=list)
    n_stored: int = 0
    may_continue: bool = True

    def ending(self) -> tuple[int, int]:
        """Return the best round and the stopping round, based on the loss curve so far."""
        if not self.patience:
            return self.rounds, self.rounds
        best = best_round(
            [validation_loss for _, validation_loss in self.curve[: self.rounds]],
            self.patience,
        )
        return best, min(self.rounds, best + self.patience)

    @property
    def is_done(self) -> bool:
        return len(self.curve) >= self.ending()[1]

    def step(self) -> BoostingStep:
        partial_trees = (
            self.drafts
            if self.may_continue
            else self.drafts[: max(1, self.rounds - len(self.trees))]
        )
        return BoostingStep(
            self.recipe, self.trees[self.n_stored :], len(self.trees) + 1, partial_trees
        )

    def take(
        self,
        losses: list[float],
        completed_trees: list[bytes],
        partial_trees: list[bytes],
    ) -> None:
        """Record the result of a pass. ``losses`` covers only the trees that were complete before that pass."""
        if len(self.curve) < len(self.trees):
            self.curve.append(losses)
        self.trees += completed_trees
        self.drafts = partial_trees

    def model(self) -> TreeModel:
        best, stop = self.ending()
        return TreeModel(
            self.edges,
            self.recipe.start,
            self.recipe.is_logistic,
            self.trees[:best],
            self.curve[:stop],
        )


def fit_boosters(
    boosters: Sequence[Booster],
    progress_dir: str | None = None,
    on_checkpoint: Callable[[], Collection[Booster]] = tuple,
) -> list[TreeModel]:
    """Train all boosters to completion.

    If ``progress_dir`` is set, boosters are checkpointed there periodically and resume from any rounds that an earlier
    call saved for the same rows and settings. The round limit and patience may differ between calls.

    ``on_checkpoint`` is called before each checkpoint and may consume finished boosters. It returns the boosters that
    it no longer needs, which are left out of the checkpoint.
    """
    if not boosters:
        return []
    spark = boosters[0].matrix.rows.sparkSession
    for booster in boosters:
        booster.may_continue = bool(progress_dir)
    with _create_shared_passes(boosters) as passes:
        checkpoint_store = (
            _CheckpointStore(spark, progress_dir, boosters, passes)
            if progress_dir
            else None
        )
        if checkpoint_store:
            checkpoint_store.restore()

        def save_checkpoint() -> None:
            consumed = on_checkpoint()
            if checkpoint_store:
                checkpoint_store.update(consumed)

        save_if_due = throttle_checkpoints(save_checkpoint)
        active = _run_boosting_passes(boosters, passes, save_if_due)
    while active:
        with _create_shared_passes(active) as passes:
            active = _run_boosting_passes(active, passes, save_if_due)
    save_checkpoint()
    return [booster.model() for booster in boosters]


def _create_shared_passes(boosters: Sequence[Booster]) -> SharedPasses:
    """Create shared passes weighted by ``max_depth``, since a pass grows that many partial trees per booster."""
    return SharedPasses(
        [booster.matrix for booster in boosters],
        [booster.recipe.max_depth for booster in boosters],
    )


def _run_boosting_passes(
    boosters: Sequence[Booster], passes: SharedPasses, save_if_due: Callable[[], None]
) -> list[Booster]:
    """Run passes over newly partitioned rows until all boosters finish or the rest would leave cores idle.

    Returns the unfinished boosters.
    """
    for booster in boosters:
        booster.n_stored = 0
    for n_passes in count():
        active = {
            fit_id: booster
            for fit_id, booster in enumerate(boosters)
            if not booster.is_done
        }
        rounds_left = max(
            (booster.ending()[1] - len(booster.curve) for booster in active.values()),
            default=0,
        )
        if not active or (
            rounds_left >= ROUNDS_PER_DEAL and passes.leaves_cores_idle(active)
        ):
            return list(active.values())
        save_if_due()
        if n_passes % PASSES_PER_STORE == 0 and any(
            booster.trees for booster in active.values()
        ):
            passes.store(
                {fit_id: booster.step() for fit_id, booster in active.items()},
                current_margins,
            )
            for booster in active.values():
                booster.n_stored = len(booster.trees)
        steps = {fit_id: booster.step() for fit_id, booster in active.items()}
        for fit_id, result in passes.run(steps, block_sums, grow).items():
            boosters[fit_id].take(*result)


class _CheckpointStore:
    """Training checkpoints for every fit, keyed by a digest of its rows and its config.

    Checkpoints are incremental: each omits the trees of the ``n_earlier`` rounds already saved, so later checkpoints
    cost no more than early ones.
    """

    _SCHEMA = "fit string, n_earlier int, trees array<binary>, drafts array<binary>, curve array<array<double>>"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        boosters: Sequence[Booster],
        passes: SharedPasses,
    ):
        self.table = AppendOnlyTable(spark, path)
        configs = {fit_id: booster.recipe for fit_id, booster in enumerate(boosters)}
        checksums = passes.run(
            configs,
            lambda block, *_: [compute_block_checksum(block)],
            lambda sums, _: sums[0].item(),
        )
        self.names = {
            booster: hashlib.sha256(
                repr((checksums[fit_id], booster.recipe)).encode()
            ).hexdigest()
            for fit_id, booster in enumerate(boosters)
        }
        self.n_saved = dict.fromkeys(self.names.values(), 0)

    def restore(self) -> None:
        rows = (
            self.table.read().where(col("fit").isin(*self.n_saved)).collect()
            if self.table.exists()
            else []
        )
        trees = {key: [] for key in self.n_saved}
        latest = {}
        # Concurrent runs may save the same round twice, but always with identical trees.
        for row in sorted(
            rows, key=lambda row: (len(row.curve), row.n_earlier + len(row.trees))
        ):
            trees[row.fit][row.n_earlier :], latest[row.fit] = row.trees, row
        for booster, key in self.names.items():
            if row := latest.get(key):
                booster.trees, booster.drafts, booster.curve = (
                    list(trees[key]),
                    row.drafts,
                    list(row.curve),
                )
                self.n_saved[key] = len(row.curve)

    def update(self, excluded: Collection[Booster]) -> None:
        rows = []
        for booster, key in self.names.items():
            if booster not in excluded and len(booster.curve) > (
                n_earlier := self.n_saved[key]
            ):
                self.n_saved[key] = len(booster.curve)
                rows.append(
                    (
                        key,
                        n_earlier,
                        booster.trees[n_earlier:],
                        booster.drafts,
                        booster.curve,
                    )
                )
        if rows:
            self.table.append(create_local_df(self.table.spark, rows, self._SCHEMA))
