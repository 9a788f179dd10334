"""Test gradient boosting against reference implementations, across partitionings and after interruptions."""

import pickle
from dataclasses import asdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.functions import tree_growth
from tabwright.functions import trees as tree_walks
from tabwright.functions.tree_growth import (
    BoostingConfig,
    binned_block,
    block_sums,
    grow,
)
from tabwright.functions.trees import Tree, get_bin_counts
from tabwright.models import boosting, passes
from tabwright.models.boosting import Booster, compute_bin_edges
from tabwright.models.passes import SharedPasses
from tabwright.models.settings import BoostedTrees, Logistic
from tabwright.models.training import (
    ModelSpec,
    raw_column_stages,
    train,
    train_with_early_stopping,
)
from tabwright.operators import value_histogram
from tests.support import frame, table_with_ids
from tests.test_models import CLASSIFICATION, REGRESSION, make_synthetic_data

N_ROWS, N_CATEGORIES = 600, 6
BIN_EDGES = [
    np.arange(N_CATEGORIES - 1) + 0.5,
    np.linspace(-2, 2, 15),
    [0.5],
    [0.5],
    [],
]
SUBSAMPLED_SPEC = ModelSpec(
    BoostedTrees(8, 4, 0.5, min_leaf_rows=3, row_fraction=0.8, feature_fraction=0.6)
)


def train_synthetic_booster(is_logistic, n_blocks=1, rounds=6, **overrides):
    """Train on synthetic data split into ``n_blocks`` blocks; return the data as a single block and the booster."""
    rng = np.random.default_rng(3)
    categories = rng.integers(N_CATEGORIES, size=N_ROWS)
    signal = rng.normal(size=N_ROWS)
    values = np.column_stack(
        [categories, signal, rng.random((N_ROWS, 2)) < 0.3, np.ones(N_ROWS)]
    )
    labels = (
        signal * values[:, 2] + np.isin(categories, [1, 4]) + rng.normal(size=N_ROWS)
    )
    labels = (labels > 0) * 1.0 if is_logistic else labels
    keys = rng.integers(2**64, size=N_ROWS, dtype=np.uint64)
    bin_counts = tuple(get_bin_counts(BIN_EDGES))
    settings = (
        asdict(
            BoostedTrees(
                max_depth=3, learning_rate=0.3, min_leaf_rows=10, leaf_penalty=2.0
            )
        )
        | overrides
    )
    tree_params = {
        name: value
        for name, value in settings.items()
        if name in BoostingConfig._fields
    }
    config = BoostingConfig(
        is_logistic, 0.25, 2**-26, 1.0, False, bin_counts, (0,), **tree_params
    )

    def make_block(indices):
        return binned_block(
            keys[indices],
            labels[indices],
            np.zeros(N_ROWS, bool)[indices],
            values[indices],
            BIN_EDGES,
        )

    booster = Booster(None, BIN_EDGES, config, rounds, 0)
    blocks = list(map(make_block, np.array_split(range(N_ROWS), n_blocks)))
    while not booster.is_done:
        partial_sums = [block_sums(block, None, booster.step()) for block in blocks]
        booster.take(
            *grow(
                [sum(sums) for sums in zip(*partial_sums, strict=True)], booster.step()
            )
        )
    return make_block(slice(None)), booster


@pytest.mark.parametrize("is_logistic", [False, True])
def test_leaf_values_equal_newton_step_from_previous_trees(is_logistic):
    block, booster = train_synthetic_booster(is_logistic)
    margins = np.full(N_ROWS, 0.25)
    labels = block.labels
    for tree, (loss, _) in zip(
        map(Tree.unpack, booster.model().trees), booster.model().curve, strict=True
    ):
        predicted = 1 / (1 + np.exp(-margins)) if is_logistic else margins
        hessians = predicted * (1 - predicted) if is_logistic else np.ones(N_ROWS)
        leaves = tree.leaves(block.bins, get_bin_counts(BIN_EDGES), np.arange(N_ROWS))
        assert (tree.depth, set(leaves)) == (3, set(np.flatnonzero(tree.features < 0)))
        for leaf in set(leaves):
            in_leaf = leaves == leaf
            assert in_leaf.sum() >= 10
            step = (labels - predicted)[in_leaf].sum() / (hessians[in_leaf].sum() + 2)
            assert tree.values[leaf] == pytest.approx(0.3 * step, abs=1e-6)
        margins = margins + tree.values[leaves]
        errors = (
            np.log1p(np.exp(margins)) - labels * margins
            if is_logistic
            else np.square(margins - labels)
        )
        assert loss == pytest.approx(
            errors.mean() if is_logistic else errors.mean() ** 0.5
        )


def test_stumps_match_exhaustive_split_search():
    block, booster = train_synthetic_booster(
        False, rounds=12, max_depth=1, leaf_penalty=0.0, learning_rate=1.0
    )
    category_splits = [
        np.isin(block.bins[0], subset)
        for n in (1, 2, 3)
        for subset in combinations(range(N_CATEGORIES), n)
    ]
    numeric_splits = [
        bins > threshold for bins in block.bins[1:] for threshold in range(bins.max())
    ]
    candidates = [
        mask
        for mask in category_splits + numeric_splits
        if 10 <= mask.sum() <= N_ROWS - 10
    ]
    residuals = block.labels - 0.25
    for loss, _ in booster.model().curve:
        split_residuals = (
            residuals - np.where(mask, residuals[mask].mean(), residuals[~mask].mean())
            for mask in candidates
        )
        residuals = min(split_residuals, key=np.linalg.norm)
        assert loss == pytest.approx(residuals.std(), rel=1e-7)


@pytest.mark.parametrize("is_logistic", [False, True])
def test_trees_are_bitwise_identical_across_block_counts(is_logistic):
    single_block, multi_block = (
        train_synthetic_booster(
            is_logistic, n, row_fraction=0.7, feature_fraction=0.6, max_depth=6
        )[1]
        for n in (1, 7)
    )
    assert single_block.trees == multi_block.trees


@pytest.mark.parametrize("is_logistic", [False, True])
def test_trees_do_not_depend_on_feature_bundling(is_logistic, monkeypatch):
    def fit_trees(bundle_patterns, rows_per_cell):
        monkeypatch.setattr(tree_growth, "BUNDLE_PATTERNS", bundle_patterns)
        monkeypatch.setattr(tree_growth, "ROWS_PER_CELL", rows_per_cell)
        return train_synthetic_booster(
            is_logistic, 2, row_fraction=0.7, feature_fraction=0.6, max_depth=5
        )[1].trees

    assert fit_trees(0, N_ROWS) == fit_trees(0, 1e-6) == fit_trees(48, 2)


@pytest.mark.parametrize("is_logistic", [False, True])
@pytest.mark.parametrize("n_levels", [2, 7])
def test_bitwise_traversal_matches_row_wise_traversal(
    is_logistic, n_levels, monkeypatch
):
    settings = {
        "row_fraction": 0.8,
        "feature_fraction": 0.6,
        "max_depth": 9,
        "min_leaf_rows": 2,
    }
    row_wise = train_synthetic_booster(is_logistic, 2, **settings)[1]
    monkeypatch.setattr(tree_walks, "MIN_BITWISE_ROWS", 1)
    monkeypatch.setattr(tree_walks, "BITWISE_LEVELS", n_levels)
    bitwise = train_synthetic_booster(is_logistic, 2, **settings)[1]
    assert (bitwise.trees, bitwise.curve) == (row_wise.trees, row_wise.curve)


def test_subsampling_and_min_split_gain_constrain_trees():
    def get_split_features(**overrides):
        return [
            set(tree.features[tree.features >= 0])
            for tree in map(
                Tree.unpack, train_synthetic_booster(False, **overrides)[1].trees
            )
        ]

    features_per_tree = get_split_features(feature_fraction=0.2, rounds=20)
    assert (max(map(len, features_per_tree)), len(set().union(*features_per_tree))) == (
        1,
        4,
    )
    assert any(get_split_features(min_leaf_rows=200))
    assert not any(get_split_features(min_leaf_rows=200, row_fraction=0.5))
    assert not any(get_split_features(min_split_gain=1e6))


def test_bins_are_equal_frequency_at_large_offsets_and_separate_rare_values(spark):
    df = table_with_ids(
        spark, "late double, rare double", 1e12 + np.arange(800), [0] * 799 + [1]
    ).repartition(3)
    offset_edges, rare_edges, constant_edges = compute_bin_edges(
        df, [col("late"), col("rare"), lit(1.0)], 8
    )
    assert (np.subtract(offset_edges, 1e12).tolist(), rare_edges, constant_edges) == (
        [100 * n - 0.5 for n in range(1, 8)],
        [0.5],
        [],
    )


def test_features_derived_from_same_column_are_bundled_regardless_of_position(
    monkeypatch,
):
    first, second = np.random.default_rng(5).integers(30, size=(2, N_ROWS))
    values = np.column_stack(
        [first, second, first // 2, second == 3, 29 - first, second % 7]
    )
    edges = [np.arange(column.max()) + 0.5 for column in values.T]
    keys = np.arange(N_ROWS, dtype=np.uint64)
    labels = np.zeros(N_ROWS)
    is_validation = np.zeros(N_ROWS, bool)
    for sample_size in (N_ROWS, 1):
        monkeypatch.setattr(tree_growth, "PROBED_ROWS", sample_size)
        bundles = binned_block(keys, labels, is_validation, values, edges).bundles
        assert len(bundles) == 2
        assert sorted(sorted(bundle.features) for bundle in bundles) == [
            [0, 2, 4],
            [1, 3, 5],
        ]


@pytest.mark.parametrize("positive_weight", [1.0, 3.7, 5e4])
def test_log_loss_packs_row_counts_into_gradient_histogram_when_exact(
    positive_weight, monkeypatch
):
    config = train_synthetic_booster(True, rounds=1)[1].recipe._replace(
        start=0.0, positive_weight=positive_weight
    )
    capacity = tree_growth._get_count_packing_unit(config)[1]
    step = Booster(None, BIN_EDGES, config, 1, 0).step()
    hessian = np.floor(positive_weight / 4 / config.grid + 1) * config.grid
    for n_rows in (capacity, capacity + 1, 4 * capacity):
        keys = np.arange(n_rows, dtype=np.uint64)
        values = np.full((n_rows, len(BIN_EDGES)), -9.0)
        block = binned_block(
            keys, np.ones(n_rows), np.zeros(n_rows, bool), values, BIN_EDGES
        )
        with monkeypatch.context() as patch:
            if n_rows == capacity:
                patch.setattr(np, "bincount", None)
            *_, sums, counts = block_sums(block, None, step)
        assert (sums[0, 0].imag, counts[0, 0]) == (n_rows * hessian, n_rows)


def test_indicator_features_are_bit_packed_when_pickled():
    rng, n_rows = np.random.default_rng(5), 20_001
    values = (rng.integers(40, size=(n_rows, 1)) == np.arange(40)) * 1.0
    keys = np.arange(n_rows, dtype=np.uint64)
    labels = rng.integers(2, size=n_rows) * 1.0
    block = binned_block(keys, labels, np.zeros(n_rows, bool), values, [[0.5]] * 40)
    for candidate in (block, pickle.loads(pickle.dumps(block))):
        assert (
            candidate.bins == values.T
        ).all() and candidate.labels.tobytes() == labels.tobytes()
    assert len(pickle.dumps(block)) < 20 * n_rows


def test_block_is_prepared_once_for_all_fits_in_a_pass(monkeypatch):
    (block, booster), calls, original_of = (
        train_synthetic_booster(True),
        [],
        tree_walks.BinnedRows.of,
    )
    pickled_size = len(pickle.dumps(block))
    monkeypatch.setattr(
        tree_walks.BinnedRows, "of", lambda *args: calls.append(1) or original_of(*args)
    )
    for seed in range(3):
        block_sums(
            block,
            None,
            booster.step()._replace(recipe=booster.recipe._replace(seed=seed)),
        )
    assert (len(calls), len(pickle.dumps(block))) == (1, pickled_size)


def test_bin_edges_from_pre_aggregated_counts_match_raw_values(spark, monkeypatch):
    df = spark.range(0, 30_000, 1, 2)
    row_counts = []
    original_count_cells = value_histogram._count_cells
    exprs = ["id % 2", "IF(id % 3 = 0, NULL, id % 50 - 25)", "1e9 + id % 100", "NULL"]
    feature_cols = [F.expr(f"double({expr})") for expr in exprs]
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "TalliedHistogram", value_histogram.ValueHistogram)
        expected = compute_bin_edges(df, feature_cols, 8)

    def spy(input_df, *keys):
        row_counts.append(input_df.count())
        return original_count_cells(input_df, *keys)

    monkeypatch.setattr(value_histogram, "_count_cells", spy)
    monkeypatch.setattr(value_histogram, "TALLIED_VALUES", 30_000)
    assert compute_bin_edges(df, feature_cols, 8) == expected
    assert (list(map(len, expected)), sum(row_counts) < 1000) == ([1, 5, 7, 0], True)


@pytest.fixture
def rounds_fitted(monkeypatch):
    """Record the boosting round that each pass works on during the test."""
    round_numbers, original_run = [], SharedPasses.run

    def spy(self, messages, summarise, finish):
        results = original_run(self, messages, summarise, finish)
        round_numbers.extend(
            messages[fit_id].round_no
            for fit_id in results
            if finish is grow and results[fit_id][1]
        )
        return results

    monkeypatch.setattr(SharedPasses, "run", spy)
    return round_numbers


def test_models_are_unchanged_by_tree_aggregation_and_loss_of_cached_blocks(
    spark, monkeypatch
):
    df = make_synthetic_data(spark, CLASSIFICATION).drop("kind.of")
    specs = {"trees": SUBSAMPLED_SPEC, "linear": ModelSpec(Logistic())}
    expected_trees, expected_linear = train(df, CLASSIFICATION, [], specs).predictors
    for name, value in {
        "BLOCK_ROWS": 100,
        "FAN_IN": 2,
        "STORES_PER_CHECKPOINT": 2,
    }.items():
        monkeypatch.setattr(passes, name, value)
    monkeypatch.setattr(boosting, "PASSES_PER_STORE", 3)
    original_store = SharedPasses.store

    def store_and_evict(self, *args):
        original_store(self, *args)
        assert self.n_blocks == 4
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd.id(), True
            )

    monkeypatch.setattr(SharedPasses, "store", store_and_evict)
    actual_trees, actual_linear = train(
        df.repartition(5), CLASSIFICATION, [], specs
    ).predictors
    assert actual_trees.model.trees == expected_trees.model.trees
    assert actual_linear.model.coefficients == pytest.approx(
        expected_linear.model.coefficients, abs=1e-9
    )


@pytest.fixture
def block_sizes(monkeypatch):
    """Record the row count of each block in the latest boosting pass, grouped by task."""
    sizes, original_run = [], SharedPasses.run

    def spy(self, messages, summarise, finish):
        if finish is grow:
            sizes[:] = (
                self._blocks.map(lambda entry: len(entry[1].labels)).glom().collect()
            )
        return original_run(self, messages, summarise, finish)

    monkeypatch.setattr(SharedPasses, "run", spy)
    return sizes


def test_blocks_beyond_default_parallelism_add_no_tasks_and_leave_models_unchanged(
    spark, monkeypatch, block_sizes
):
    df = make_synthetic_data(spark, CLASSIFICATION).drop("kind.of")
    specs = {"trees": SUBSAMPLED_SPEC, "linear": ModelSpec(Logistic())}
    expected_trees, expected_linear = train(df, CLASSIFICATION, [], specs).predictors
    monkeypatch.setattr(passes, "BLOCK_ROWS", 4)
    actual_trees, actual_linear = train(df, CLASSIFICATION, [], specs).predictors
    assert len(block_sizes) <= max(2, spark.sparkContext.defaultParallelism)
    assert (sum(map(sum, block_sizes)), max(map(max, block_sizes)) <= 6) == (
        df.count(),
        True,
    )
    assert actual_trees.model.trees == expected_trees.model.trees
    assert actual_linear.model.coefficients == pytest.approx(
        expected_linear.model.coefficients, abs=1e-9
    )


def test_parallelises_across_fits_before_partitioning_rows_further(spark, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 50)
    df = spark.range(400).selectExpr(
        "id AS key", "double(id) AS label", "false AS watched", "array(1D) AS values"
    )
    with SharedPasses(
        [passes.TrainingMatrix(df, 400, 1, lambda keys, labels, *_: labels)] * 200
    ) as shared:
        factors = {fit_id: fit_id for fit_id in range(200)}
        totals = shared.run(
            factors,
            lambda labels, _, factor: [factor * labels.sum()],
            lambda sums, _: sums[0],
        )
    assert (shared.n_blocks, shared.n_tasks, totals) == (
        8,
        2,
        {fit_id: fit_id * sum(range(400)) for fit_id in factors},
    )


def test_task_splits_rows_into_equal_blocks_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 50)
    n_rows = 70 * max(2, spark.sparkContext.defaultParallelism)
    df = spark.range(n_rows).selectExpr(
        "id AS key", "0D AS label", "false AS watched", "array(1D) AS values"
    )
    with SharedPasses(
        [passes.TrainingMatrix(df, n_rows, 1, lambda keys, *_: len(keys))]
    ) as shared:
        sizes = shared.run(
            {0: None},
            lambda size, *_: [np.arange(71) == size],
            lambda sums, _: sums[0].nonzero()[0],
        )
    assert sizes[0].tolist() == [35]


def test_validation_rows_count_towards_block_size(spark, monkeypatch, block_sizes):
    df = make_synthetic_data(spark, REGRESSION).drop("kind.of")
    monkeypatch.setattr(passes, "BLOCK_ROWS", 50)
    train_with_early_stopping(
        df.filter("id < 40"), df.filter("id >= 40"), REGRESSION, [], SUBSAMPLED_SPEC, 2
    )
    assert (sum(map(sum, block_sizes)), max(map(max, block_sizes)) <= 75) == (
        df.count(),
        True,
    )


def test_resumed_fit_skips_completed_rounds_and_matches_uninterrupted_fit(
    spark, tmp_path, rounds_fitted
):
    df = make_synthetic_data(spark, REGRESSION)

    def fit(df, max_rounds, checkpoint_dir):
        splits = (df.filter("id < 300"), df.filter("id >= 300"))
        stages = raw_column_stages(df, REGRESSION)
        spec = SUBSAMPLED_SPEC.with_settings(learning_rate=0.3)
        trained, curve = train_with_early_stopping(
            *splits, REGRESSION, stages, spec, max_rounds, 3, checkpoint_dir
        )
        return trained.predictors[0].model.trees, frame(curve).to_numpy().tolist()

    initial = fit(df, 4, str(tmp_path))
    resumed = fit(df, 100, str(tmp_path))
    assert len(resumed[1]) == len(resumed[0]) + 3 > 7
    assert fit(df, 4, str(tmp_path)) == initial
    assert rounds_fitted == list(range(1, len(resumed[1]) + 2))
    assert resumed == fit(df, 100, None)
    rounds_fitted.clear()
    fit(df.withColumn("y", F.expr("IF(id = 350, y + 0.001, y)")), 4, str(tmp_path))
    assert rounds_fitted[0] == 1


def test_longest_fit_is_rebalanced_onto_freed_cores_without_changing_trees(
    spark, monkeypatch, block_sizes
):
    df = make_synthetic_data(spark, REGRESSION).drop("kind.of")
    specs = {
        f"short_{seed}": SUBSAMPLED_SPEC.with_settings(rounds=1, seed=seed)
        for seed in range(16)
    } | {"long": SUBSAMPLED_SPEC}
    expected = [
        predictor.model.trees
        for predictor in train(df, REGRESSION, [], specs).predictors
    ]
    monkeypatch.setattr(passes, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "ROUNDS_PER_DEAL", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    assert [
        predictor.model.trees
        for predictor in train(df, REGRESSION, [], specs).predictors
    ] == expected
    assert (len(block_sizes), sum(map(sum, block_sizes))) == (4, df.count())


def test_trials_are_load_balanced_by_tree_depth(spark, monkeypatch):
    depths = [6, 1, 1, 5, 1, 2]
    loads = []
    original_run = SharedPasses.run

    def spy(self, *args):
        loads[:] = [
            sum(depths[fit_id] for fit_id in fit_group) for fit_group in self._teams
        ]
        return original_run(self, *args)

    monkeypatch.setattr(SharedPasses, "run", spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    specs = {
        f"trial_{i}": SUBSAMPLED_SPEC.with_settings(rounds=1, max_depth=depth)
        for i, depth in enumerate(depths)
    }
    train(make_synthetic_data(spark, REGRESSION).drop("kind.of"), REGRESSION, [], specs)
    assert loads == [6, 5, 5]


def test_cached_blocks_are_not_serialised_twice(spark):
    df = spark.range(9).selectExpr(
        "id AS key", "0D AS label", "false AS watched", "array(1D) AS values"
    )
    with SharedPasses(
        [passes.TrainingMatrix(df, 9, 1, lambda keys, *_: len(keys))]
    ) as shared:
        assert shared._blocks.getStorageLevel().deserialized
        shared.store({0: 2}, lambda size, _, factor: size * factor)
        assert (
            shared._blocks.getStorageLevel().deserialized
            and shared._blocks.getStorageLevel().useDisk
        )
        assert shared.run(
            {0: None}, lambda _, state, __: [state], lambda sums, _: sums[0]
        ) == {0: 18}
