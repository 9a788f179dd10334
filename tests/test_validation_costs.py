"""Tests that the batched cross-validation code paths match their row-by-row equivalents."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tabwright.features.base import FeatureTransformer, FittedStages
from tabwright.functions.logistic import log_losses, total_log_loss
from tabwright.functions.tree_growth import block_sums, grow
from tabwright.models import passes
from tabwright.models.boosting import Booster
from tabwright.models.training import LabelSummary, TrainingSet
from tabwright.operators import metrics, value_histogram
from tabwright.operators.value_histogram import TalliedHistogram, ValueHistogram
from tests.support import INF, NAN, frame, table
from tests.test_boosting import train_synthetic_booster
from tests.test_models import CLASSIFICATION, REGRESSION, SMALL_SPEC


@dataclass(eq=False)
class SingleFoldGuard(FeatureTransformer):
    """Transformer that raises an error when evaluated on a row from any other fold."""

    fold: int

    def _transform(self, df):
        return df.withColumn(
            "signal",
            expr(f"IF(fold != {self.fold}, raise_error('another fold'), signal)"),
        )


def test_packed_training_rows_reach_blocks_intact_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(passes, "BLOCK_ROWS", 1_000)
    df = spark.range(0, 3_001, 1, 2).selectExpr(
        "id", "id % 7 AS small", "id / 4 AS large", "double(id) AS y"
    )
    training_set = TrainingSet(FittedStages([]), df, REGRESSION, [SMALL_SPEC])
    assert (training_set.rows.count(), training_set.labels) == (
        31,
        LabelSummary.of(df, "y"),
    )

    def count_intact_rows(keys, labels, validation_mask, values):
        is_intact = (values == np.column_stack([labels % 7, labels / 4])).all(axis=1)
        return np.bincount(labels[is_intact].astype(int), minlength=3_001)

    with passes.SharedPasses(
        [passes.TrainingMatrix(training_set.rows, 3_001, 2, count_intact_rows)]
    ) as shared_passes:
        assert shared_passes.run(
            {0: None}, lambda counts, *_: [counts.copy()], lambda sums, _: set(sums[0])
        ) == {0: {1}}


def test_preaggregated_histogram_matches_plain_histogram(spark, monkeypatch):
    bin_edges = 2 ** (np.arange(-3, 20) / value_histogram.CELLS_PER_OCTAVE)
    values = np.concatenate(
        [
            np.random.default_rng(1).uniform(1, 1.01, 3_000),
            bin_edges,
            np.nextafter(bin_edges, 0),
        ]
    )
    df = table(
        spark, "x double", np.concatenate([values, -values, [0, 1e-300, 1e300]])
    ).coalesce(1)
    input_row_counts = []
    original_count_cells = value_histogram._count_cells

    def spy(input_df, *keys):
        input_row_counts.append(input_df.count())
        return original_count_cells(input_df, *keys)

    monkeypatch.setattr(value_histogram, "_count_cells", spy)
    preaggregated = TalliedHistogram(df, [col("x")])
    plain = ValueHistogram(df, [col("x")])
    assert input_row_counts[0] < 200
    for histogram in (preaggregated, plain):
        histogram.split(histogram.cells(0).nlargest(3, "n"))
    assert (
        preaggregated.cells(0)
        .drop(columns="total")
        .equals(plain.cells(0).drop(columns="total"))
    )
    assert preaggregated.cells(0)["total"].tolist() == pytest.approx(
        plain.cells(0)["total"].tolist(), rel=1e-12
    )


def test_fold_aucs_are_exact_without_per_score_aggregation(spark, monkeypatch):
    rng = np.random.default_rng(2)
    choices = (
        [0, 1, 2, None],
        [0.0, 1.0, 2.0, None],
        [0.1, 0.5, 0.9, 0.0, -0.0, NAN, INF, None],
    )
    sampled_columns = [rng.choice(values, 300).tolist() for values in choices]
    scores_df = table(
        spark,
        "fold int, y double, tied double, fine double",
        *sampled_columns,
        rng.random(300),
    )
    scores_df = scores_df.withColumn("y", expr("IF(fold = 2, 1D, y)"))

    def compute_fold_scores(df):
        return frame(
            metrics.fold_scores(df, CLASSIFICATION, ["tied", "fine"]), "model", "fold"
        )

    expected = compute_fold_scores(
        scores_df.withColumn("fold", col("fold").cast("long"))
    )
    monkeypatch.setattr(metrics, "score_tally", None)
    pd.testing.assert_frame_equal(
        compute_fold_scores(scores_df),
        expected.astype({"fold": "int32"}),
        rtol=1e-12,
        atol=0,
    )
    assert len(expected) == 6


def test_joint_codes_are_reused_from_a_bounded_cache():
    block, booster = train_synthetic_booster(True)
    expected = block_sums(block, None, booster.step())
    for bundle_pair in (
        [first, second] for first in block.bundles for second in block.bundles
    ):
        assert block.joint_codes(bundle_pair) is block.joint_codes(bundle_pair)
    assert len(block._joint_codes) <= len(block.bundles)
    assert all(map(np.array_equal, block_sums(block, None, booster.step()), expected))


def test_non_resumable_fit_drafts_no_trees_past_final_round():
    block, reference = train_synthetic_booster(True)
    booster = Booster(
        None, reference.edges, reference.recipe, reference.rounds, 0, may_continue=False
    )
    draft_counts = []
    while not booster.is_done:
        draft_counts.append(len(booster.step().drafts))
        booster.take(*grow(block_sums(block, None, booster.step()), booster.step()))
    assert (booster.model().trees, booster.model().curve) == (
        reference.model().trees,
        reference.model().curve,
    )
    assert draft_counts == [1, 2, 3, 3, 3, 3, 2, 1, 1]


@pytest.mark.parametrize("n_rows", [0, 1, 1_001])
def test_total_log_loss_matches_per_row_sum_even_for_tiny_losses(n_rows):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=n_rows) * 1.0
    for margins in (
        rng.normal(size=n_rows),
        900 * rng.normal(size=n_rows),
        120 * labels - 60,
    ):
        assert total_log_loss(margins, labels) == pytest.approx(
            log_losses(margins, labels).sum(), rel=1e-13, abs=0
        )
