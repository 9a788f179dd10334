import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tabwright.functions.scores import blend_predictions
from tabwright.operators.log_loss_weights import MAX_STEPS, log_loss_weights
from tabwright.queries import blends
from tabwright.queries import sql_parts as sql
from tests.support import (
    connect_duckdb,
    frame,
    mean_log_loss,
    table_with_ids,
    pairwise_auc,
    rmse,
    table,
    weight_grid,
)

MODELS = ["birch", "oak", "pine"]
SEEDS = st.integers(0, 10_000)


def extract_weights(row):
    return np.array([row[f"weight_{model}"] for model in MODELS])


def weighted_blend(weights, scores):
    return weights[0] * scores[0] + weights[1] * scores[1] + weights[2] * scores[2]


def assert_feasible(weights, min_weight):
    assert weights.min() >= min_weight - 1e-12
    assert weights.sum() == pytest.approx(1, abs=1e-10)


def make_edge_case_scores(seed):
    """Generate a small sample of scores and labels with ties, exact 0s and 1s, and sometimes duplicate models."""
    rng = np.random.default_rng(seed)
    n = rng.choice([1, 2, 5, 40, 2000])
    labels = rng.integers(0, 2, n)
    scores = (
        rng.normal(0.3 + 0.4 * labels, rng.random((3, 1)) / 2, (3, n))
        .clip(0, 1)
        .round(rng.choice([0, 1, 4]))
    )
    return scores[rng.choice([[0, 1, 2], [0, 1, 2], [0, 0, 2], [1, 1, 1]])], labels


def test_blend_rejects_weights_that_do_not_match_models(spark):
    with pytest.raises(ValueError, match="weights are for"):
        blend_predictions(["a", "b"], {"a": 1.0})


def test_rmse_weights_match_or_beat_grid_search_on_edge_case_data(spark, odd_dir):
    pdf = (
        connect_duckdb(odd_dir)
        .sql(f"FROM {sql.LABELLED_PREDICTIONS} WHERE isfinite(birch + oak + pine)")
        .df()
    )
    predictions = pdf[MODELS].to_numpy().T
    for row in blends.blend_weights_rmse(spark, odd_dir).collect():
        assert_feasible(extract_weights(row), row.min_weight)
        assert (row.n, row.rmse) == (
            len(pdf),
            pytest.approx(rmse(pdf["actual"], extract_weights(row) @ predictions)),
        )
        grid_rmses = [
            rmse(pdf["actual"], blend)
            for blend in weight_grid(30, row.min_weight) @ predictions
        ]
        assert row.rmse <= min(grid_rmses) * (1 + 1e-12)


def load_complete_runs(data_dir):
    pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM {sql.PIVOTED_SCORES} JOIN {sql.LABELLED_LOANS} USING (id)")
        .df()
    )
    return {
        run_id: (group[MODELS].to_numpy().T, group["label"].to_numpy())
        for run_id, group in pdf.groupby("run_id")
    }


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_log_loss_weights_match_or_beat_grid_search_per_run(spark, request, folder):
    runs = load_complete_runs(request.getfixturevalue(folder))
    results = blends.blend_weights_logloss(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert len(results) == 2 * len(runs)
    for row in results:
        scores, labels = runs[row.run_id]
        assert_feasible(extract_weights(row), row.min_weight)
        assert (row.n, row.log_loss) == (
            len(labels),
            pytest.approx(mean_log_loss(labels, extract_weights(row) @ scores)),
        )
        assert (
            row.log_loss
            <= mean_log_loss(labels, weight_grid(40, row.min_weight) @ scores).min()
            + 1e-9
        )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_auc_weights_match_or_beat_grid_search_per_run(spark, request, folder):
    runs = load_complete_runs(request.getfixturevalue(folder))
    results = blends.blend_weights_auc(spark, request.getfixturevalue(folder)).collect()
    assert {row.run_id for row in results} == {
        run_id for run_id, (_, labels) in runs.items() if np.ptp(labels)
    }
    for row in results:
        scores, labels = runs[row.run_id]
        assert_feasible(extract_weights(row), 0)
        assert row.auc == pytest.approx(
            pairwise_auc(labels, weighted_blend(extract_weights(row), scores)),
            abs=1e-12,
        )
        grid_aucs = [
            pairwise_auc(labels, weighted_blend(weights, scores))
            for weights in weight_grid(10)
        ]
        assert row.auc >= max(grid_aucs) - 1e-12


@pytest.fixture
def one_hot_run(spark):
    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 900)
    scores = (
        rng.normal(0.35 + 0.3 * labels, [[0.2], [0.25], [0.6]], (3, 900))
        .clip(0, 1)
        .round(3)
    )
    return table_with_ids(
        spark,
        "run string, y int, birch double, oak double, pine double",
        ["hot"] * 860 + [None] * 40,
        labels,
        *scores,
    )


def test_sharding_a_skewed_run_does_not_change_log_loss(one_hot_run):
    unsharded, sharded = (
        frame(
            log_loss_weights(
                one_hot_run, "y", MODELS, ["run"], [0, 0.33], shard_rows=limit
            ),
            "run",
            "min_weight",
        )
        for limit in (1000, 100)
    )
    assert sharded["n"].tolist() == [860, 860, 40, 40]
    assert sharded["log_loss"].tolist() == pytest.approx(
        unsharded["log_loss"].tolist(), abs=1e-10
    )


def test_weight_search_raises_when_not_converged(one_hot_run, monkeypatch):
    monkeypatch.setattr("tabwright.operators.log_loss_weights.MAX_STEPS", 1)
    with pytest.raises(PythonException, match="did not converge"):
        log_loss_weights(one_hot_run, "y", MODELS).collect()
