from dataclasses import replace

import numpy as np
import pytest

from tabwright import Problem, Task
from tabwright.features.base import FittedStages
from tabwright.functions.trees import CLOSED, Tree
from tabwright.models.boosting import best_round
from tabwright.models.settings import BoostedTrees, Logistic
from tabwright.models.training import (
    ModelSpec,
    raw_column_stages,
    train,
    train_with_early_stopping,
)
from tests.support import (
    INF,
    NAN,
    frame,
    mean_log_loss,
    table_with_ids,
    rmse,
    table,
    values,
)

REGRESSION = Problem("y", Task.REGRESSION)
CLASSIFICATION = Problem("y", Task.CLASSIFICATION)
SMALL_SPEC = ModelSpec(
    BoostedTrees(rounds=2, max_depth=2, learning_rate=0.5, min_leaf_rows=5)
)
STUMP_SPEC = ModelSpec(
    BoostedTrees(rounds=1, max_depth=1, learning_rate=1, leaf_penalty=0)
)
SCHEMA = "signal double, `kind.of` string, flat double, y double"


def make_synthetic_data(spark, problem, n=400):
    """Generate data whose label depends strongly on ``signal``, weakly on ``kind.of`` and not on ``flat``."""
    rng = np.random.default_rng(12)
    signal = rng.normal(size=n)
    category = rng.choice(["a", "b", "c", None], n)
    label = 2 * signal + 2 * (category == "b") + rng.normal(size=n)
    return problem.labelled(
        table_with_ids(
            spark,
            SCHEMA,
            signal,
            category,
            [1.0] * n,
            (label > 0) * 1.0 if problem.is_classification else label,
        )
    )


def fit(df, problem, spec=SMALL_SPEC):
    return train(df, problem, raw_column_stages(df, problem), {"out": spec})


def test_single_split_separates_arbitrary_category_subset(spark):
    categories = list("aaaabbbccd") * 10
    df = table_with_ids(
        spark,
        "kind string, y double",
        categories,
        [float(category in "ac") for category in categories],
    )
    assert values(fit(df, REGRESSION, STUMP_SPEC).predict(df, ["id"]), "out") == values(
        df, "y"
    )


def test_high_cardinality_feature_is_treated_as_unordered_on_small_dataset(spark):
    categories = [*range(200), *range(50)]
    labels = np.random.default_rng(15).integers(0, 2, 200)[categories] * 1.0
    df = table_with_ids(
        spark, "kind string, y double", list(map(str, categories)), labels
    )
    trained = fit(df, REGRESSION, STUMP_SPEC)
    assert values(trained.predict(df, ["id"]), "out") == values(df, "y")
    (stump,) = map(Tree.unpack, trained.predictors[0].model.trees)
    assert (stump.features.tolist(), len(stump.sides)) == ([0, CLOSED, CLOSED], 200)


def test_predicts_probability_for_missing_infinite_and_unseen_inputs(spark):
    test_df = table_with_ids(
        spark, SCHEMA, [None, NAN, INF], [None, "new", ""], [None] * 3, [None] * 3
    )
    assert all(
        0 < probability < 1
        for probability in values(
            fit(make_synthetic_data(spark, CLASSIFICATION), CLASSIFICATION).predict(
                test_df, ["id"]
            ),
            "out",
        )
    )


@pytest.mark.parametrize(
    ("problem", "labels", "expected"),
    [
        (CLASSIFICATION, [1, 1], 1),
        (CLASSIFICATION, [0], 0),
        (CLASSIFICATION, [], 0.5),
        (REGRESSION, [7], 7),
        (REGRESSION, [1, 2, 6], 3),
    ],
)
def test_insufficient_training_data_yields_constant_prediction(
    spark, problem, labels, expected
):
    df = table_with_ids(
        spark,
        "kind string, y double",
        [f"kind {index}" for index in range(len(labels))],
        labels,
    )
    assert values(
        fit(df, problem).predict(table_with_ids(spark, "kind string", ["x"]), ["id"]),
        "out",
    ) == [expected]


def test_class_balancing_predicts_one_half_without_informative_features(spark):
    df = table_with_ids(spark, "flat double, y double", [1] * 100, [1] * 90 + [0] * 10)
    balanced_spec = replace(
        SMALL_SPEC, settings=replace(SMALL_SPEC.settings, balance_classes=True)
    )
    assert fit(df, CLASSIFICATION, balanced_spec).predict(
        df, []
    ).first().out == pytest.approx(0.5)


@pytest.mark.parametrize("inverse_penalty", [1.0, 0.01])
def test_logistic_regression_matches_newton_reference_solution(spark, inverse_penalty):
    rng = np.random.default_rng(13)
    features = np.c_[
        rng.normal(size=300), rng.integers(0, 35, 300), np.arange(300) < 2, np.ones(300)
    ]
    labels = (features[:, 0] + rng.normal(size=300) > 0) * 1.0
    coefficients = np.zeros(4)
    penalty = np.diag([1, 1, 1, 0]) / inverse_penalty
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ coefficients
        )
    df = table_with_ids(
        spark, "a double, b double, rare double, y double", *features.T[:3], labels
    )
    trained = train(
        df, CLASSIFICATION, [], {"out": ModelSpec(Logistic(inverse_penalty))}
    )
    assert values(trained.predict(df, ["id"]), "out") == pytest.approx(
        probabilities, rel=2e-3
    )


@pytest.mark.parametrize(
    ("losses", "expected"), [([3, 2, 2, 2, 1], 2), ([3, 2, 2, 1, 1], 4), ([1], 1)]
)
def test_best_round_stops_after_patience_rounds_without_improvement(losses, expected):
    assert best_round(losses, patience=2) == expected


@pytest.mark.parametrize(
    ("problem", "loss"), [(REGRESSION, rmse), (CLASSIFICATION, mean_log_loss)]
)
def test_early_stopping_returns_model_from_best_round(spark, problem, loss):
    df = make_synthetic_data(spark, problem)
    overfitting_spec = ModelSpec(
        BoostedTrees(max_depth=4, learning_rate=1.6, min_leaf_rows=1, row_fraction=0.8)
    )
    validation_df = df.filter("id >= 150")
    trained, loss_curve = train_with_early_stopping(
        df.filter("id < 150"),
        validation_df,
        problem,
        raw_column_stages(df, problem),
        overfitting_spec,
        50,
        2,
    )
    loss_curve = frame(loss_curve)
    predictions = frame(trained.predict(validation_df, ["y"]))
    (best,) = loss_curve.query("is_best").itertuples()
    assert len(loss_curve) == best.round_no + 2 < 50
    assert (
        best.valid_loss
        == loss_curve["valid_loss"].min()
        == pytest.approx(loss(predictions["y"], predictions["prediction"]))
    )


@pytest.mark.parametrize("problem", [REGRESSION, CLASSIFICATION])
def test_truncated_model_matches_shorter_fit_after_save_and_load(
    spark, problem, tmp_path
):
    df = make_synthetic_data(spark, problem)
    trained = fit(df, problem)
    longer_fit = fit(df, problem, SMALL_SPEC.with_settings(rounds=4))
    expected = values(trained.predict(df, ["id"]), "out")
    trained.predictors[0].model = replace(
        longer_fit.predictors[0].model, trees=longer_fit.predictors[0].model.trees[:2]
    )
    trained.pipeline.save(str(tmp_path / "model"))
    assert (
        values(FittedStages.load(str(tmp_path / "model")).transform(df), "out")
        == expected
    )


def test_mean_prediction_matches_base_rate_with_tiny_learning_rate(spark):
    df = make_synthetic_data(spark, CLASSIFICATION).filter("y = 1 OR id % 8 = 0")
    probabilities = values(
        fit(df, CLASSIFICATION, SMALL_SPEC.with_settings(learning_rate=0.001)).predict(
            df, ["id"]
        ),
        "out",
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(values(df, "y")), abs=1e-3)


def test_patience_enables_early_stopping_on_internal_holdout(spark):
    early_stopping_spec = ModelSpec(
        BoostedTrees(
            rounds=500, max_depth=4, learning_rate=1.6, min_leaf_rows=1, patience=1
        )
    )
    assert (
        len(
            fit(make_synthetic_data(spark, REGRESSION), REGRESSION, early_stopping_spec)
            .predictors[0]
            .model.trees
        )
        < 10
    )


def test_translates_hyperparameters_from_other_libraries():
    saved_params = {
        "n_estimators": 30.0,
        "num_leaves": 100,
        "max_depth": -1,
        "subsample": 0.5,
        "gamma": None,
        "reg_alpha": 1,
    }
    assert BoostedTrees().updated(saved_params, strict=False) == BoostedTrees(
        rounds=30, max_depth=7, row_fraction=0.5
    )
    with pytest.raises(ValueError, match="no counterpart for: reg_alpha"):
        BoostedTrees().updated(saved_params)
    invalid_params = {
        "iterations": 1.5,
        "depth": 31,
        "subsample": 0,
        "learning_rate": "0.1",
    }
    assert BoostedTrees.rejected(invalid_params) == dict.fromkeys(
        invalid_params, "no_usable_value"
    )
