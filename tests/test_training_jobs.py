"""Tests for the out-of-sample accuracy and written outputs of the training queries."""

import json
import math
from itertools import chain

import numpy as np
import pandas as pd
import pytest
from tabwright.models.settings import BoostedTrees
from tabwright.plans import exam, loan
from tabwright.queries import training
from tabwright.queries.data import load
from tabwright.sources.reports import ReportWriter
from tabwright.sources.stored import AppendOnlyTable
from tests.support import (
    frame,
    mean_log_loss,
    fit_logistic_newton,
    pairwise_auc,
    report,
    rmse,
    stored,
    table,
    weight_grid,
)

MIN_AUC = 0.8
MAX_RMSE_RATIO = 0.7
SMALL_TREE_PARAMS = BoostedTrees(rounds=10, max_depth=5, learning_rate=0.5)


def run(query, spark, data_dir, output_dir, **kwargs):
    return frame(query(spark, data_dir, str(output_dir), **kwargs))


def join_train_labels(rows, data_dir, task, label_col):
    return rows.query("split == 'train'").merge(
        stored(data_dir, f"{task}_train")[["id", label_col]].rename(
            columns={label_col: "y"}
        )
    )


def blend_weights(rows, model_cols):
    weights = np.linalg.lstsq(rows[model_cols], rows["blend"])[0]
    np.testing.assert_allclose(rows[model_cols] @ weights, rows["blend"], atol=1e-9)
    assert weights.min() >= 0.33 - 1e-9
    assert weights.sum() == pytest.approx(1)
    return weights


def assert_submission_matches(rows, data_dir, task, label_col, output_dir):
    submission = rows.query("split == 'submission'").sort_values("id")
    assert submission["id"].tolist() == sorted(
        stored(data_dir, f"{task}_template")["id"]
    )
    assert (
        submission["blend"]
        .notna()
        .equals(submission["id"].isin(stored(data_dir, f"{task}_test")["id"]))
    )
    np.testing.assert_allclose(
        report(output_dir, "submission").sort_values("id")[label_col],
        submission["blend"],
    )


def test_exam_job(spark, medium_dir, tmp_path):
    rows = run(training.exam_train_and_submit, spark, medium_dir, tmp_path)
    model_cols = ["pred_1", "pred_2", "pred_3"]
    labeled = join_train_labels(rows, medium_dir, "exam", "exam_score")
    assert len(labeled) == stored(medium_dir, "exam_train")["exam_score"].count()
    assert np.ptp(labeled["fold"].value_counts()) <= 1
    assert (
        max(rmse(labeled["y"], labeled[model]) for model in model_cols)
        < MAX_RMSE_RATIO * labeled["y"].std()
    )
    grid_rmses = [
        rmse(labeled["y"], labeled[model_cols] @ weights)
        for weights in weight_grid(10, 0.33)
    ]
    assert rmse(labeled["y"], labeled["blend"]) <= min(grid_rmses) + 1e-9
    assert_submission_matches(rows, medium_dir, "exam", "exam_score", tmp_path)

    totals = report(tmp_path, "feature_importance").groupby("model")["importance"].sum()
    assert totals.tolist() == pytest.approx([1, 1, 1])
    assert "study_hours" in set(report(tmp_path, "common_features")["feature"])
    assert report(tmp_path, "high_errors").groupby(
        "model"
    ).size().to_dict() == dict.fromkeys([*model_cols, "blend"], 100)
    (entry,) = AppendOnlyTable(spark, f"{tmp_path}/history").read().collect()
    assert [model.weight for model in entry.models] == pytest.approx(
        blend_weights(labeled, model_cols)
    )
    assert [len(model.fold_scores) for model in entry.models] == [5, 5, 5]
    assert ["course" in model.features for model in entry.models] == [
        True,
        False,
        False,
    ]
    assert [json.loads(model.parameters)["max_depth"] for model in entry.models] == [
        6,
        9,
        8,
    ]

    ensemble = ReportWriter(spark, str(tmp_path)).load_model("ensemble")
    fold_models = [
        predictor.model for fit in ensemble.fits for predictor in fit.predictors
    ]
    assert [len(model.curve) - len(model.trees) for model in fold_models] == [100] * 15
    rescored = frame(
        ensemble.transform(load(spark, medium_dir, "exam_test")).select("id", "blend")
    )
    joined = rows.query("split == 'submission'").merge(rescored, on="id")
    np.testing.assert_array_equal(joined["blend_x"], joined["blend_y"])


def test_loan_job(spark, medium_dir, tmp_path):
    rows = run(training.loan_train_and_submit, spark, medium_dir, tmp_path, rounds=5)
    model_cols = ["prob_1", "prob_2", "prob_3"]
    labeled = join_train_labels(rows, medium_dir, "loan", "loan_paid_back")
    held_out = labeled.query("held_out")
    assert len(held_out) == math.ceil(len(labeled) / 5)
    reported = report(tmp_path, "holdout_scores").set_index("model")["auc"]
    assert reported.to_dict() == pytest.approx(
        {
            model: pairwise_auc(held_out["y"], held_out[model])
            for model in [*model_cols, "blend"]
        }
    )
    assert reported.min() >= MIN_AUC
    grid_losses = mean_log_loss(
        held_out["y"], weight_grid(10, 0.33) @ held_out[model_cols].to_numpy().T
    )
    assert mean_log_loss(held_out["y"], held_out["blend"]) <= grid_losses.min() + 1e-9
    assert report(tmp_path, "blend_weights")["weight"].tolist() == pytest.approx(
        blend_weights(labeled, model_cols)
    )
    assert len(report(tmp_path, "model_correlations")) == 9
    # The third model's feature matrix has only 19 columns.
    assert report(tmp_path, "top_features").groupby("model").size().tolist() == [
        20,
        20,
        19,
    ]
    assert_submission_matches(rows, medium_dir, "loan", "loan_paid_back", tmp_path)


@pytest.mark.parametrize(
    "query", [training.boosted_regression, training.boosted_native_categories]
)
def test_regression_holdout_rmse(spark, medium_dir, query):
    rows = frame(query(spark, medium_dir, settings=SMALL_TREE_PARAMS))
    held_out = rows.query("held_out")
    assert np.isfinite(rows["prediction"]).all()
    assert (
        rmse(held_out["actual"], held_out["prediction"])
        < MAX_RMSE_RATIO * held_out["actual"].std()
    )


def test_classification_holdout_metrics(spark, medium_dir, tmp_path):
    held_out = run(
        training.boosted_classification,
        spark,
        medium_dir,
        tmp_path,
        settings=SMALL_TREE_PARAMS,
    ).query("held_out")
    (reported,) = report(tmp_path, "holdout_scores").itertuples()
    assert (
        MIN_AUC
        <= reported.auc
        == pytest.approx(pairwise_auc(held_out["label"], held_out["probability"]))
    )
    assert reported.accuracy == pytest.approx(
        (held_out["label"] == held_out["predicted"]).mean()
    )


def test_logistic_regression_scores_all_edge_case_loans(spark, odd_dir):
    rows = frame(training.logistic_regression(spark, odd_dir), "id")
    assert rows["id"].tolist() == stored(odd_dir, "loan_test")["id"].tolist()
    assert rows["probability"].between(0, 1).all()


def scale_numeric_features(train, rows):
    scaled = (
        ((rows[name] - train[name].mean()) / train[name].std(ddof=0)).fillna(0)
        for name in loan.MEASURES
    )
    return [np.ones(len(rows)), *scaled]


def build_design_matrix(train, rows):
    columns = scale_numeric_features(train, rows)
    for name in ("gender", "marital_status", "loan_purpose"):
        columns += [
            rows[name].fillna("nan") == value
            for value in train[name].fillna("nan").unique()
        ]
    for name in ("education_level", "employment_status", "grade_subgrade"):
        columns.append(
            pd.Index(sorted(train[name].dropna().unique())).get_indexer(rows[name])
        )
    return np.column_stack(columns).astype(float)


def load_loan_tables(data_dir):
    test = stored(data_dir, "loan_test").sort_values("id")
    return stored(data_dir, "loan_train").query("loan_paid_back in (0, 1)"), test


def test_logistic_probabilities_match_reference_newton_fit(spark, small_dir):
    train, test = load_loan_tables(small_dir)
    coefficients, _ = fit_logistic_newton(
        build_design_matrix(train, train), train["loan_paid_back"]
    )
    expected = 1 / (1 + np.exp(-build_design_matrix(train, test) @ coefficients))
    np.testing.assert_allclose(
        frame(training.logistic_regression(spark, small_dir), "id")["probability"],
        expected,
    )


def test_sparse_model_matches_dense_reference(spark, small_dir, tmp_path):
    def build_categorical_features(rows):
        filled = rows[list(loan.CATEGORIES)].fillna("nan")
        column_groups = [
            *([name] for name in loan.CATEGORIES),
            *map(list, loan.FEATURE_CROSSES.values()),
            list(filled),
        ]
        return [filled[names].agg("_".join, axis=1) for names in column_groups]

    train, test = load_loan_tables(small_dir)
    vocabularies = [
        sorted(set(col), key=lambda value: (value == "nan", value))
        for col in build_categorical_features(train)
    ]

    def one_hot_encode(rows):
        pairs = zip(build_categorical_features(rows), vocabularies, strict=True)
        return np.hstack(
            [
                col.to_numpy()[:, None] == np.array(vocabulary, object)
                for col, vocabulary in pairs
            ]
        )

    x_train, x_test = (
        np.column_stack([*scale_numeric_features(train, rows), one_hot_encode(rows)])
        for rows in (train, test)
    )
    expected = 1 / (
        1 + np.exp(-x_test @ fit_logistic_newton(x_train, train["loan_paid_back"])[0])
    )
    rows = run(training.sparse_one_hot_model, spark, small_dir, tmp_path).sort_values(
        "id"
    )
    assert rows["active"].tolist() == [
        "|".join(map(str, np.flatnonzero(vector))) for vector in one_hot_encode(test)
    ]
    assert set(rows["width"]) == {sum(map(len, vocabularies))}
    np.testing.assert_allclose(rows["probability"], expected, 0.001)
    reports = ReportWriter(spark, str(tmp_path))
    assert frame(reports.read_table("indicators"), "number")[
        "category"
    ].tolist() == list(chain(*vocabularies))
    rescored_df = reports.load_model("model").transform(
        load(spark, small_dir, "loan_test")
    )
    assert (
        frame(rescored_df, "id")["probability"].tolist() == rows["probability"].tolist()
    )


def test_cross_validated_loan_job(spark, medium_dir, tmp_path):
    rows = run(
        training.loan_cross_validate_and_blend,
        spark,
        medium_dir,
        tmp_path,
        max_rounds=10,
    )
    labeled = join_train_labels(rows, medium_dir, "loan", "loan_paid_back")
    model_cols = ["prob_1", "prob_2", "prob_3"]
    assert (
        labeled.groupby("y")["fold"].value_counts().groupby("y").agg(np.ptp).max() <= 1
    )
    assert report(tmp_path, "blend_weights")["weight"].tolist() == pytest.approx(
        blend_weights(labeled, model_cols)
    )

    def auc(scores):
        n_repaid = labeled["y"].sum()
        return (scores.rank()[labeled["y"] == 1].mean() - (n_repaid + 1) / 2) / (
            len(labeled) - n_repaid
        )

    pooled_aucs = (
        report(tmp_path, "fold_scores").groupby("model")["pooled_score"].first()
    )
    assert pooled_aucs.tolist() == pytest.approx(
        [auc(labeled[model]) for model in model_cols]
    )
    assert pooled_aucs.min() >= MIN_AUC
    assert (
        auc(labeled["blend"])
        >= max(auc(labeled[model_cols] @ weights) for weights in weight_grid(10, 0.33))
        - 1e-7
    )
    assert report(tmp_path, "blend_weights")["blend_score"][0] == pytest.approx(
        auc(labeled["blend"])
    )
    assert_submission_matches(rows, medium_dir, "loan", "loan_paid_back", tmp_path)


def test_cross_validated_probabilities(spark, medium_dir, tmp_path):
    rows = run(
        training.cross_validated_predictions,
        spark,
        medium_dir,
        tmp_path,
        settings=SMALL_TREE_PARAMS,
    )
    labeled = rows.query("split == 'train'")
    fold_probs = rows.filter(like="prob_")
    assert fold_probs.count(axis=1).equals(rows["split"].map({"train": 1, "test": 5}))
    np.testing.assert_allclose(fold_probs.mean(axis=1), rows["probability"])
    reported = report(tmp_path, "fold_scores").sort_values("fold")
    aucs = [
        pairwise_auc(fold["label"], fold["probability"])
        for _, fold in labeled.groupby("fold")
    ]
    assert reported["fold_score"].tolist() == pytest.approx(aucs)
    assert reported["fold_std"].tolist() == pytest.approx([np.std(aucs)] * 5)
    (pooled_auc,) = reported["pooled_score"].unique()
    assert (
        MIN_AUC
        <= pooled_auc
        == pytest.approx(pairwise_auc(labeled["label"], labeled["probability"]))
    )


def test_early_stopping_ends_100_rounds_after_best_round(spark, medium_dir, tmp_path):
    curve = run(training.early_stopping_fit, spark, medium_dir, tmp_path)
    assert curve["round_no"].tolist() == list(
        range(1, curve.query("is_best")["round_no"].item() + 101)
    )
    assert (
        curve.query("is_best").index.tolist() == [curve["valid_rmse"].idxmin()] != [0]
    )
    assert (
        curve["valid_rmse"].min()
        < MAX_RMSE_RATIO * stored(medium_dir, "exam_train")["exam_score"].std()
    )


def test_gain_importance_ranks_study_features_above_demographics(
    spark, medium_dir, tmp_path
):
    rows = run(
        training.tree_importance,
        spark,
        medium_dir,
        tmp_path,
        settings=SMALL_TREE_PARAMS,
    ).set_index("feature")
    assert rows.filter(like="fold_").sum().tolist() == pytest.approx([1] * 5)
    gains = rows["importance"]
    assert (
        gains[["study_hours", "class_attendance"]].min()
        > gains[["gender", "internet_access"]].max()
    )
    assert report(tmp_path, "feature_importance")["importance"].is_monotonic_decreasing


def test_permutation_importance_ranks_study_hours_first(spark, medium_dir, tmp_path):
    importances = run(
        training.permutation_importance,
        spark,
        medium_dir,
        tmp_path,
        settings=SMALL_TREE_PARAMS,
    ).set_index("feature")["importance"]
    assert (len(importances), importances.idxmax()) == (11, "study_hours")
    assert (
        importances[["gender", "internet_access"]].abs().max()
        < 0.05 * importances["study_hours"]
        < importances["class_attendance"]
    )
