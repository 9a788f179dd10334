import numpy as np
import pytest
from tabwright.operators.alignment import missing_value_report
from tabwright.operators.metrics import (
    classification_scores,
    estimated_auc,
    regression_scores,
)
from tabwright.queries import scores
from tests.support import connect_duckdb, frame, pairwise_auc, table, values


def test_regression_scores(spark):
    df = table(
        spark, "y double, good double, absent double", [1, 2, 3], [1, 2, 5], [None] * 3
    )
    good, absent = regression_scores(df, "y", ["good", "absent"]).collect()
    assert (good.rmse, good.mae, good.r2) == pytest.approx((1.154701, 2 / 3, -1))
    assert tuple(absent) == ("absent", 0, None, None, None, None)


@pytest.mark.parametrize(("inclusive", "n_predicted"), [(False, 1), (True, 3)])
def test_classification_scores_with_tie_at_threshold(spark, inclusive, n_predicted):
    df = table(
        spark, "y double, probability double", [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]
    )
    actual = classification_scores(df, "y", inclusive=inclusive).first()
    assert tuple(actual) == pytest.approx((4, 0.875, 0.75, 0.399254, n_predicted))


def test_estimated_auc_is_within_error_bound_for_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(9)
    labels = rng.integers(0, 2, 6000)
    continuous_scores = rng.normal(labels)
    scores_by_kind = {
        "crowded": 0.5 + continuous_scores * 1e-9,
        "tied": (continuous_scores > 0.3) / 2,
        "constant": np.full(6000, 0.7),
    }
    df = table(
        spark,
        "kind string, y int, probability double",
        np.repeat(list(scores_by_kind), 6000),
        np.tile(labels, 3),
        np.concatenate(list(scores_by_kind.values())),
    )
    for row in estimated_auc(df.repartition(5), "y", by=["kind"]).collect():
        assert (row.n_positive, row.auc) == (
            labels.sum(),
            pytest.approx(pairwise_auc(labels, scores_by_kind[row.kind]), abs=0.002),
        )


def test_estimated_auc_is_close_to_exact_auc_on_edge_case_data(spark, odd_dir):
    expected = (
        connect_duckdb(odd_dir)
        .sql(scores.CLASSIFICATION_METRICS_SQL)
        .df()
        .sort_values(["run_id", "model"])
    )
    actual = frame(scores.approx_auc(spark, odd_dir), "run_id", "model")
    np.testing.assert_array_equal(actual["n_paid"] + actual["n_unpaid"], expected["n"])
    np.testing.assert_allclose(actual["auc"], expected["auc"], atol=0.002)


def test_missing_value_report_raises_on_nulls_in_strict_mode(spark):
    df = table(spark, "run int, a double", [1, 1, 2], [0.1, None, 0.3])
    assert values(missing_value_report(df, ["run"], ["a"]), "n_missing_a", "run") == [
        1,
        0,
    ]
    with pytest.raises(ValueError, match="'run': 1"):
        missing_value_report(df, ["run"], ["a"], strict=True)
