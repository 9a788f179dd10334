"""Test physical plan properties that only matter at scale and would go unnoticed on small tables."""

from types import SimpleNamespace

import pytest
from tabwright.operators import ordering
from tabwright.queries import (
    cleaning,
    derived,
    encodings,
    errors,
    importances,
    scores,
    splits,
)
from tabwright.runtime import get_shared_dir


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.quantile_clip,
        cleaning.iqr_filter,
        derived.configured_features,
        encodings.frequency_encode,
        encodings.group_mean_deviation,
        encodings.one_hot_encode,
        splits.stratified_kfold_assign,
        splits.sample_exact,
    ],
)
def test_fitted_transforms_use_no_shuffle_or_python_udf(plan_of, query):
    plan = plan_of(query)
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [errors.top_errors, importances.top_features_per_model]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, query):
    assert plan_of(query).count("+- WindowGroupLimit") == 2


def test_ordered_target_encoding_of_three_columns_uses_one_shuffle(
    plan_of, monkeypatch
):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 7)
    assert plan_of(encodings.ordered_target_encode).count("- Exchange") == 1


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThanOrEqual(annual_income" in plan_of(cleaning.iqr_filter)
    plan = plan_of(scores.classification_metrics)
    assert "LessThanOrEqual(probability,1.0)" in plan
    assert "ReadSchema: struct<id:bigint,loan_paid_back:double>" in plan


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
