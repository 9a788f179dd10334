import numpy as np
import pandas as pd
import pytest

from tabwright.operators.collinearity import FeatureMoments
from tabwright.operators.rank_correlation import kendall_matrix, spearman_matrix
from tests.support import NAN, frame, table


def kendall_tau_b(x, y):
    x_signs = np.sign(x[:, None] - x)
    y_signs = np.sign(y[:, None] - y)
    untied_product = np.abs(x_signs).sum() * np.abs(y_signs).sum()
    return (
        (x_signs * y_signs).sum() / np.sqrt(untied_product) if untied_product else None
    )


def assert_kendall_matches(result_df, source_pdf):
    assert (
        result_df.count() == len(source_pdf.columns) * (len(source_pdf.columns) - 1) / 2
    )
    for row in result_df.collect():
        complete_rows = (
            source_pdf[[row.feature_1, row.feature_2]].dropna().to_numpy(float)
        )
        assert (row.n, row.correlation) == (
            len(complete_rows),
            pytest.approx(kendall_tau_b(*complete_rows.T), abs=1e-12),
        )


@pytest.mark.usefixtures("as_if_huge")
def test_kendall_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    signal = rng.normal(size=700)
    source_pdf = pd.DataFrame(
        {"a": signal, "b": rng.normal(size=700) - signal, "c": signal.round(), "d": 3.0}
    )
    source_pdf = source_pdf.mask(rng.random(source_pdf.shape) < 0.1)
    df = table(
        spark, "a double, b double, c double, d double", *source_pdf.to_numpy().T
    )
    assert_kendall_matches(kendall_matrix(df, list(source_pdf)).cache(), source_pdf)


@pytest.mark.parametrize("matrix", [spearman_matrix, kendall_matrix])
def test_empty_input_gives_null_correlations(spark, matrix):
    results = matrix(table(spark, "a double, b double", [], []), ["a", "b"]).collect()
    assert ("a", "b", 0, None) in map(tuple, results)


@pytest.mark.usefixtures("as_if_huge")
def test_moments_merge_across_partitions_without_losing_precision(spark):
    noise = np.random.default_rng(6).normal(size=(2, 500))
    df = table(
        spark,
        "far double, tiny double, flat double",
        1e9 + noise[0],
        noise.sum(axis=0) * 1e-12,
        [0.1] * 500,
    )
    matrix = frame(FeatureMoments.of(df.repartition(7), df.columns).matrix())
    correlations = matrix.set_index(["feature_1", "feature_2"])["correlation"]
    assert correlations["far", "tiny"] == pytest.approx(
        np.corrcoef(noise[0], noise.sum(axis=0))[0, 1], abs=1e-6
    )
    assert correlations["flat"].isna().all()


@pytest.mark.parametrize("intercept", [True, False])
def test_vif_matches_per_feature_regressions(spark, intercept):
    features = np.random.default_rng(7).normal(2, 1, (200, 4)).cumsum(axis=1)
    df = table(
        spark,
        "a double, b double, c double, d double",
        *np.vstack([features, [1, NAN, 1, 1]]).T
    )
    for i, row in enumerate(
        FeatureMoments.of(df, df.columns).variance_inflation(intercept).collect()
    ):
        target = features[:, i]
        regressors = np.c_[
            np.delete(features, i, axis=1), np.ones((200, int(intercept)))
        ]
        residual = target - regressors @ np.linalg.lstsq(regressors, target)[0]
        assert (row.n, row.vif) == (
            200,
            pytest.approx(
                np.square(target - intercept * target.mean()).sum()
                / np.square(residual).sum()
            ),
        )


def test_vif_detects_collinearity_across_scales_without_affecting_other_features(spark):
    large, small, noise = np.random.default_rng(15).normal(size=(3, 300)) * [
        [1e5],
        [1],
        [1],
    ]
    df = table(
        spark,
        "large double, small double, total double, other double",
        large,
        small,
        large + small,
        small + noise,
    )
    expected = np.linalg.inv(np.corrcoef([large, small, small + noise]))[2, 2]
    vif_df = FeatureMoments.of(df, df.columns).variance_inflation()
    assert [row.vif for row in vif_df.collect()] == [
        None,
        None,
        None,
        pytest.approx(expected, rel=1e-9),
    ]
