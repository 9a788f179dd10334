import numpy as np
import pytest

from tabwright.features.base import fit_stages
from tabwright.features.binning import Binner
from tabwright.features.cleaning import Clipper, ClipRule, MeanImputer, Standardizer
from tabwright.features.derived import (
    Interactions,
    NumericTransforms,
    Polynomials,
    Ratios,
    RowStatistics,
)
from tabwright.queries.derived import KMEANS_COLS, bin_kmeans
from tabwright.sources.reports import ReportWriter
from tests.support import frame, table_with_ids, stored, values


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (ClipRule.symmetric(0.75), [2, 2, 3, 4, 4, None]),
        (ClipRule.symmetric(0.25), [1, 2, 2, 2, 2, None]),
        (ClipRule(floor=2.5, cap=50.0), [2.5, 2.5, 3, 4, 50, None]),
        (ClipRule(upper=0.5, floor=9.0), [9, 9, 9, 9, 9, None]),
    ],
)
def test_clipper_applies_upper_bound_before_lower_bound(spark, rule, expected):
    df = table_with_ids(spark, "x double", [1, 2, 3, 4, 100, None])
    assert values(Clipper({"x": rule}).fit_transform(df), "x") == expected


def test_new_rows_are_imputed_and_scaled_with_training_statistics(spark):
    train_df = table_with_ids(spark, "`a.b` double, flat double", [1, 2, 3], [0.1] * 3)
    model, _ = fit_stages(
        [MeanImputer(["a.b"]), Standardizer(["a.b", "flat"])], train_df.repartition(3)
    )
    scaled_df = model.transform(
        table_with_ids(spark, "`a.b` double, flat double", [None, 3], [0.1, 1.1])
    )
    assert values(scaled_df, "a.b") == pytest.approx([0, 1.224745])
    assert values(scaled_df, "flat") == [0, 1]


def test_all_null_row_sums_to_zero(spark):
    df = table_with_ids(
        spark, "a double, b double, c double", [1, None], [None, None], [3, None]
    )
    stats_df = (
        RowStatistics([["a", "b", "c"]], ["mean", "median", "sum", "std"])
        .transform(df)
        .orderBy("id")
        .drop(*df.columns)
    )
    assert list(map(tuple, stats_df.collect())) == [
        (2, 2, 4, pytest.approx(2**0.5)),
        (None, None, 0, None),
    ]


def test_generated_column_names():
    assert Ratios([("a", "b"), ("c", "d")], ["first"], "_per").outputs == [
        "first",
        "c_d_per",
    ]
    assert Polynomials(["a", "b", "c"], 3, interactions_only=True).outputs[3:] == [
        "a_x_b",
        "a_x_c",
        "b_x_c",
        "a_x_b_x_c",
    ]
    assert Polynomials(["a", "b"], 3).outputs[5:] == [
        "a_cubed",
        "a_squared_x_b",
        "a_x_b_squared",
        "b_cubed",
    ]


def test_interactions_can_be_chained(spark):
    chained = Interactions([("a", "b"), ("a_add_b_fe", "b")], ["add", "multiply"])
    df = table_with_ids(spark, "a bigint, b bigint", [2**62], [4])
    assert values(chained.transform(df), "a_add_b_fe_x_b_fe") == [2.0**64]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Interactions([("a", "b")], ["power"]),
        lambda: Interactions([("a", "b")], ["add", "add"]),
        lambda: NumericTransforms(["a"], ["cube"]),
        lambda: RowStatistics([["a"]], ["mode"]),
        lambda: Binner(["a"], strategy="tree"),
        lambda: Binner(["a"], n_bins=1),
        lambda: Binner(["a"], on_missing="guess"),
    ],
)
def test_invalid_options_are_rejected_at_construction(build):
    with pytest.raises(ValueError):
        build()


@pytest.mark.parametrize(
    ("strategy", "numbers", "expected"),
    [
        ("uniform", [0, 2, 10, None], [0, 1, 4, None]),
        ("quantile", [1, 2, 3, 4, 5, 6], [0, 1, 2, 3, 4, 4]),
        ("quantile", [1, 1, 1, 1, 5, 6], [0, 0, 0, 0, 1, 1]),
        ("quantile", [0, 1, 1 + 1e-9, 2, 2, 2], [0, 1, 1, 1, 1, 1]),
        ("kmeans", [7, 7, None], [0, 0, None]),
        ("kmeans", [None], [None]),
    ],
)
def test_binner_handles_edge_cases(spark, strategy, numbers, expected):
    binned_df = Binner(["x"], strategy=strategy).fit_transform(
        table_with_ids(spark, "x double", numbers)
    )
    assert values(binned_df, "x_binned") == expected


def reference_kmeans(samples):
    """Run Lloyd's algorithm over all samples and return the cluster centres and each sample's bin."""
    centres = samples.min() + (np.arange(5) + 0.5) * (np.ptp(samples) / 5)
    for _ in range(300):
        bins = np.digitize(samples, (centres[1:] + centres[:-1]) / 2)
        prev_centres, centres = centres, np.array(
            [samples[bins == k].mean() if k in bins else centres[k] for k in range(5)]
        )
        if np.square(centres - prev_centres).sum() <= 1e-4 * samples.var():
            break
    return centres, np.digitize(samples, (centres[1:] + centres[:-1]) / 2)


@pytest.mark.usefixtures("as_if_huge")
def test_kmeans_is_exact_with_coarse_histogram(spark):
    samples = 1000 + np.random.default_rng(8).lognormal(size=5000)
    model = Binner(["x"], strategy="kmeans").fit(
        table_with_ids(spark, "x double", samples)
    )
    assert model.centres["x"] == pytest.approx(reference_kmeans(samples)[0], rel=1e-13)


def test_kmeans_bins_match_reference_on_edge_case_loans(spark, odd_dir, tmp_path):
    clusters = frame(bin_kmeans(spark, odd_dir, str(tmp_path)), "bin")
    binned = frame(ReportWriter(spark, str(tmp_path)).read_table("bins"), "id")
    loans = stored(odd_dir, "loan_train")
    for name in KMEANS_COLS:
        centres, bins = reference_kmeans(loans[name].dropna().to_numpy())
        col_clusters = clusters[clusters["column_name"] == name]
        assert col_clusters["centre"].tolist() == pytest.approx(centres)
        assert col_clusters["n"].tolist() == np.bincount(bins, minlength=5).tolist()
        assert binned[f"{name}_binned"].dropna().tolist() == bins.tolist()
