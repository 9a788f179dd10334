import numpy as np
import pytest

from tabwright.operators.distributions import class_balance, histogram, range_counts
from tabwright.operators.profile import describe, profile
from tabwright.queries.cleaning import approx_quantile_clip
from tabwright.queries.profiles import approx_table_profile
from tests.support import frame, stored, table, values


def test_profile_supports_arbitrary_column_names_and_types(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1.5, true, date'2024-01-01'), (1.5, NULL, date'2024-01-02') AS t(`a.b`, `c ``d`, e)"
    )
    assert sorted(map(tuple, profile(df).collect())) == [
        ("a.b", "decimal(2,1)", 2, 2, 1),
        ("c `d", "boolean", 2, 1, 1),
        ("e", "date", 2, 2, 2),
    ]


def test_profile_and_describe_list_columns_of_empty_table(spark):
    empty_df = table(spark, "x double", [])
    assert tuple(profile(empty_df).first()) == ("x", "double", 0, 0, 0)
    assert tuple(describe(empty_df, ["x"]).first()) == ("x", 0, *[None] * 7)


def test_range_bins_are_right_closed_and_histogram_bins_are_left_closed(spark):
    df = table(spark, "x double", [0, 2, 10])
    assert values(range_counts(df, ["x"], n_bins=5), "n", "bin") == [2, 0, 0, 0, 1]
    assert values(histogram(df, ["x"], n_bins=5), "n", "bin") == [1, 1, 0, 0, 1]


def test_explicit_bin_edges_exclude_out_of_range_values(spark):
    df = table(spark, "x double", [0, 1, 2, 3, 10])
    assert values(range_counts(df, ["x"], edges={"x": [1, 2, 5]}), "n", "bin") == [2, 1]
    with pytest.raises(ValueError, match="ascending"):
        range_counts(df, ["x"], edges={"x": [2, 1]})


def test_histogram_of_adjacent_doubles_is_consistent_with_bin_edges(spark):
    bins = frame(
        histogram(table(spark, "x double", [1.0, np.nextafter(1.0, 2)]), ["x"]), "bin"
    ).query("n > 0")
    assert bins["n"].tolist() == [1, 1]
    assert bins.iloc[0]["lower_edge"] == 1.0 < bins.iloc[0]["upper_edge"]


def test_class_balance_ignores_non_binary_labels(spark):
    balance_df = class_balance(table(spark, "y double", [1, 1, 1, 0, 2, None]), "y")
    assert sorted(map(tuple, balance_df.collect())) == [(0, 1, 25.0), (1, 3, 75.0)]


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_profile_is_within_error_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for row in approx_table_profile(spark, data_dir).collect():
        non_null = stored(data_dir, row.table_name)[row.column_name].dropna()
        assert row.n_present == len(non_null)
        assert row.approx_distinct == pytest.approx(non_null.nunique(), rel=0.05, abs=2)
        if non_null.dtype == object or non_null.empty:
            assert (row.q1, row.median, row.q3) == (None, None, None)
            continue
        for level, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (
                (non_null < estimate).mean() - 0.01
                <= level
                <= (non_null <= estimate).mean() + 0.01
            )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_clip_bounds_are_within_error_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = frame(approx_quantile_clip(spark, data_dir), "id")
    loans = stored(data_dir, "loan_train").sort_values("id")
    for col_name in ("annual_income", "loan_amount"):
        non_null = loans[col_name].dropna()
        (lower,) = actual[f"{col_name}_lower"].unique()
        (upper,) = actual[f"{col_name}_upper"].unique()
        tolerance = 0.0005 + 1 / len(non_null)
        for level, bound in ((0.005, lower), (0.995, upper)):
            assert (
                (non_null < bound).mean() - tolerance
                <= level
                <= (non_null <= bound).mean() + tolerance
            )
        np.testing.assert_array_equal(
            actual[col_name], loans[col_name].clip(lower, upper)
        )
