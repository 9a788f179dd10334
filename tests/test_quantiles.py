import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.operators.quantiles import group_quantiles, quantiles
from tests.support import INF, NAN, frame, table

QUANTILE_LEVELS = [0, 0.005, 0.25, 0.5, 0.8, 1]


@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=30))
def test_quantiles_match_numpy(spark, numbers):
    actual = quantiles(
        table(spark, "x double", [*numbers, None, NAN, INF]), {"x": QUANTILE_LEVELS}
    )
    assert actual["x"] == pytest.approx(
        np.quantile(numbers, QUANTILE_LEVELS),
        rel=1e-9,
        abs=1e-12 * max(map(abs, numbers)),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_quantiles_are_exact_for_values_below_first_pass_resolution(spark):
    rng = np.random.default_rng(1)
    clustered = 1.7e9 + rng.random(2001)
    tiny = rng.normal(size=2001) * 1e-200
    actual = quantiles(
        table(spark, "a double, b double", clustered, tiny),
        {"a": QUANTILE_LEVELS, "b": QUANTILE_LEVELS},
    )
    assert actual == {
        "a": np.quantile(clustered, QUANTILE_LEVELS).tolist(),
        "b": np.quantile(tiny, QUANTILE_LEVELS).tolist(),
    }


def test_omits_columns_without_valid_values(spark):
    df = table(spark, "x double, y bigint", [None, NAN], [4, 4])
    assert quantiles(df, {"x": [0.5], "y": [0.5]}) == {"y": [4.0]}
    assert quantiles(df, {"x": [0.5], "y": [0.5]}, relative_error=0.01) == {"y": [4.0]}
    assert quantiles(df.limit(0), {"y": [0.5]}) == {}


def test_rejects_quantile_level_above_one(spark):
    with pytest.raises(ValueError, match="level"):
        quantiles(table(spark, "x double", [1.0]), {"x": [1.5]})


@pytest.mark.usefixtures("as_if_huge")
def test_group_quantiles_with_skewed_groups_and_values(spark):
    rng = np.random.default_rng(2)
    groups = np.where(rng.random(900) < 0.5, 0, rng.integers(1, 60, 900))
    numbers = np.where(rng.random(900) < 0.35, 0.3, rng.normal(size=900))
    levels = {"low": 0.1, "middle": 0.5, "top": 1.0}
    actual = frame(
        group_quantiles(
            table(spark, "g bigint, value double", groups, numbers), ["g"], levels
        ),
        "g",
    )
    for col_name, level in levels.items():
        assert actual[col_name].tolist() == pytest.approx(
            pd.Series(numbers).groupby(groups).quantile(level).tolist()
        )
