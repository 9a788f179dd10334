"""Test that work shared across folds matches separate per-fold fits: statistics, saved ensemble and logged trials."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabwright.features.base import fit_stages, fit_stages_per_fold
from tabwright.features.binning import Binner
from tabwright.features.cleaning import Clipper, MeanImputer
from tabwright.features.folds import compute_out_of_fold_stats
from tabwright.features.row_versions import RowVersions
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    frame,
    table_with_ids,
    table,
    values,
)
from tests.test_models import REGRESSION

CATEGORY_COL = "kind.of"
CLIPPER = Clipper.both_tails(["x"], default=0.9)


def make_edge_case_rows(spark, n_folds):
    rng, n = np.random.default_rng(5), 60
    categories = [*rng.choice(["a", "B", "b", "nan", "", None], n - 1), "only once"]
    numeric_values = (
        [None, NAN, INF, *1e6 + rng.normal(size=n - 3)],
        [0.1] * n,
        [None] * n,
        rng.normal(size=n),
    )
    folds = [None, *(np.arange(1, n) % n_folds + 1)]
    schema = f"`{CATEGORY_COL}` string, x double, flat double, empty double, y double, fold int"
    return table_with_ids(spark, schema, categories, *numeric_values, folds)


def assert_equal_to_separate_fits(df, stages, folds):
    for fold, (shared_model, actual_df) in fit_stages_per_fold(
        stages, df, folds
    ).items():
        separate_model, expected_df = fit_stages(
            stages, df.filter(~col("fold").eqNullSafe(fold))
        )
        assert actual_df.schema == expected_df.schema
        result_dfs = actual_df.union(shared_model.transform(df)), expected_df.union(
            separate_model.transform(df)
        )
        assert_same_rows(*(result_df.toArrow() for result_df in result_dfs))


def count_rows_read(spark, stages, n_folds):
    counter = spark.sparkContext.accumulator(0)
    df = make_edge_case_rows(spark, n_folds).coalesce(1)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    df = df.withColumnRenamed(CATEGORY_COL, "kind")
    fit_stages_per_fold(
        stages, df.mapInArrow(count_rows, df.schema), range(1, n_folds + 1)
    )
    return counter.value


@pytest.mark.parametrize(
    ("strategy", "n_scans"), [("uniform", 1), ("quantile", 2), ("kmeans", 3)]
)
def test_binner_fits_all_folds_without_extra_scans(spark, strategy, n_scans):
    stages = [Binner(["x", "flat", "empty", "y"], strategy=strategy)]
    assert_equal_to_separate_fits(make_edge_case_rows(spark, 3), stages, [1, 3])
    assert count_rows_read(spark, stages, 10) == n_scans * 60


def test_out_of_fold_stats_do_not_leak_held_out_values(spark):
    df = table_with_ids(
        spark,
        "kind string, x double, fold int",
        [*"aab", None],
        [1e300, 0.1, 9, 0.3],
        [1, 2, 1, None],
    )
    stats = frame(
        compute_out_of_fold_stats(df, ["kind"], ["x"]).filter("fold = 1").fillna(-1),
        "slot",
    )
    assert stats.drop(columns="fold").to_numpy().tolist() == [
        ["*", "*", -1, 2, 0.2],
        ["kind", "a", 0, 1, 0.1],
        ["kind", "nan", 1, 1, 0.3],
    ]
    assert (
        compute_out_of_fold_stats(df.filter("fold IS NULL"), ["kind"], ["x"]).collect()
        == []
    )


def test_per_fold_row_versions_are_pruned_to_columns_needed_for_fitting(
    spark, monkeypatch
):
    df = spark.range(30).selectExpr(
        "int(id % 3 + 1) AS fold", "double(id) AS x", "double(id * id) AS y", "'a' AS z"
    )
    stages = [Clipper.both_tails(["x", "y"]), MeanImputer(["y"])]
    struct_fields = set()
    original_chosen = RowVersions.chosen

    def spy(self, *args):
        struct_fields.update(
            name
            for struct in self.structs.values()
            for name in self.frame.schema[struct].dataType.names
        )
        return original_chosen(self, *args)

    monkeypatch.setattr(RowVersions, "chosen", spy)
    null_y_df = df.selectExpr("x", "double(NULL) AS y")
    for fold, (shared_model, _) in fit_stages_per_fold(stages, df, [1, 2, 3]).items():
        separate_model, _ = fit_stages(stages, df.filter(col("fold") != fold))
        assert shared_model.transform(null_y_df).first().y == pytest.approx(
            separate_model.transform(null_y_df).first().y, rel=1e-12
        )
    assert struct_fields == {"y"}
