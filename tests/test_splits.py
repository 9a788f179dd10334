import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tabwright.operators.splits import (
    sample_rows,
    with_folds,
    with_holdout,
    with_stable_holdout,
)
from tabwright.queries import splits, streams
from tests.support import (
    connect_duckdb,
    frame,
    measured,
    table_with_ids,
    stored,
    table,
    values,
)


@pytest.mark.parametrize("n", [0, 1, 5, 15, 1003])
def test_holdouts_and_folds_have_exact_sizes(spark, n):
    assignments = frame(with_folds(with_holdout(spark.range(n))))
    assert assignments["held_out"].sum() == math.ceil(n / 5)
    assert [(assignments["fold"] == fold).sum() for fold in range(1, 6)] == [
        len(chunk) for chunk in np.array_split(range(n), 5)
    ]


def test_holdout_depends_on_seed_not_row_order(spark):
    df = spark.range(500)
    baseline = values(with_holdout(df), "held_out")
    assert (
        values(with_holdout(df.orderBy(desc("id")).repartition(7)), "held_out")
        == baseline
    )
    assert values(with_holdout(df, seed=1), "held_out") != baseline


def test_sampling_supports_string_ids(spark):
    assert (
        sample_rows(
            table(spark, "key string", [f"k{index}" for index in range(50)]),
            7,
            id_col="key",
        ).count()
        == 7
    )


def test_stratified_folds_are_balanced_per_class_and_overall(spark):
    labels = ["a"] * 23 + ["b"] * 13 + [None] * 3
    assignments = frame(
        with_folds(table_with_ids(spark, "y string", labels), stratify_by="y")
    ).fillna("none")
    fold_sizes = assignments.groupby(["y", "fold"]).size().unstack(fill_value=0)
    assert np.ptp(fold_sizes.to_numpy(), axis=1).max() == 1
    assert np.ptp(fold_sizes.sum()) == 1


@pytest.mark.parametrize(
    ("counts", "size", "quotas"),
    [
        ((5, 5), 3, [2, 1]),
        ((7, 3), 5, [4, 1]),
        ((2, 8), 2, [0, 2]),
        ((2, 3), 9, [2, 3]),
    ],
)
def test_stratified_sample_allocates_quotas_by_largest_remainder(
    spark, counts, size, quotas
):
    sampled_labels = values(
        sample_rows(
            table_with_ids(spark, "y int", np.repeat([0, 1], counts)),
            size,
            stratify_by="y",
        ),
        "y",
    )
    assert [sampled_labels.count(0), sampled_labels.count(1)] == quotas


def test_rejects_stratifying_by_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="no class label"):
        with_folds(spark.range(500), stratify_by="id")


@pytest.mark.parametrize("query", [splits.kfold_assign, splits.stratified_kfold_assign])
def test_folds_are_uncorrelated_with_id_order(spark, medium_dir, query):
    folds = frame(query(spark, medium_dir), "id")["fold"].to_numpy()
    n = len(folds)
    assert np.abs(np.bincount(folds[: n // 2])[1:] - n / 10).max() <= math.sqrt(n)
    assert abs((folds[1:] == folds[:-1]).sum() - n / 5) <= 2 * math.sqrt(n)


def test_holdout_is_uncorrelated_with_id_order(spark, medium_dir):
    held_out = frame(splits.holdout_split(spark, medium_dir), "id")["held_out"]
    n = len(held_out)
    assert max(
        abs(half.sum() - n / 10) for half in (held_out[: n // 2], held_out[::2])
    ) <= math.sqrt(n)


@pytest.mark.parametrize(
    ("query", "name"),
    [(splits.sample_exact, "exam_train"), (splits.sample_stratified, "loan_train")],
)
def test_samples_are_uniform_across_table(spark, medium_dir, query, name):
    source = stored(medium_dir, name).sort_values("id", ignore_index=True)
    sample = frame(query(spark, medium_dir), "id")
    is_sampled = source["id"].isin(sample["id"])
    assert is_sampled.sum() == len(sample) == 5000
    assert all(
        400 <= decile.sum() <= 600
        for decile in np.array_split(is_sampled.to_numpy(), 10)
    )
    assert sample.equals(source[is_sampled].reset_index(drop=True))


def test_stable_holdout_is_lazy_and_depends_only_on_id_and_seed(spark):
    with measured(spark) as job_metrics:
        small_df = with_stable_holdout(spark.range(1_000).selectExpr("int(id) AS id"))
    assert job_metrics.n_jobs == 0
    large_mask = values(
        with_stable_holdout(spark.range(50_000).repartition(5)), "held_out"
    )
    assert (
        values(small_df, "held_out")
        == large_mask[:1_000]
        != values(with_stable_holdout(small_df, seed=1), "held_out")
    )
    large_mask = np.array(large_mask)
    for subset in (
        large_mask,
        large_mask[::2],
        large_mask[:25_000],
        large_mask[1:][large_mask[:-1]],
    ):
        assert abs(subset.sum() - len(subset) / 5) < 2 * len(subset) ** 0.5
    assert [
        set(values(with_stable_holdout(small_df, fraction), "held_out"))
        for fraction in (0, 1)
    ] == [{False}, {True}]


def test_existing_rows_keep_split_assignment_after_upserts(spark, odd_dir):
    assignments = frame(splits.growing_table_split(spark, odd_dir)).pivot(
        index="id", columns="snapshot", values="held_out"
    )
    assert assignments.index.tolist() == sorted(
        connect_duckdb(odd_dir).sql(streams.UPSERTED_EXAMS_SQL).df()["id"]
    )
    existing_rows = assignments.dropna()
    assert existing_rows.index.tolist() == sorted(stored(odd_dir, "exam_train")["id"])
    assert existing_rows["before"].equals(existing_rows["after"])
