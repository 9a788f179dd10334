import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from tabwright.operators.alignment import join_labels
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import (
    BLOCK_COL,
    compute_range_boundaries,
    concordance,
    top_k,
    with_block_id,
    with_prefix_sums,
)
from tabwright.problem import Problem, Task
from tests.support import frame, table_with_ids, table, values


@pytest.mark.usefixtures("as_if_huge")
def test_prefix_sums_accumulate_across_partitions(spark):
    groups = ["hot"] * 150 + [None] * 60 + list("abc") * 10
    df = table_with_ids(spark, "g string", groups).repartition(5)
    actual = frame(
        with_prefix_sums(df, ["g"], [desc("id")], {"before": col("id")}), "id"
    )
    expected = [
        sum(
            other_id
            for other_id in range(row_id + 1, len(groups))
            if groups[other_id] == group
        )
        for row_id, group in enumerate(groups)
    ]
    assert actual["before"].tolist() == expected


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_below_and_above_window_group_limit_threshold(spark, k):
    ranked_df = top_k(
        spark.range(4000).withColumn("g", col("id") % 2), ["g"], [desc("id")], k
    ).filter("g = 1")
    assert values(ranked_df, "id", "place") == list(range(3999, 3999 - 2 * k, -2))


@pytest.mark.usefixtures("as_if_huge")
def test_blocks_are_balanced_for_tightly_clustered_values(spark):
    df = table(spark, "x double", 0.5 + np.random.default_rng(3).random(3200) * 1e-9)
    block_sizes = frame(
        with_block_id(df, "x", compute_range_boundaries(df, "x"))
        .groupBy(BLOCK_COL)
        .count()
    )["count"]
    assert block_sizes.max() <= 200


@pytest.mark.parametrize("cuts", [[], [0.0], [-3.0, 2.5, 4.0, 99.0]])
def test_concordance_matches_brute_force_pairwise_comparison(spark, cuts):
    counts = np.random.default_rng(4).integers(0, 5, (3, 12))
    distinct_values = np.arange(-6.0, 6.0)
    counts_df = table(
        spark, "value double, a bigint, b bigint, c bigint", distinct_values, *counts
    )
    expected = sum(
        counts[high] @ np.sign(distinct_values[:, None] - distinct_values) @ counts[low]
        for high in range(3)
        for low in range(high)
    )
    assert (
        concordance(counts_df, [], "value", ["a", "b", "c"], cuts).first().concordance
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_key_is_spread_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark,
):
    df = spark.range(0, 8000, numPartitions=8).withColumn(
        "key", when(col("id") % 2 == 1, col("id"))
    )
    lookup = LookupTable.of(df.groupBy("key").count())
    joined = frame(
        lookup.attach(df, ["key"]).withColumn("task", spark_partition_id()), "id"
    )
    assert joined["count"].tolist() == [4000, 1] * 4000
    assert joined[joined["key"].isna()]["task"].nunique() >= 4


@pytest.mark.usefixtures("as_if_huge")
def test_join_labels_spreads_skewed_id_across_partitions(spark):
    predictions_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 7, nullif(id, 1)) AS id"
    )
    labels_df = spark.range(8000).selectExpr("nullif(id, 1) AS id", "id / 2 AS y")
    labelled_df = join_labels(predictions_df, labels_df, Problem("y", Task.REGRESSION))
    joined = frame(labelled_df.withColumn("task", spark_partition_id()), "id")
    assert len(joined) == 7999
    assert (joined["y"] == joined["id"] / 2).all()
    assert joined[joined["id"] == 7]["task"].nunique() >= 4


def test_lookup_table_size_is_measured_in_bytes_not_rows(spark):
    assert LookupTable.of(table(spark, "key string", ["x" * 5000])).n_bytes >= 5000
    assert LookupTable.of(spark.range(0)).is_empty
