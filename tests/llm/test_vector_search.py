import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tabwright.llm.impact_index import ImpactIndex
from tabwright.llm.vector_search import top_inner_products
from tabwright.runtime import create_local_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows, is_query, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in sorted(filter(is_query, quantized)):
        scores = [
            (-math.sumprod(*zip((0, 0), *zip(quantized[query_id], other))), n)
            for n, other in quantized.items()
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_results_match_brute_force(spark, at_any_size):
    vectors = np.random.default_rng(0).normal(0, 0.2, (150, 12)).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [0.5],
        [900.0] * 20,
    ]
    rows = list(
        enumerate(
            vectors
            + [vectors[0]] * 75
            + [vector for vector in edge_cases for _ in range(3)]
        )
    )
    rows += [
        (None, vectors[1]),
        *rows[:5],
        (-3, [0, 2e7]),
        (-4, [-1e12, 0]),
        (-6, [0.1] * 5_000),
        (-7, [1.0] * 4_000),
    ]
    df = create_local_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": lit("mine"), "id": lit(0), "count": lit(9)}
    )
    result = top_inner_products(df.filter("vec_id % 3 = 0"), df, k=5).collect()
    assert sorted(map(tuple, result)) == list(
        brute_force_knn(rows, lambda vec_id: vec_id % 3 == 0, 5)
    )


def test_pruning_leaves_few_candidates_to_rescore_with_full_recall():
    vectors = np.random.default_rng(1).normal(0, 32, (4_000, 64)).astype(np.int64)
    candidates = dict(ImpactIndex(vectors).possible_members(vectors[:50], 5))
    for query, scores in enumerate(vectors[:50] @ vectors.T):
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(
            candidates[query]
        )
    assert np.mean([len(indices) for indices in candidates.values()]) < 400


@pytest.mark.parametrize(("closeness", "share_read"), [(0, 0.8), (3, 0.5)])
def test_search_terminates_early_and_reads_fewer_postings_on_clustered_data(
    closeness, share_read
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 32 * closeness, (200, 64))
    vectors = (np.tile(centroids, (20, 1)) + rng.normal(0, 32, (4_000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(vectors)
    for query, top_k, _ in index.best(vectors[:50], 5):
        assert (
            top_k.tolist()
            == np.argsort(-vectors @ vectors[query], kind="stable")[:5].tolist()
        )
    assert index.n_read < share_read * 50 * index.n_postings


def test_large_magnitude_vectors_are_ranked_and_overflow_raises_only_within_top_k(
    spark,
):
    df = create_local_df(
        spark,
        [(0, [1.0]), (1, [-0.001]), (2, [-1e300]), (3, [2e7]), (4, [0.0, 1e308])],
        VECTORS_SCHEMA,
    )
    top_k = top_inner_products(df.filter("vec_id = 0"), df, k=3).collect()
    assert sorted(map(tuple, top_k)) == [
        (0, 1, 3, 256 * 256 * 2 * 10**7),
        (0, 2, 4, 0),
        (0, 3, 1, -256),
    ]
    with pytest.raises(
        SparkRuntimeException, match="the score of 0 against 2 does not fit"
    ):
        top_inner_products(df.filter("vec_id = 0"), df, k=4).collect()


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    df = create_local_df(spark, [(0, [1.0]), (1, [-0.001])], VECTORS_SCHEMA)
    assert [
        tuple(row) for row in top_inner_products(df.filter("vec_id = 0"), df).collect()
    ] == [(0, 1, 1, -256)]
    assert top_inner_products(df, df.limit(0)).collect() == []
    assert top_inner_products(df.limit(0), df).collect() == []
