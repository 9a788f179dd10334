"""Tests that results can be recomputed after executor loss using only the inputs and the shared directory."""

from collections import Counter

import pytest

from tabwright.llm import queries
from tabwright.llm.conversation_trie import build_conversation_trie


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_executor_loss_forces_shuffle_recomputation(spark):
    timestamp_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime') AS stamp")
        .repartition(2)
    )
    before = timestamp_df.collect()
    assert timestamp_df.collect() == before
    simulate_executor_loss(spark)
    assert timestamp_df.collect() != before


def trie_of_conversations(spark, data_dir):
    trie = build_conversation_trie(
        queries.table(spark, data_dir, "conversations"), band_height=4
    )
    return trie.nodes.join(trie.end_digests(), "node", "left")


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_substrings,
        queries.near_copy_components,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.url_verdicts,
        queries.document_likelihoods,
        trie_of_conversations,
    ],
    ids=lambda query: query.__name__,
)
def test_shuffling_operators_return_same_rows_after_executor_loss(
    spark, small_dir, query
):
    result = query(spark, small_dir)
    before = Counter(result.collect())
    simulate_executor_loss(spark)
    assert before
    assert Counter(result.collect()) == before
