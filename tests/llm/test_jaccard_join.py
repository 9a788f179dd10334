import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabwright.llm import jaccard_join
from tabwright.llm.components import find_connected_components
from tabwright.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from tabwright.llm.prefix_tree import OrderedSets, PrefixTree
from tabwright.runtime import create_local_df
from tests.llm.support import components, generate_overlapping_texts, create_texts_df

# Each set is paired with a count of additional tokens that are unique to it.
SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


def make_ordered_sets(sets):
    return OrderedSets(
        [np.array(sorted(tokens)) for tokens, _ in sets],
        np.array([len(tokens) + n_unique for tokens, n_unique in sets]),
    )


@settings(deadline=None, database=None)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_prefix_tree_finds_all_similar_pairs(indexed, probes, threshold):
    matches = PrefixTree(make_ordered_sets(indexed)).matches(
        make_ordered_sets(probes), threshold
    )
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, (left, n_left_unique) in enumerate(indexed)
        for probe_id, (right, n_right_unique) in enumerate(probes)
        if Fraction(
            len(left & right), len(left | right) + n_left_unique + n_right_unique
        )
        >= threshold
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 0.9), SimilarityConfig(2, 0.5)]
)
def test_components_and_edge_counts_match_brute_force(spark, at_any_size, similarity):
    rows = generate_overlapping_texts(similarity.words, 150)
    template = [f"t{n}" for n in range(80)]
    rows += [
        (10_000 + n, " ".join([*template[:n], f"edit{n % 7}", *template[n + 1 :]]))
        for n in range(80)
    ]
    result = find_similar_documents(create_texts_df(spark, rows), similarity).collect()
    assert len(result) == len(rows)
    assert {row[0]: row[1:] for row in result} == components(
        rows, similarity.words, similarity.threshold
    )


def make_near_duplicates(n_texts):
    """Return texts that each differ from a shared template by one word."""
    template = [f"t{n}" for n in range(60)]
    return [
        " ".join([*template[: n % 60], f"edit{n}", *template[n % 60 + 1 :]])
        for n in range(n_texts)
    ]


def test_dedup_preserves_edges_out_of_large_cluster(spark, at_any_size, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 20)
    texts = make_near_duplicates(70)
    # Attach a chain of increasingly long texts to the cluster. Those at the far end have no hot token in their prefixes.
    texts += [
        " ".join([texts[0], *(f"more{n}" for n in range(length))])
        for length in (5, 20, 21, 36, 37, 90)
    ]
    rows = generate_overlapping_texts(0, 40) + list(zip(range(20_000, 0, -1), texts))
    expected = {root for _, root, _ in components(rows, 1, 0.8).values()}
    deduped_df = drop_near_duplicates(
        create_texts_df(spark, rows), SimilarityConfig(1, 0.8)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected)


def test_routing_skips_pairs_where_both_sets_are_settled(spark):
    rows = [(1, 10, True), (2, 20, True), (3, 30, False)]
    postings_df = create_local_df(spark, rows, "id long, tile long, is_settled boolean")
    postings_df = postings_df.withColumns({"token": lit(7), "size": lit(5)})
    probes_df = jaccard_join._route_to_candidate_tiles(
        postings_df.select("id"), postings_df, Fraction(4, 5)
    ).select("id", "host")
    assert sorted(probes_df.collect()) == [(1, 30), (2, 30), (3, 10), (3, 20), (3, 30)]


def test_dedup_of_large_cluster_needs_few_probes_per_text(spark, monkeypatch):
    original_search = jaccard_join._search
    probe_counts = []

    def search_spy(probes_df, threshold):
        probe_counts.append(probes_df.count())
        return original_search(probes_df, threshold)

    monkeypatch.setattr(jaccard_join, "TILE_SETS", 50)
    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    rows = list(enumerate(make_near_duplicates(2_000)))
    assert (
        drop_near_duplicates(
            create_texts_df(spark, rows), SimilarityConfig(2, 0.8)
        ).collect()
        == rows[:1]
    )
    assert sum(probe_counts) <= 3 * len(rows)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    roots = find_connected_components(
        create_local_df(spark, edges, "node long, parent long")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 24)] + [(101, 100)]


def test_dedup_keeps_one_row_per_cluster(spark):
    # Four of five shingles are shared, which is exactly the threshold.
    short = "a b c d e f g h"
    longer = "A b c d e f g h i"
    rows = [
        (2, short),
        (2, short),
        (5, longer),
        (7, "x"),
        (8, "X "),
        (None, short),
        (9, None),
        (10, ""),
        (11, ""),
    ]
    docs_df = create_texts_df(spark, rows).withColumns(
        {"component_id": lit("mine"), "a.b": lit(1)}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 7, None, 9, 10, 11]
    )


def test_hot_id_is_deduplicated_before_sharding(spark, monkeypatch):
    original_ordered_sets = jaccard_join._ordered_sets
    text_counts = []

    def ordered_sets_spy(texts_df, *args):
        text_counts.append(texts_df.count())
        return original_ordered_sets(texts_df, *args)

    monkeypatch.setattr(jaccard_join, "_ordered_sets", ordered_sets_spy)
    versions = [f"version {n} of one short text" for n in range(500)]
    min_hash_text = min(
        versions, key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    rows = [(1, text) for text in versions] + [
        (2, min_hash_text.upper()),
        (3, "another text"),
    ]
    components_df = find_similar_documents(create_texts_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted(map(tuple, components_df.collect())) == [(1, 1), (2, 1), (3, 3)]
    assert text_counts == [3]


def test_empty_input_has_no_components(spark):
    assert find_similar_documents(create_texts_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_texts_df(spark, [])).collect() == []
