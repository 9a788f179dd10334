from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tabwright.llm import substrings
from tabwright.llm.substrings import (
    remove_duplicate_substrings,
    count_repeats_by_length,
)
from tests.llm.support import (
    get_final_plan,
    reference_span_dedup,
    generate_overlapping_texts,
    split_on_whitespace,
    create_texts_df,
)


@pytest.mark.parametrize(("window", "shortest"), [(20, 5), (3, 1)])
def test_substring_dedup_matches_brute_force(spark, at_any_size, window, shortest):
    rows = generate_overlapping_texts(window, 120)
    expected = reference_span_dedup(rows, window)
    texts = dict(rows)
    result = remove_duplicate_substrings(
        create_texts_df(spark, rows), window, shortest
    ).collect()
    assert {row.doc_id: split_on_whitespace(row.text) for row in result} == expected
    for row in result:
        assert row.n_words == len(split_on_whitespace(texts[row.doc_id]))
        assert (
            row.n_removed
            == row.n_words - len(expected[row.doc_id])
            == sum(end - start for start, end in row.removed)
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b c"),
        (1, "x a b\nc a b"),
        (1, "x a b\nc a b"),
        (2, "a b  y\tz b c"),
    ]
    documents = create_texts_df(spark, rows).withColumns(
        {"shard": lit("mine"), "n_words": lit(-1)}
    )
    result = (
        remove_duplicate_substrings(documents, window=2)
        .select("doc_id", "text", "n_removed")
        .collect()
    )
    assert Counter(map(tuple, result)) == {
        (None, "a b c", 0): 1,
        (1, "x a b\nc ", 2): 2,
        (2, "y\tz ", 4): 1,
    }


def test_duplicate_and_null_ids_do_not_skew_shards(spark, as_if_huge, monkeypatch):
    original_sharded = substrings._sharded
    shard_sizes = []

    def record_shard_sizes(texts):
        shards, corpus_stats = original_sharded(texts)
        shard_sizes.extend(
            row["count"] for row in shards.groupBy("shard").count().collect()
        )
        return shards, corpus_stats

    monkeypatch.setattr(substrings, "_sharded", record_shard_sizes)
    monkeypatch.setattr("tabwright.llm.census.SHARD_BYTES", 3_000)
    null_id_rows = [(None, "a b a b")] * 300 + [(None, None), (None, "")]
    rows = (
        [(1, f"x y {n} x y") for n in range(300)] + [(2, "x y z")] * 300 + null_id_rows
    )
    expected = [(1, f"x y {n} ") for n in range(300)] + [(2, "z")] * 300 + null_id_rows
    result = (
        remove_duplicate_substrings(create_texts_df(spark, rows), window=2)
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(map(tuple, result)) == Counter(expected)
    assert max(shard_sizes) < 100


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_texts_df(spark, [])).collect() == []


def test_input_is_scanned_and_shuffled_once_for_all_levels(spark, small_dir):
    plan = get_final_plan(
        remove_duplicate_substrings(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    )
    assert plan.count("FileScan") == 1


def test_window_length_doubles_until_no_repeats_remain(spark):
    passage = " ".join(f"w{n}" for n in range(9))
    documents = create_texts_df(
        spark, [(1, f"a {passage} b"), (2, f"{passage} c"), (3, "w0 w1 d"), (4, None)]
    )
    expected = {
        (doc_id, length, 10 - length) for doc_id in (1, 2) for length in (2, 4, 8)
    } | {(3, 2, 1)}
    assert (
        set(map(tuple, count_repeats_by_length(documents, shortest=2).collect()))
        == expected
    )
