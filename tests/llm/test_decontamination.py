import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tabwright.llm import decontamination
from tabwright.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tabwright.llm.fm_index import FMIndex, build_suffix_array
from tabwright.runtime import create_local_df
from tests.llm.support import (
    reference_contamination,
    generate_overlapping_texts,
    create_texts_df,
)

ITEMS_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(1, 3)


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, max_size=30),
    st.integers(1, 6),
    st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(segment, repeats, pattern):
    text = segment * repeats
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated), 1 << 20).tolist() == sorted(
        range(len(terminated)), key=lambda n: terminated[n:]
    )
    index = FMIndex(np.array(text), 5)
    positions = index.locate(
        *index.search(np.array(pattern), np.array([0]), np.array([len(pattern)]))
    )
    assert sorted(positions) == [
        n for n in range(len(text)) if text[n : n + len(pattern)] == pattern
    ]


def test_find_contamination_matches_brute_force(spark, at_any_size):
    rows = generate_overlapping_texts(1, 100)
    items = [
        (n, text.upper()[:150].replace(" ", ", "))
        for n, (_, text) in enumerate(rows[:14])
    ]
    items += [
        (100, "One!"),
        (None, "again AGAIN"),
        (101, None),
        (102, "..."),
        items[3],
        (103, items[3][1]),
    ]
    result = find_contamination(
        create_texts_df(spark, rows),
        create_local_df(spark, items, ITEMS_SCHEMA),
        window=10,
    ).collect()
    assert len(result) == len(rows)
    for row, (n_words, hit_positions, item_ids) in zip(
        result, reference_contamination([row.text for row in result], items, 10)
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [pos for start, end in row.spans for pos in range(start, end)] == sorted(
            hit_positions
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_drop_and_span_removal_preserve_clean_rows_and_other_columns(spark):
    rows = [
        (1, "Keep: a, B c d! é"),
        (None, "ends with a b"),
        (3, "c begins"),
        (3, "c begins"),
        (4, None),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string").coalesce(1)
    docs_df = docs_df.withColumns({"n_hit": lit("mine"), "__findings": lit(7)})
    benchmark_df = create_local_df(spark, [(1, "a b c d")], ITEMS_SCHEMA)
    assert (
        drop_contaminated(docs_df, benchmark_df, window=3).collect()
        == docs_df.collect()[1:]
    )
    cleaned = remove_contaminated_spans(docs_df, benchmark_df, window=3).collect()
    assert (tuple(cleaned[0]), cleaned[1:]) == (
        (1, "Keep: é", "mine", 7),
        docs_df.collect()[1:],
    )
    assert [
        row.n_hit
        for row in find_contamination(docs_df, benchmark_df, window=3).collect()
    ] == [4, 0, 0, 0, 0]


def test_multi_block_benchmark_checkpoints_only_hits(spark, monkeypatch):
    checkpointed = []
    original_checkpoint = decontamination.checkpoint
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    monkeypatch.setattr(
        decontamination,
        "checkpoint",
        lambda df: checkpointed.append(original_checkpoint(df)) or checkpointed[-1],
    )
    docs_df = create_texts_df(
        spark, [(n, f"text number {n} of many") for n in range(500)]
    )
    benchmark_df = create_local_df(
        spark, [(n, f"number {n}") for n in range(6)], ITEMS_SCHEMA
    )
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == list(range(6, 500))
    assert 0 < sum(hits_df.count() for hits_df in checkpointed) <= 6
    assert not any("text" in hits_df.columns for hits_df in checkpointed)


def test_handles_empty_inputs(spark):
    empty_benchmark_df = create_local_df(spark, [], ITEMS_SCHEMA)
    assert (
        find_contamination(create_texts_df(spark, []), empty_benchmark_df).collect()
        == []
    )
    row = find_contamination(
        create_texts_df(spark, [(1, "a b")]), empty_benchmark_df
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (2, 0, [], [])
