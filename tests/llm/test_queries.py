"""Tests for the built-in queries and the corpus pipeline on the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabwright.llm import queries
from tabwright.runtime import create_local_df
from tests.llm.support import (
    components,
    reference_contamination,
    reference_secret_spans,
    reference_span_dedup,
    sha256,
    split_on_whitespace,
    create_texts_df,
    reference_unigram_scores,
)
from tests.llm.test_vector_search import brute_force_knn


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_by_id(df):
    return {row[0]: row[1:] for row in df.collect()}


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(read_parquet_rows(small_dir, "documents", "doc_id", "text"))


def test_benchmark_contamination(spark, small_dir, texts):
    matches = reference_contamination(
        texts.values(), read_parquet_rows(small_dir, "benchmark", "item_id", "text"), 10
    )
    expected = [
        (n_words, len(hits), len(ids), sha256(",".join(ids)), bool(hits))
        for n_words, hits, ids in matches
    ]
    assert collect_by_id(queries.benchmark_contamination(spark, small_dir)) == dict(
        zip(texts, expected)
    )


def test_repeated_substrings(spark, small_dir, texts):
    word_counts = {
        doc_id: len(split_on_whitespace(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.repeated_substrings(spark, small_dir)) == {
        doc_id: (
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            sha256(" ".join(words)),
        )
        for doc_id, words in reference_span_dedup(texts.items(), 20).items()
    }


def test_near_duplicate_components(spark, small_dir, texts):
    expected = {
        doc_id: values[:2]
        for doc_id, values in components(texts.items(), 3, 0.9).items()
    }
    assert collect_by_id(queries.near_copy_components(spark, small_dir)) == expected


def test_document_secrets(spark, medium_dir):
    expected = {}
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        spans = reference_secret_spans(text, whole_matches=True)
        counts = Counter(kind for kind, _, _ in spans)
        span_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected[doc_id] = (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(span_str),
            span_str,
        )
    assert collect_by_id(queries.document_secrets(spark, medium_dir)) == expected


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_document_likelihoods(spark, medium_dir):
    ids, texts = zip(
        *sorted(read_parquet_rows(medium_dir, "documents", "doc_id", "text"))
    )
    is_train = [zlib.crc32(str(doc_id).encode()) % 5 != 1 for doc_id in ids]
    result = (
        queries.document_likelihoods(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    assert list(zip(result["doc_id"], ~result["held_out"])) == list(zip(ids, is_train))
    expected = list(reference_unigram_scores(texts, is_train))
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-11
    )
    assert set(result["train_tokens"]) == {
        result["n_tokens"][~result["held_out"]].sum()
    }
    held_out = result.query("held_out")
    assert (held_out["score"] - held_out["base_score"]).sum() / held_out[
        "n_tokens"
    ].sum() > 0.25


def test_nearest_embeddings(spark, small_dir):
    expected = brute_force_knn(
        read_parquet_rows(small_dir, "embeddings", "vec_id", "embedding"),
        lambda n: n % 50 == 0,
        5,
    )
    assert sorted(
        map(tuple, queries.nearest_embeddings(spark, small_dir).collect())
    ) == list(expected)


def test_source_mix(spark, small_dir, texts):
    result = queries.source_mix(spark, small_dir).toPandas()
    assert dict(zip(result["doc_id"], result["size"])) == {
        n: len(split_on_whitespace(text)) for n, text in texts.items()
    }
    source_stats = result.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(result["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs() < source_stats["size"]
    ).all()


def test_url_verdicts(spark, medium_dir):
    conn = duckdb.connect()
    conn.register("pages", pq.read_table(f"{medium_dir}/pages.parquet"))
    expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.url_verdicts(spark, medium_dir).collect())
    ) == sorted(expected)


def test_every_pipeline_stage_takes_effect(spark, small_dir, texts, tmp_path):
    benchmark_items = read_parquet_rows(small_dir, "benchmark", "item_id", "text")
    reversed_words = split_on_whitespace(max(texts.values(), key=len))[::-1]
    # Synthetic documents: one with no language, a near-duplicate, a benchmark leak and one with a fake password.
    injected_texts = {
        -1: "12345 !!!",
        9_001: " ".join(reversed_words[:0:-1]),
        9_002: " ".join([*reversed_words[:60], benchmark_items[0][1]]),
        9_003: " ".join([*reversed_words[60:160], "password=madeUpValue"]),
    }
    docs = queries.table(spark, small_dir, "documents")
    injected_df = create_local_df(
        spark,
        [(*row, "src0") for row in injected_texts.items()],
        "doc_id long, text string, source string",
    )
    columns = docs.columns
    docs = docs.unionByName(injected_df, allowMissingColumns=True)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(dict(docs.select("doc_id", "text").collect()))

    lang_filtered, deduped, decontaminated, redacted, mixed = outputs
    assert lang_filtered.keys() == (texts | injected_texts).keys() - {-1}
    assert deduped.keys() == {
        root for _, root, _ in components(lang_filtered.items(), 5, 0.8).values()
    }
    assert decontaminated.keys() == {
        n
        for n, (_, hits, _) in zip(
            deduped, reference_contamination(deduped.values(), benchmark_items, 10)
        )
        if not hits
    }
    assert (9_001 in deduped, 9_002 in deduped, 9_002 in decontaminated) == (
        False,
        True,
        False,
    )
    assert {n for n in decontaminated if redacted[n] != decontaminated[n]} == {
        n for n in decontaminated if reference_secret_spans(decontaminated[n])
    }
    assert redacted[9_003].endswith("password=[REDACTED]")
    assert mixed.items() <= redacted.items()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 2, 5, None]),
        ("jaccard_join", [1, 3, 4, 5, None]),
        ("decontamination", [1, 1, 2, 3, 4, 5, None]),
        ("secret_scan", [1, 1, 2, 3, 4, 5, None]),
        ("source_mixing", [1, 2, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, small_dir, name, kept
):
    short_text = "the river and the sea"
    long_text = "the river " * 100_000
    rows = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (3, None),
        (4, ""),
        (5, long_text),
        (None, short_text),
    ]
    null_columns = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    colliding_columns = "id key row size draw score count weight target shard digest spans secrets __key __row __length".split()
    docs = create_texts_df(spark, rows).selectExpr(
        "*", *null_columns, *[f"'mine' AS {column}" for column in colliding_columns]
    )
    result = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, small_dir)
        .select(*docs.columns)
        .collect()
    )
    assert Counter(row.doc_id for row in result) == Counter(kept)
    assert set(result) <= set(docs.collect())


def test_redacts_secrets_without_n_chars_column(spark, small_dir):
    # The password is fake.
    redacted_df = corpus_pipeline.hide_secrets(
        spark, create_texts_df(spark, [(1, "password=madeUpValue")]), small_dir
    )
    assert redacted_df.collect() == [(1, "password=[REDACTED]")]


def test_pipeline_runs_on_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
