"""Tests that a saved language model scores a new corpus the same way as held-out data. All texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tabwright.llm.lm_scoring import LanguageModel, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, create_texts_df


def make_synthetic_corpus(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 901)], k=40))
        for _ in range(300)
    ]
    return create_texts_df(
        spark, list(enumerate([*texts, "never seen before", *EDGE_CASE_TEXTS]))
    )


def assert_same_scores(actual, expected):
    assert actual.schema == expected.schema
    assert np.array(sorted(actual.collect()), float) == pytest.approx(
        np.array(sorted(expected.collect()), float)
    )


def test_reloaded_model_reproduces_held_out_scores(spark, tmp_path, at_any_size):
    documents = make_synthetic_corpus(spark)
    is_train = col("doc_id") < 200
    scored = score_documents(documents, is_train, n_states=3, iterations=1)
    scored.model.save(str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    assert model.vocabulary.agg(F.sum("n"), count("*")).first() == (
        scored.n_tokens,
        scored.n_distinct,
    )
    held_out_df = documents.filter(~is_train).withColumns(
        dict.fromkeys(["learned", "tokens", "n"], lit("mine"))
    )
    assert_same_scores(model.score(held_out_df), scored.rows.filter(~is_train))


def test_handles_empty_training_set_and_empty_corpus(spark, tmp_path):
    documents = create_texts_df(spark, [(1, "two words"), (1, "two words"), (2, None)])
    scored = score_documents(documents, lit(False), n_states=2, iterations=1)
    scored.model.save(str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    assert_same_scores(model.score(documents), scored.rows)
    assert model.score(create_texts_df(spark, [])).collect() == []
