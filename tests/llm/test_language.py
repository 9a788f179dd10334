import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tabwright.llm.language import fit_language_model
from tabwright.llm.ppm import (
    PADDING_BYTE,
    ContextTree,
    iter_byte_ngrams,
    compute_code_lengths,
)
from tabwright.llm.queries import table
from tabwright.runtime import create_local_df

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tü", "ne"], "bb": ["ст", "ra", "on", "mi", "ek"]}


def generate_sentence(language, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def reference_ppm_bits(train_text, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    train_text, text = (
        bytes([PADDING_BYTE] * order) + b" " + value.encode()
        for value in (train_text, text)
    )
    bits = 0.0
    for pos in range(order, len(text)):
        excluded = set()
        for depth in range(order, -1, -1):
            context = text[pos - depth : pos]
            counts = Counter(
                train_text[n]
                for n in range(order, len(train_text))
                if train_text[n - depth : n] == context
            )
            if counts:
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(text[pos], len(counts)))
                excluded |= set(counts)
                if text[pos] in counts:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference(order):
    train_text = generate_sentence("aa", 0, 80)
    texts = [generate_sentence("aa", 1), generate_sentence("bb", 2), "", "z"]
    ((ngrams, _),) = iter_byte_ngrams(pa.array([train_text]), order)
    tree = ContextTree(
        *np.unique(ngrams[ngrams & 0xFF != PADDING_BYTE], return_counts=True), order
    )
    bits, n_bytes = compute_code_lengths(pa.array(texts), [tree], order)
    assert bits[:, 0] == pytest.approx(
        [reference_ppm_bits(train_text, text, order) for text in texts]
    )
    assert n_bytes.tolist() == [len(text.encode()) + 1 for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_sentence(language, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "cc"), ("123", "cc"), ("no label", None), *rows[:3]]
    return fit_language_model(
        create_local_df(spark, rows, LABELLED_SCHEMA), sample_texts=25
    )


def test_identify_handles_edge_case_texts(spark, model, at_any_size):
    mixed_text = (
        f"{generate_sentence('aa', 100, 500)} {generate_sentence('bb', 101, 5_000)}"
    )
    expected = {
        None: "und",
        "": "und",
        "12 + ½ …": "und",
        generate_sentence("aa", 102).upper() + "!!": "aa",
        mixed_text: "bb",
    }
    docs_df = create_local_df(
        spark,
        [(text, "misleading") for text in expected] * 2,
        "text string, score string",
    )
    result = model.identify(docs_df).collect()
    assert (model.languages, model.n_texts) == (["aa", "bb"], [40, 40])
    assert Counter((row.text, row.lang_pred) for row in result) == dict.fromkeys(
        expected.items(), 2
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.99 < row.score <= 1
        for row in result
    )


def test_keeps_only_texts_in_trained_languages(spark, model):
    rows = [
        (generate_sentence("aa", 200), None),
        (generate_sentence("bb", 201), "bb"),
        ("qzx wvj pfq hhg", "aa"),
        ("42", "aa"),
        (None, "aa"),
    ]
    docs_df = create_local_df(spark, rows, LABELLED_SCHEMA).withColumn(
        "__language", lit(1)
    )
    assert model.keep_identified(docs_df).collect() == docs_df.collect()[:2]
    assert model.keep_identified(docs_df.limit(0)).collect() == []


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(create_local_df(spark, [], LABELLED_SCHEMA))
    assert empty_model.identify(
        create_local_df(spark, [("a", "aa")], LABELLED_SCHEMA)
    ).first()[2:] == ("und", 0.0, None)


def test_predictions_match_reference_and_break_ties_alphabetically(spark):
    train_texts = {
        "bb": generate_sentence("bb", 0, 60),
        "twin": generate_sentence("aa", 0, 60),
        "aa": generate_sentence("aa", 0, 60),
    }
    texts = [
        generate_sentence(language, seed, 1 + seed)
        for language in SYLLABLES
        for seed in range(1, 5)
    ] + ["mi", "z"]
    fitted_model = fit_language_model(
        create_local_df(
            spark, [row[::-1] for row in train_texts.items()], LABELLED_SCHEMA
        ),
        order=2,
    )
    result = fitted_model.identify(
        create_local_df(spark, zip(texts), "text string")
    ).collect()
    for row in result:
        likelihoods = {
            language: 2 ** -reference_ppm_bits(train_texts[language], row.text, 2)
            for language in sorted(train_texts)
        }
        best = max(likelihoods, key=likelihoods.get)
        assert (row.lang_pred, row.score) == (
            best,
            pytest.approx(likelihoods[best] / sum(likelihoods.values())),
        )
    assert {row.lang_pred for row in result} == {"aa", "bb"}


def test_drops_held_out_language_and_keeps_trained_languages(spark, medium_dir):
    docs_df = table(spark, medium_dir, "documents").select("text", "lang")
    unseen_language_rows = [
        (
            "De rivieren in het noorden bevriezen in november en dragen tot eind april geen boten.",
            "nl",
        ),
        (
            "I fiumi del nord gelano a novembre e non portano barche fino alla fine di aprile.",
            "it",
        ),
    ]
    input_counts = dict(docs_df.groupBy("lang").count().collect())
    for held_out in sorted(input_counts)[::2]:
        fitted_model = fit_language_model(
            docs_df.filter(col("lang") != held_out), calibrate=True
        )
        retained = fitted_model.keep_identified(
            docs_df.union(create_local_df(spark, unseen_language_rows, LABELLED_SCHEMA))
        )
        retained = dict(retained.groupBy("lang").count().collect())
        assert retained.pop(held_out, 0) < 0.05 * input_counts[held_out]
        assert retained == pytest.approx(
            {
                language: n
                for language, n in input_counts.items()
                if language != held_out
            },
            rel=0.01,
        )
