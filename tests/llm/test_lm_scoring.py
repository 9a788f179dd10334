"""Tests for language model scoring. All texts and languages are synthetic."""

import math
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabwright.llm import hmm
from tabwright.llm.hmm import HiddenMarkovModel
from tabwright.llm.lm_scoring import N_SPELLING_CLASSES, score_documents
from tests.llm.support import (
    generate_overlapping_texts,
    create_texts_df,
    reference_unigram_scores,
)
from tests.llm.test_language import generate_sentence


@pytest.mark.parametrize("piece_symbols", [1, 2, 4, 100])
@pytest.mark.parametrize("batch_symbols", [4, 1_000])
def test_likelihoods_and_expected_counts_match_brute_force(
    monkeypatch, batch_symbols, piece_symbols
):
    monkeypatch.setattr(hmm, "BATCH_SYMBOLS", batch_symbols)
    monkeypatch.setattr(hmm, "LONG_SYMBOLS", piece_symbols)
    monkeypatch.setattr(hmm, "PIECE_SYMBOLS", piece_symbols)
    model = HiddenMarkovModel.of_counts(np.random.default_rng(0).random((1 + 3 + 4, 3)))
    sequences = [[2], [0, 1, 3, 3, 1], [3, 0], [1, 1, 2, 0, 3, 2], [0, 1]]
    train_indices = [0, 1, 3, 4]
    expected_counts = np.zeros((8, 3))
    likelihoods = []
    for seq_index, symbols in enumerate(sequences):
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items() if seq_index in train_indices else ():
            row_indices = [0, *np.add(path[:-1], 1).astype(int), *np.add(symbols, 4)]
            np.add.at(expected_counts, (row_indices, path * 2), prob / likelihoods[-1])

    inputs = np.concatenate(sequences), np.array(list(map(len, sequences)))
    assert model.log10_likelihoods(*inputs) == pytest.approx(np.log10(likelihoods))
    counts, log_likelihood = model.expected_counts(*inputs, np.array(train_indices))
    assert (counts, log_likelihood) == (
        pytest.approx(expected_counts),
        pytest.approx(np.log10(likelihoods)[train_indices].sum()),
    )


def test_chunking_long_sequences_bounds_steps_and_preserves_results(monkeypatch):
    rng = np.random.default_rng(1)
    step_counts = []
    original_forward = HiddenMarkovModel._forward
    # Use sticky states and near-zero emission probabilities so that unscaled products would underflow.
    counts = np.vstack(
        [np.ones(4), 1 + 1e12 * np.eye(4), 10 ** rng.uniform(0, 12, (50, 4))]
    )
    model = HiddenMarkovModel.of_counts(counts)
    lengths = np.array([3, 30_001, 40 * hmm.PIECE_SYMBOLS, 17_000])
    inputs = (
        rng.integers(50, size=lengths.sum() // 4 + 1).repeat(4)[: lengths.sum()],
        lengths,
    )

    def compute_results():
        expected_counts, log_likelihood = model.expected_counts(
            *inputs, np.array([0, 1, 2])
        )
        return [
            *expected_counts.ravel(),
            log_likelihood,
            *model.log10_likelihoods(*inputs),
        ]

    def forward_spy(self, steps, initial_probs):
        step_counts.append(len(steps.n_alive))
        return original_forward(self, steps, initial_probs)

    monkeypatch.setattr(HiddenMarkovModel, "_forward", forward_spy)
    chunked_results = compute_results()
    assert step_counts == [hmm.PIECE_SYMBOLS] * 2
    monkeypatch.setattr(hmm, "LONG_SYMBOLS", lengths.max())
    assert chunked_results == pytest.approx(compute_results(), rel=1e-9)


def test_token_counts_and_single_state_scores_match_unigram_reference(
    spark, at_any_size
):
    rows = generate_overlapping_texts(7, 120, vocabulary=900)
    rows += [rows[0], rows[0], (None, "without an ID"), (10**6, "long " * 200_000)]
    docs_df = create_texts_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("learned", "score", "key", "n")}
    )
    scored = score_documents(docs_df, col("doc_id") % 4 != 0, n_states=1, iterations=1)
    rows.sort(key=lambda row: math.inf if row[0] is None else row[0])
    train_mask = [doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows]
    expected = np.array(
        list(reference_unigram_scores([text for _, text in rows], train_mask))
    )
    result = scored.rows.toPandas().sort_values("doc_id")
    assert (result["learned"].tolist(), scored.n_tokens) == (
        train_mask,
        expected[train_mask, 0].sum(),
    )
    np.testing.assert_allclose(
        result[["n_tokens", "n_known", "unigram_score"]], expected, rtol=1e-9
    )
    # The HMM has one out-of-vocabulary token per spelling class, whereas the unigram reference has only one.
    normalizer = scored.n_tokens + (scored.n_distinct + 1) / 2
    oov_correction = expected[:, 0] * math.log10(
        1 + (N_SPELLING_CLASSES - 1) / 2 / normalizer
    )
    np.testing.assert_allclose(
        result["score"], expected[:, 2] - oov_correction, rtol=1e-9
    )


def test_hmm_captures_word_order_and_is_independent_of_partitioning(spark):
    train_rows = [
        (seed, generate_sentence(["aa", "bb"][seed % 2], seed, 100))
        for seed in range(300)
    ]
    halves = [
        generate_sentence(language, 1_000, 40).split() for language in ("aa", "bb")
    ]
    concatenated = " ".join(halves[0] + halves[1])
    interleaved = " ".join(word for pair in zip(*halves) for word in pair)
    rows = [*train_rows, (-1, concatenated), (-2, interleaved), (-3, "zzz qqq " * 40)]
    scored, repartitioned = (
        score_documents(create_texts_df(spark, rows, n), col("doc_id") >= 0, n_states=4)
        for n in (1, 5)
    )
    assert (
        scored.history == sorted(scored.history) == pytest.approx(repartitioned.history)
    )
    result = scored.rows.toPandas().set_index("doc_id")
    assert result["unigram_score"][-1] == pytest.approx(result["unigram_score"][-2])
    assert (
        2 * result["perplexity"][-1]
        < result["perplexity"][-2]
        < result["perplexity"][-3] / 2
    )
    assert dict(
        repartitioned.rows.select("doc_id", "score").collect()
    ) == pytest.approx(result["score"].to_dict())


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(create_texts_df(spark, []), iterations=1).rows.collect() == []
    )
    (row,) = score_documents(
        create_texts_df(spark, [(1, "a b")]), lit(False), iterations=1
    ).rows.collect()
    assert row[1:] == pytest.approx(
        (False, 3, 0, 0, -3 * math.log10(N_SPELLING_CLASSES), N_SPELLING_CLASSES)
    )
