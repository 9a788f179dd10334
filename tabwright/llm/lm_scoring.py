"""Score documents with a hidden Markov language model trained on the full corpus.

A state emits a symbol, and a symbol emits a word. Each frequent word has its own symbol. Other words share symbols by
spelling class and are distinguished within a class by their exact corpus counts. The state-dependent parameters are
therefore bounded in size and can be sent to every task, while the vocabulary is unbounded and stays distributed.

Texts are tokenised once into shards of token ids, checkpointed where they were read. Shards get their corpus-wide word
counts through a ``census`` exchange. Each Baum-Welch iteration is then one scan of the shards and a small aggregation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tabwright.functions.columns import column
from tabwright.llm import census
from tabwright.llm.arrays import (
    ValueGroups,
    lengths_to_offsets,
    release_memory,
    chunk_by_bytes,
)
from tabwright.llm.hmm import HiddenMarkovModel
from tabwright.llm.words import WHITESPACE_CASEFOLD_RULE, TokenizedTexts
from tabwright.operators.joins import LookupTable
from tabwright.operators.ordering import with_row_number
from tabwright.runtime import checkpoint, create_local_df

# Additive smoothing: the pseudocount added to every word, including the unknown word.
SMOOTHING = 0.5
# Minimum fraction of training tokens for a word to be frequent. Its inverse bounds the number of frequent words.
FREQUENT_WORD_MIN_FRACTION = 1 / 50_000
FREQUENT_WORD_MIN_COUNT = 5
N_SPELLING_CLASSES = 2048
# Number of Arrow batches per shard when a stored vocabulary is added to the count exchange.
VOCABULARY_BATCHES = 20

# Token ids are local to a shard. ``tokens`` has one id per token; other packed arrays have one entry per distinct word.
_SHARD_SCHEMA = "doc_ids array<long>, learned array<boolean>, lengths array<long>, tokens binary, spellings binary"


@dataclass(frozen=True)
class _SymbolTable:
    """HMM symbols: the spelling classes, followed by the frequent words sorted by fingerprint (``keys``).

    Per symbol, ``n_words`` is the number of words (including one unknown word for each spelling class) and ``masses``
    is the sum of their smoothed counts.
    """

    n_classes: int
    keys: np.ndarray
    n_words: np.ndarray | None = None
    masses: np.ndarray | None = None

    def per_word(self, row: pa.StructScalar) -> np.ndarray:
        symbols = _decompress_array(row["spellings"], np.uint16).astype(np.int32)
        symbols[_list_to_numpy(row["frequent"])] = self.n_classes + np.searchsorted(
            self.keys, _list_to_numpy(row["frequent_keys"])
        )
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model that scores other corpora as held-out data.

    ``vocabulary`` holds the ``fingerprint`` and count ``n`` of each training word and is never collected to the driver.
    """

    vocabulary: DataFrame
    symbols: _SymbolTable
    states: HiddenMarkovModel
    unigram_mass: float

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score documents as ``score_documents`` scores non-training rows, with the same edge-case handling."""
        text_shards = _tokenise_shards(
            _prepare_texts(documents, lit(False), id_col, text_col)
        )
        shards, _ = _with_corpus_counts(
            text_shards.unionByName(
                _build_vocabulary_shards(self.vocabulary), allowMissingColumns=True
            )
        )
        return _score_shards(
            shards.filter("tokens IS NOT NULL"),
            self.symbols,
            self.states,
            self.unigram_mass,
        )

    def save(self, path: str) -> None:
        """Write the vocabulary and parameters as Parquet tables under ``path``, which must not already hold a model."""
        arrays = {
            "n_words": self.symbols.n_words,
            "masses": self.symbols.masses,
            **vars(self.states),
        }
        row = (
            self.symbols.keys.tolist(),
            self.unigram_mass,
            *(array.ravel().tolist() for array in arrays.values()),
        )
        schema = ", ".join(
            [
                "keys array<long>",
                "unigram_mass double",
                *(f"{name} array<double>" for name in arrays),
            ]
        )
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        create_local_df(self.vocabulary.sparkSession, [row], schema).write.parquet(
            f"{path}/parameters"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        keys, unigram_mass, *arrays = spark.read.parquet(f"{path}/parameters").first()
        n_words, masses, start_probs, *matrices = map(np.array, arrays)
        symbols = _SymbolTable(
            len(masses) - len(keys), np.array(keys, np.int64), n_words, masses
        )
        hmm = HiddenMarkovModel(
            start_probs, *(matrix.reshape(-1, len(start_probs)) for matrix in matrices)
        )
        return cls(spark.read.parquet(f"{path}/vocabulary"), symbols, hmm, unigram_mass)


@dataclass(frozen=True)
class ScoredCorpus:
    """The scored ``rows``, the trained ``model``, and the total and distinct counts of training tokens.

    ``history`` holds the log10 likelihood of the training symbols before each iteration.
    """

    rows: DataFrame
    model: LanguageModel
    n_tokens: int
    n_distinct: int
    history: list[float]


def score_documents(
    documents: DataFrame,
    train_filter: Column | None = None,
    n_states: int = 8,
    iterations: int = 5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ScoredCorpus:
    """Train on the rows matching ``train_filter`` (all rows by default) and score every row.

    Texts are split on ASCII whitespace and followed by one end token. Words are ASCII-lowercased and compared by 64-bit
    fingerprint. Each output row has ``doc_id``, ``learned`` (whether it was used for training), ``n_tokens``,
    ``n_known`` (tokens seen in training), the log10 probabilities ``score`` (under the model) and ``unigram_score``
    (under smoothed word counts alone), and the model's per-token ``perplexity``. All unknown words in a spelling class
    are treated as one word.

    Null and empty texts consist of just the end token, and long texts are never truncated. Ids only label the output,
    so they may be null or duplicated; duplicate rows are trained on and returned once per occurrence. Other columns are
    ignored. Empty input returns no rows, and with no training rows every token is unknown.
    """
    if n_states < 1:
        raise ValueError("the model needs a state at least")
    is_training = (
        lit(True) if train_filter is None else coalesce(train_filter, lit(False))
    )
    tokenised = _tokenise_shards(
        _prepare_texts(documents, is_training, id_col, text_col)
    )
    shards, n_tokens = _with_corpus_counts(tokenised)
    symbols = _build_symbol_table(shards)
    hmm = HiddenMarkovModel.initial(symbols.masses, n_states, seed)
    history = []
    prior = (
        np.concatenate([np.ones(1 + n_states), symbols.n_words])[:, None]
        * SMOOTHING
        / n_states
    )
    for _ in range(iterations):
        counts, log_likelihood = _compute_expected_counts(shards, symbols, hmm)
        hmm = HiddenMarkovModel.of_counts(counts + prior)
        history.append(log_likelihood)
    n_distinct = round(symbols.n_words.sum()) - symbols.n_classes
    model = LanguageModel(
        _build_vocabulary(tokenised),
        symbols,
        hmm,
        n_tokens + SMOOTHING * (n_distinct + 1),
    )
    return ScoredCorpus(
        _score_shards(shards, symbols, hmm, model.unigram_mass),
        model,
        n_tokens,
        n_distinct,
        history,
    )


def _prepare_texts(
    documents: DataFrame, is_training: Column, id_col: str, text_col: str
) -> DataFrame:
    texts = documents.select(
        column(id_col).cast("long"), is_training, column(text_col).cast("string")
    )
    return texts.toDF("id", "learned", "text")


def _tokenise_shards(texts: DataFrame) -> DataFrame:
    """Tokenise texts into checkpointed shards, each with sorted word ``fingerprints`` and local training ``counts``."""
    shard_bytes = census.SHARD_BYTES

    def build_shard(
        ids: pa.Array, is_training: pa.Array, words: TokenizedTexts
    ) -> pa.RecordBatch:
        ends, lengths = words.first[1:], words.counts + 1
        vocabulary = ValueGroups(np.insert(words.fingerprints(), ends, 0))
        tokens = vocabulary.spread(np.arange(len(vocabulary.keys), dtype=np.uint32))
        spellings = np.insert(_hash_spelling_classes(words), ends, 0)[
            vocabulary.order[vocabulary.heads]
        ]
        counts = np.bincount(
            tokens[is_training.to_numpy(zero_copy_only=False).repeat(lengths)],
            minlength=len(spellings),
        )
        arrays = {
            "tokens": tokens,
            "spellings": spellings,
            "fingerprints": vocabulary.keys,
            "counts": counts,
        }
        per_text = {"doc_ids": ids, "learned": is_training, "lengths": lengths}
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(ids)], values)
            for name, values in per_text.items()
        }
        return pa.record_batch(
            list_columns
            | {name: [_compress_array(array)] for name, array in arrays.items()}
            | {"n": [counts.sum()]}
        )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for text_chunk in chunk_by_bytes(batch[2], shard_bytes):
                shard_rows = batch[: len(text_chunk)]
                batch = batch[len(text_chunk) :]
                yield release_memory(
                    build_shard(
                        shard_rows[0],
                        shard_rows[1],
                        TokenizedTexts(text_chunk, WHITESPACE_CASEFOLD_RULE),
                    )
                )

    shards = texts.mapInArrow(
        tokenise_partition,
        f"{_SHARD_SCHEMA}, fingerprints binary, counts binary, n long",
    )
    return checkpoint(shards.withColumn("key", monotonically_increasing_id()))


def _hash_spelling_classes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's first byte and last two bytes, which are good indicators of language and part of speech."""
    letters = np.frombuffer(words.raw.lower(), np.uint8)
    suffix = (
        letters[np.maximum(words.starts, words.ends - 2)].astype(np.uint32) << 8
        | letters[words.ends - 1]
    )
    return (
        ((suffix << 8 | letters[words.starts]) * np.uint32(0x9E3779B1) >> 16)
        % N_SPELLING_CLASSES
    ).astype(np.uint16)


def _build_vocabulary(shards: DataFrame) -> DataFrame:
    def unpack_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys = _decompress_array(row["fingerprints"], np.int64)
            counts = _decompress_array(row["counts"], np.int64)
            yield pa.record_batch(
                {"fingerprint": keys[counts > 0], "n": counts[counts > 0]}
            )

    shard_counts = shards.select("fingerprints", "counts").mapInArrow(
        unpack_word_counts, "fingerprint long, n long"
    )
    return shard_counts.groupBy("fingerprint").agg(F.sum("n").alias("n"))


def _build_vocabulary_shards(vocabulary: DataFrame) -> DataFrame:
    """Pack a vocabulary into checkpointed shards that have no texts and only contribute counts to the exchange."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(
            pa.Table.from_batches, batched(filter(len, batches), VOCABULARY_BATCHES)
        ):
            keys, counts = (
                words["fingerprint"].to_numpy().view(np.uint64),
                words["n"].to_numpy(),
            )
            packed = [
                [_compress_array(array[keys.argsort()])] for array in (keys, counts)
            ]
            yield pa.record_batch(
                [*packed, [counts.sum()]], ["fingerprints", "counts", "n"]
            )

    shards = vocabulary.mapInArrow(
        pack_partition, "fingerprints binary, counts binary, n long"
    )
    return checkpoint(shards.withColumn("key", -1 - monotonically_increasing_id()))


def _with_corpus_counts(shards: DataFrame) -> tuple[DataFrame, int]:
    """Return the shards with corpus-wide word ``totals``, and the number of training tokens.

    Fingerprints are retained only for frequent words.
    """
    shard_index = LookupTable.of(
        with_row_number(shards.select("key", "n"), [], ["key"]).withColumn(
            "shard", col("place") - 1
        )
    )
    n_tokens = shard_index.frame.agg(F.sum("n")).first()[0] or 0
    min_frequent_count = max(
        FREQUENT_WORD_MIN_COUNT, FREQUENT_WORD_MIN_FRACTION * n_tokens
    )
    passthrough_cols = shards.drop("fingerprints", "n", "key").columns
    exchange = census.build_shard_exchange(shard_index.frame, lit(census.SHARD_BYTES))
    read_totals = census.read_totals

    def request_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys = _decompress_array(row["fingerprints"], np.uint64)
            counts = _decompress_array(row["counts"], np.int64)
            yield from exchange.ask(
                row["shard"].as_py(), keys, counts, np.zeros(1)
            ).to_batches()

    def attach_totals(shard: pa.Table, responses: pa.Table) -> pa.Table:
        totals = read_totals(responses)
        frequent_ids = np.flatnonzero(totals >= min_frequent_count)
        keys = _decompress_array(shard["fingerprints"][0], np.int64)[frequent_ids]
        new_columns = {
            "totals": [_compress_array(totals)],
            "frequent": [frequent_ids],
            "frequent_keys": [keys],
        }
        return pa.table({name: shard[name] for name in passthrough_cols} | new_columns)

    shards = shard_index.select("key", "shard").attach(shards, ["key"], "inner")
    responses = exchange.answer(
        shards.select("shard", "fingerprints", "counts").mapInArrow(
            request_totals, census.MESSAGE_SCHEMA
        ),
        np.add,
    )
    schema = f"{_SHARD_SCHEMA}, counts binary, totals binary, frequent array<long>, frequent_keys array<long>"
    return (
        checkpoint(
            shards.groupBy("shard")
            .cogroup(responses.groupBy("shard"))
            .applyInArrow(attach_totals, schema)
        ),
        n_tokens,
    )


def _build_symbol_table(shards: DataFrame) -> _SymbolTable:
    keys = np.sort(
        shards.select(explode("frequent_keys")).distinct().toArrow()[0].to_numpy()
    )
    symbols = _SymbolTable(N_SPELLING_CLASSES, keys)
    n_symbols = N_SPELLING_CLASSES + len(keys)

    def count_by_symbol(row: pa.StructScalar) -> np.ndarray:
        # A word's local count / corpus count sums to 1 across shards, so each distinct word is counted once.
        counts = _decompress_array(row["counts"], np.int64)
        totals = _decompress_array(row["totals"], np.int64)
        weights = counts, counts / np.maximum(totals, 1)
        return np.transpose(
            [
                np.bincount(symbols.per_word(row), word_weights, n_symbols)
                for word_weights in weights
            ]
        )

    counts, n_words = _sum_shard_matrices(shards, count_by_symbol, (n_symbols, 2)).T
    n_words = n_words.round() + (np.arange(n_symbols) < symbols.n_classes)
    return _SymbolTable(symbols.n_classes, keys, n_words, counts + SMOOTHING * n_words)


def _compute_expected_counts(
    shards: DataFrame, symbols: _SymbolTable, hmm: HiddenMarkovModel
) -> tuple[np.ndarray, float]:
    n_symbols, n_states = hmm.emissions.shape

    def compute_shard_counts(row: pa.StructScalar) -> np.ndarray:
        sequence = symbols.per_word(row)[_decompress_array(row["tokens"], np.uint32)]
        is_training = _list_to_numpy(row["learned"])
        counts, log_likelihood = hmm.expected_counts(
            sequence, _list_to_numpy(row["lengths"]), np.flatnonzero(is_training)
        )
        return np.vstack([counts, np.full(n_states, log_likelihood)])

    sums = _sum_shard_matrices(
        shards.drop("counts", "totals"),
        compute_shard_counts,
        (n_symbols + n_states + 2, n_states),
    )
    return sums[:-1], float(sums[-1, 0])


def _sum_shard_matrices(
    shards: DataFrame, matrix_fn: Callable[[pa.StructScalar], np.ndarray], shape: tuple
) -> np.ndarray:
    """Sum ``matrix_fn`` over all shards, first within each partition and then across partitions by matrix row."""
    value_cols = [f"column_{i}" for i in range(shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = release_memory(
            sum(map(matrix_fn, _iter_rows(batches)), np.zeros(shape))
        )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["line", *value_cols]
        )

    partial_sums = shards.mapInArrow(
        sum_partition,
        ", ".join(["line long", *(f"{name} double" for name in value_cols)]),
    )
    row_indices, *sums = (
        array.to_numpy()
        for array in partial_sums.groupBy("line").sum(*value_cols).toArrow().columns
    )
    total = np.zeros(shape)
    total[row_indices] = np.transpose(sums)
    return total


def _score_shards(
    shards: DataFrame,
    symbols: _SymbolTable,
    hmm: HiddenMarkovModel,
    unigram_mass: float,
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            tokens, totals = _decompress_array(
                row["tokens"], np.uint32
            ), _decompress_array(row["totals"], np.int64)
            word_symbols, lengths = symbols.per_word(row), _list_to_numpy(
                row["lengths"]
            )
            word_stats = (
                np.sign(totals),
                np.log10(totals + SMOOTHING),
                np.log10(symbols.masses)[word_symbols],
            )
            n_known, log_counts, log_masses = (
                np.add.reduceat(stat[tokens], lengths_to_offsets(lengths)[:-1])
                for stat in word_stats
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "learned": row["learned"].values,
                    "n_tokens": lengths,
                    "n_known": n_known,
                    "unigram_score": log_counts - lengths * np.log10(unigram_mass),
                    "score": release_memory(
                        hmm.log10_likelihoods(word_symbols[tokens], lengths)
                    )
                    + log_counts
                    - log_masses,
                }
            )

    schema = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"
    scores = shards.drop("counts").mapInArrow(score_partition, schema)
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _list_to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False)


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress an array. Grouping bytes by significance makes unused high bytes nearly free."""
    return zstandard.compress(
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), -1)
        .T.tobytes(),
        1,
    )


def _decompress_array(compressed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(byte_planes, axis=1).view(dtype).ravel()
