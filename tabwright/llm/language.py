"""Compression-based language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    least,
    lit,
    make_valid_utf8,
    median,
    octet_length,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.functions.columns import column, collection_literal
from tabwright.llm.arrays import release_memory, chunk_by_bytes, structs
from tabwright.llm.frames import make_temp_column_name, with_fields
from tabwright.llm.ppm import (
    CHUNK_BYTES,
    MAX_ORDER,
    PADDING_BYTE,
    ContextTree,
    iter_byte_ngrams,
    compute_code_lengths,
)
from tabwright.operators.ordering import preceding_rows_window, top_k
from tabwright.runtime import checkpoint

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256
# Limit the number of n-gram counts because they are broadcast, at 20 bytes each.
MAX_NGRAMS = 5_000_000
# Extra bits allowed per text above its limit, so that short texts containing a name or a number are not rejected.
SPARE_BITS = 128
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    n_texts: list[int]
    order: int
    # One row per (language index, byte n-gram), with its count.
    counts: pa.Table
    # Median bits per byte for each language, measured on held-out texts.
    usual_bits: dict[str, float] = field(default_factory=dict)

    def identify(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Predict each text's language by scoring the full text under every language's model, without a shuffle.

        Adds ``lang_pred``, its posterior probability ``score`` and its ``bits_per_byte``, overwriting existing columns
        with those names. Ties go to the language that sorts first. The result is ``und``, 0 and null if the text is
        null or has no letters, or if the model is empty. Predictions depend only on the text, so identical texts get
        identical results.
        """
        return with_fields(documents, self._prediction(documents, text_col))

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.5,
        tolerance: float = 1.6,
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows whose text is in one of the model's languages, unmodified.

        By default, the predicted language must be more likely than all others combined. Text in an unknown language
        still gets a prediction, so its bits per byte must also be at most ``tolerance`` times the predicted language's
        ``usual_bits``, or at most 8 (the uncompressed size) if that baseline is unavailable. Null texts and texts with
        no letters are always dropped. An empty model keeps all other rows.
        """
        if not self.languages:
            return documents.filter(_text_if_has_letters(text_col).isNotNull())
        prediction_col = make_temp_column_name(documents, "language")
        prediction = col(prediction_col)
        baseline_bits = try_element_at(
            collection_literal(self.usual_bits, "map<string, double>"),
            prediction["lang_pred"],
        )
        margin = SPARE_BITS / (octet_length(column(text_col).cast("string")) + 1)
        max_bits_per_byte = least(tolerance * baseline_bits + margin, lit(8.0))
        is_identified = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return (
            documents.withColumn(prediction_col, self._prediction(documents, text_col))
            .filter(is_identified)
            .drop(prediction_col)
        )

    def _prediction(self, documents: DataFrame, text_col: str) -> Column:
        schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
        if not self.languages:
            return struct(lit(UNDETERMINED_LANGUAGE), lit(0.0), lit(None)).cast(schema)
        broadcast_counts = documents.sparkSession.sparkContext.broadcast(self.counts)
        labels = [*self.languages, UNDETERMINED_LANGUAGE]
        prior_bits = -np.log2(self.n_texts)
        order = self.order

        def predict(texts: pa.Array, trees: list[ContextTree]) -> pa.Array:
            bits, n_bytes = compute_code_lengths(texts, trees, order)
            costs = bits + prior_bits
            is_null = texts.is_null().to_numpy(zero_copy_only=False)
            best_indices = costs.argmin(axis=1)
            return structs(
                lang_pred=pa.array(labels).take(
                    np.where(is_null, len(trees), best_indices)
                ),
                score=np.where(
                    is_null,
                    0.0,
                    1 / np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1),
                ),
                bits_per_byte=pa.array(
                    bits[np.arange(len(texts)), best_indices] / n_bytes, mask=is_null
                ),
            )

        @arrow_udf(schema)
        def predict_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            language_indices, ngrams, counts = (
                values.to_numpy() for values in broadcast_counts.value.columns
            )
            trees = [
                ContextTree(
                    ngrams[language_indices == i], counts[language_indices == i], order
                )
                for i in range(len(prior_bits))
            ]
            for texts in batches:
                yield release_memory(
                    pa.concat_arrays(
                        [
                            predict(chunk, trees)
                            for chunk in chunk_by_bytes(texts, CHUNK_BYTES)
                        ]
                    )
                )

        # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every reference to its result.
        return predict_all.asNondeterministic()(_text_if_has_letters(text_col))


def fit_language_model(
    documents: DataFrame,
    order: int = 4,
    sample_texts: int = 1000,
    sample_bytes: int = 2 * 1024 * 1024,
    text_col: str = "text",
    lang_col: str = "lang",
    calibrate: bool = False,
) -> LanguageModel:
    """Fit a PPM model per language by counting byte n-grams with up to ``order`` bytes of context.

    Each language is trained on a deterministic sample of its distinct, untruncated texts, stopping once the sample
    reaches ``sample_texts`` texts or ``sample_bytes`` bytes. Its prior is proportional to its number of distinct texts
    in all of ``documents``. Rows with a null language or no letters are ignored, and an empty input gives an empty
    model. With ``calibrate``, a second model is fitted with a fifth of the sample held out to measure ``usual_bits``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    labelled = documents.select(
        column(lang_col).cast("string").alias("lang"),
        _text_if_has_letters(text_col).alias("text"),
    )
    labelled = labelled.dropna().withColumn("draw", xxhash64("text"))
    text_hashes = checkpoint(
        labelled.select(
            "lang", "draw", octet_length("text").alias("n_bytes")
        ).distinct()
    )
    n_texts = dict(
        sorted(text_hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(n_texts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has over {MAX_LANGUAGES} values")

    preceding_bytes = zeroifnull(
        F.sum("n_bytes").over(preceding_rows_window(["lang"], ["draw"]))
    )
    # Hashes are uniform, so a language's smallest ones fall in a known fraction of the range. Rank only that fraction.
    candidate_fraction = (2 * sample_texts + 100) / collection_literal(
        n_texts, "map<string, long>"
    )[col("lang")]
    candidates = text_hashes.filter(col("draw") / 2.0**64 + 0.5 <= candidate_fraction)
    sampled_hashes = top_k(candidates, ["lang"], ["draw"], sample_texts).withColumn(
        "fits", preceding_bytes < sample_bytes
    )
    hash_cutoffs = dict(
        sampled_hashes.filter("fits").groupBy("lang").agg(F.max("draw")).collect()
    )
    sample = labelled.filter(
        col("draw")
        <= collection_literal(hash_cutoffs, "map<string, long>")[col("lang")]
    )
    language_index = (
        array_position(
            collection_literal(list(n_texts), "array<string>"), col("lang")
        ).cast("int")
        - 1
    )
    texts = sample.select(language_index.alias("language"), "text").distinct()
    if not calibrate:
        return _build_language_model(texts, n_texts, order)
    texts = checkpoint(texts)
    is_held_out = pmod(xxhash64("text"), lit(HOLDOUT_MODULUS)) == 0
    holdout_predictions = _build_language_model(
        texts.filter(~is_held_out), n_texts, order
    ).identify(texts.filter(is_held_out))
    medians = (
        holdout_predictions.groupBy("language").agg(median("bits_per_byte")).collect()
    )
    model = _build_language_model(texts, n_texts, order)
    return replace(
        model,
        usual_bits={model.languages[language]: bits for language, bits in medians},
    )


def _build_language_model(
    texts: DataFrame, n_texts: dict[str, int], order: int
) -> LanguageModel:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                for ngrams, _ in iter_byte_ngrams(
                    batch["text"].filter(languages == language), order
                ):
                    ngrams, counts = np.unique(
                        ngrams[ngrams & 0xFF != PADDING_BYTE], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), language),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = texts.mapInArrow(
        count_ngrams, "language int, gram long, count long"
    )
    counts = checkpoint(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    if counts.count() > MAX_NGRAMS:
        raise ValueError(
            f"the model has over {MAX_NGRAMS} grams; lower order or sample_bytes"
        )
    return LanguageModel(list(n_texts), list(n_texts.values()), order, counts.toArrow())


def _text_if_has_letters(text_col: str) -> Column:
    text = column(text_col).cast("string")
    return when(text.rlike(r"\p{L}"), make_valid_utf8(text))
