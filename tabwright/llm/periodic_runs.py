"""Detect and collapse periodic runs (back-to-back repeats), which are typical of looping generated text and spam.

Each task indexes the basic factors of a few megabytes of text at a time (see ``basic_factors``). No shuffle is needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from tabwright.functions.columns import column
from tabwright.llm.arrays import lists, release_memory, chunk_by_bytes, structs
from tabwright.llm.basic_factors import BasicFactors
from tabwright.llm.frames import make_temp_column_name, with_fields
from tabwright.llm.words import WHITESPACE_RULE, MergedSpans, TokenizedTexts

SHARD_BYTES = 1024 * 1024

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(
    documents: DataFrame,
    min_repeats: int = 4,
    min_words: int = 6,
    text_col: str = "text",
) -> DataFrame:
    """Collapse each run to its first period, dropping every word that lies beyond the first period of any run.

    A run is a maximal periodic span of at least ``min_words`` words and at least ``min_repeats`` (2 or more) times its
    smallest period. Words are split on ASCII whitespace and compared exactly.

    Replaces the text column, preserving its spacing, and adds or replaces ``n_words``, ``n_dropped`` and ``runs``. Each
    run has a ``start`` (0-based), ``length`` and ``period``, measured in input words; runs are sorted by start and
    period. Other columns pass through. Rows are processed independently, so duplicate rows and null ids need no special
    handling, and empty input returns no rows. Null and empty texts have no runs and are unchanged. Each text is
    processed in full, using O(n log r) memory for n words and a longest repeat of length r.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be 2 or more")
    temp_col = make_temp_column_name(documents, "runs")
    text = column(text_col).cast("string")
    with_runs = documents.withColumn(
        temp_col, _detect_runs(text, min_repeats, min_words)
    )
    collapsed = with_runs.withColumn(
        text_col, coalesce(col(temp_col)["changed_text"], text)
    )
    return with_fields(collapsed, col(temp_col).dropFields("changed_text")).drop(
        temp_col
    )


def _detect_runs(text: Column, min_repeats: int, min_words: int) -> Column:
    def process_shard(texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, WHITESPACE_RULE)
        # Include the text index in each symbol so that factors never match across texts and runs never span two texts.
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        symbols = (
            text_indices << 32
            | words.spellings().dictionary_encode().indices.to_numpy()
        )
        starts, lengths, periods = BasicFactors(symbols).runs(min_repeats, min_words)
        run_text_indices = text_indices[starts]
        dropped_spans = MergedSpans(words, starts + periods, starts + lengths)
        return structs(
            n_words=words.counts,
            n_dropped=dropped_spans.word_counts(),
            runs=lists(
                run_text_indices,
                structs(
                    start=starts - words.first[run_text_indices],
                    length=lengths,
                    period=periods,
                ),
                len(texts),
            ),
            changed_text=pc.if_else(
                dropped_spans.word_counts() > 0, dropped_spans.remainders(), None
            ),
        )

    @arrow_udf(
        f"struct<n_words: long, n_dropped: long, runs: {RUNS_SCHEMA}, changed_text: string>"
    )
    def find_runs(texts: pa.Array) -> pa.Array:
        return release_memory(
            pa.concat_arrays(
                list(map(process_shard, chunk_by_bytes(texts, SHARD_BYTES)))
            )
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it twice: for a filter on the result and for the projection.
    return find_runs.asNondeterministic()(text)
