"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds an FM-index over each shard's words, and queries
it for all benchmark n-grams at once. The search never shuffles documents, so neither duplicates nor sources cause skew.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tabwright.functions.columns import column
from tabwright.llm.arrays import (
    ValueGroups,
    lists,
    concat_ranges,
    release_memory,
    chunk_by_bytes,
    structs,
)
from tabwright.llm.fm_index import FMIndex
from tabwright.llm.frames import text_digest, make_temp_column_name, with_fields
from tabwright.llm.words import (
    ALPHANUMERIC_CASEFOLD_RULE,
    SPANS_SCHEMA,
    MergedSpans,
    TokenizedTexts,
)
from tabwright.operators.joins import LookupTable
from tabwright.runtime import checkpoint

SHARD_BYTES = 2 * 1024 * 1024
# The benchmark is broadcast in blocks of roughly this size. Each block requires one pass over the corpus.
BLOCK_BYTES = 16 * 1024 * 1024

_CONTAMINATION_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
# Reserved index symbols: the document separator, and any word outside the shard's vocabulary. Word ids follow.
_GAP, _ABSENT, _FIRST_WORD = 1, 2, 3


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text"
) -> DataFrame:
    """Flag the words covered by a match of ``window`` consecutive words from a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window`` is matched as a single
    n-gram, and an item with no words is ignored. Words are runs of ASCII letters, digits and non-ASCII characters.
    Matching is case-insensitive for ASCII letters only.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted strings) and ``spans`` (merged ranges of zero-based word
    indices, end exclusive), replacing existing columns with those names. Rows are evaluated independently, so duplicate
    rows and null ids need no special handling. A null text has no words, and a very long text is indexed without being
    split. An item with a null id flags words but is omitted from ``item_ids``. An empty benchmark flags nothing, and
    empty input returns an empty result.
    """
    searched_df, result_col = _search(documents, benchmark, window, text_col)
    return with_fields(searched_df, col(result_col)).drop(result_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text"
) -> DataFrame:
    """Return only the rows in which ``find_contamination`` flags no words, unchanged."""
    searched_df, result_col = _search(documents, benchmark, window, text_col)
    return searched_df.filter(col(result_col)["n_hit"] == 0).drop(result_col)


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text"
) -> DataFrame:
    """Remove the spans flagged by ``find_contamination`` from each text. All rows and null texts are preserved."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC_CASEFOLD_RULE)
        return MergedSpans(words, *_spans_to_word_ranges(words, spans)).remainders()

    searched_df, result_col = _search(documents, benchmark, window, text_col)
    text = column(text_col)
    is_contaminated = col(result_col)["n_hit"] > 0
    cleaned_text = remove_spans(when(is_contaminated, text), col(result_col)["spans"])
    return searched_df.withColumn(
        text_col, when(is_contaminated, cleaned_text).otherwise(text)
    ).drop(result_col)


def _search(
    documents: DataFrame, benchmark: DataFrame, window: int, text_col: str
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of match results, and the name of that column."""
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    n_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 8)).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    result_col = make_temp_column_name(documents, "findings")
    text = column(text_col).cast("string")

    def match_block(block: int, spans: Column, item_ids: Column) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        prior = coalesce(spans, array()).cast(SPANS_SCHEMA), coalesce(
            item_ids, array()
        ).cast("array<string>")
        return _match_benchmark_block(block_items, window, text, *prior)

    null = lit(None)
    join_key = make_temp_column_name(documents, "digest")
    if n_blocks == 1:
        searched_df = documents.withColumn(result_col, match_block(0, null, null))
    else:
        # Every pass except the last checkpoints only its matches, deduplicated by text.
        keyed_df = documents.withColumn(join_key, text_digest(text))
        block_dfs = (
            keyed_df.select(join_key, match_block(block, null, null).alias(result_col))
            for block in range(1, n_blocks)
        )
        match_dfs = (
            checkpoint(df.filter(col(result_col)["n_hit"] > 0).distinct())
            for df in block_dfs
        )
        agg_exprs = [
            flatten(collect_list(col(result_col)[field])).alias(field)
            for field in ("spans", "item_ids")
        ]
        prior_matches = LookupTable.of(
            reduce(DataFrame.union, match_dfs)
            .groupBy(join_key)
            .agg(struct(*agg_exprs).alias(result_col))
        )
        final_result = match_block(
            0, col(result_col)["spans"], col(result_col)["item_ids"]
        )
        searched_df = (
            prior_matches.attach(keyed_df, [join_key])
            .withColumn(result_col, final_result)
            .drop(join_key)
        )
    sorted_ids = array_sort(array_distinct(array_compact(col(result_col)["item_ids"])))
    return (
        searched_df.withColumn(
            result_col, col(result_col).withField("item_ids", sorted_ids)
        ),
        result_col,
    )


def _match_benchmark_block(
    items: DataFrame, window: int, text: Column, spans: Column, item_ids: Column
) -> Column:
    """Match one block of items and merge the results with the ``spans`` and ``item_ids`` from previous blocks."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        ngrams = _BenchmarkNgrams(broadcast_items.value, window)
        for texts, *prior in batches:
            offset, results = 0, []
            for shard in chunk_by_bytes(texts, SHARD_BYTES):
                results.append(
                    _search_shard(
                        shard,
                        ngrams,
                        *(values.slice(offset, len(shard)) for values in prior),
                    )
                )
                offset += len(shard)
            yield release_memory(pa.concat_arrays(results))

    # Mark the UDF nondeterministic, or Spark evaluates it twice: for a filter on the result and for the projection.
    return search.asNondeterministic()(text, spans, item_ids)


class _BenchmarkNgrams:
    """The n-grams of all benchmark items, stored as ranges into a single sequence of word ids."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"], ALPHANUMERIC_CASEFOLD_RULE)
        encoded = words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        lengths = np.minimum(words.counts, window)
        n_ngrams = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.items = np.repeat(np.arange(len(items)), n_ngrams)
        self.starts, self.lengths = (
            concat_ranges(words.first[:-1], n_ngrams),
            lengths[self.items],
        )


def _search_shard(
    texts: pa.Array,
    ngrams: _BenchmarkNgrams,
    spans: pa.ListArray,
    item_ids: pa.ListArray,
) -> pa.StructArray:
    words = TokenizedTexts(texts, ALPHANUMERIC_CASEFOLD_RULE)
    encoded = words.spellings().dictionary_encode()
    sequence = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.first[1:], _GAP
    )
    index = FMIndex(sequence, len(encoded.dictionary) + _FIRST_WORD)

    symbols = (
        pc.add(pc.index_in(ngrams.vocabulary, encoded.dictionary), _FIRST_WORD)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    rows, counts = index.search(symbols[ngrams.words], ngrams.starts, ngrams.lengths)
    matched = np.flatnonzero(counts)
    # Deduplicate n-grams shared by several items so that each is located only once.
    ngram_groups = ValueGroups(
        rows[matched] * (len(sequence) + 1) + ngrams.lengths[matched]
    )
    distinct = ngram_groups.reduce(np.minimum, matched)
    positions = index.locate(rows[distinct], counts[distinct])
    ngram_indices = np.repeat(np.arange(len(distinct)), counts[distinct])
    doc_indices = (
        np.searchsorted(words.first + np.arange(len(words.first)), positions, "right")
        - 1
    )
    starts = positions - doc_indices

    prior_starts, prior_ends = _spans_to_word_ranges(words, spans)
    merged_spans = MergedSpans(
        words,
        np.append(starts, prior_starts),
        np.append(starts + ngrams.lengths[distinct][ngram_indices], prior_ends),
    )
    occurrences = pa.table({"phrase": ngram_indices, "owner": doc_indices})
    ngram_items = pa.table(
        {
            "phrase": ngram_groups.spread(np.arange(len(distinct))),
            "id": ngrams.item_ids.take(ngrams.items[matched]),
        }
    )
    merged_ids = _merge_item_ids(occurrences, ngram_items, item_ids)
    return structs(
        n_words=words.counts,
        n_hit=merged_spans.word_counts(),
        item_ids=merged_ids,
        spans=merged_spans.spans(),
    )


def _merge_item_ids(
    occurrences: pa.Table, ngram_items: pa.Table, prior_ids: pa.ListArray
) -> pa.ListArray:
    """Combine each text's ``prior_ids`` with the ids of the items whose n-grams occur in that text."""

    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    new_pairs = deduplicate(
        deduplicate(occurrences)
        .join(ngram_items, "phrase", use_threads=False)
        .select(["owner", "id"])
    )
    prior_pairs = pa.table(
        {"owner": pc.list_parent_indices(prior_ids), "id": prior_ids.flatten()}
    )
    all_pairs = pa.concat_tables(
        [new_pairs, prior_pairs.cast(new_pairs.schema)]
    ).sort_by("owner")
    return lists(
        all_pairs["owner"].to_numpy(), all_pairs["id"].combine_chunks(), len(prior_ids)
    )


def _spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = words.first[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    return (
        offsets + flat_spans.field("start").to_numpy(),
        offsets + flat_spans.field("end").to_numpy(),
    )
