"""Deduplicate substrings across documents by doubling the word window length at each level.

A window can only be a duplicate if both of its halves are. The first level therefore counts all short windows, and
each later level counts only the windows of twice the length whose halves are both duplicates. Texts are shuffled into
shards once; after that only fingerprints are shuffled (see ``census``), so duplicate documents and common passages do
not cause skew. Neither do duplicate rows: they are deduplicated before sharding, and the result is joined back to them.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from tabwright.functions.columns import column
from tabwright.llm.arrays import ValueGroups
from tabwright.llm.census import (
    MESSAGE_SCHEMA,
    ShardExchange,
    build_shard_exchange,
    read_exchange_metadata,
    read_totals,
)
from tabwright.llm.frames import has_duplicates, text_digest
from tabwright.llm.words import (
    WHITESPACE_RULE,
    SPANS_SCHEMA,
    MergedSpans,
    TokenizedTexts,
    window_fingerprints,
)
from tabwright.operators.joins import LookupTable
from tabwright.runtime import checkpoint

_CLEANED_SCHEMA = f"doc_id long, digest binary, text string, n_words long, n_removed long, removed {SPANS_SCHEMA}"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 20,
    shortest: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the input.

    Occurrences are ordered by integer document ID, then by start position, and the first one is kept. Words are split
    on ASCII whitespace and matched exactly, using 64-bit window fingerprints. Doubling starts at or just above
    ``shortest`` words and stops at ``window``, since longer duplicates cover no additional words.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining text, with its original spacing), ``n_words``,
    ``n_removed`` and ``removed`` (spans of zero-based word indices with an exclusive end). Other columns are ignored.
    Null, empty and short texts are returned unchanged. Rows with a null ID are unchanged and excluded from matching.
    Rows that share an ID are not matched against each other, so duplicate rows get the same result. Each text is
    processed in full by a single task, regardless of its length. Empty input gives an empty result.
    """
    if min(window, shortest) < 1:
        raise ValueError("window lengths must be positive")
    lengths = [window]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    texts = _select_texts_with_digest(documents, id_col, text_col)
    has_duplicate_ids = has_duplicates(texts, "doc_id")
    shards, exchange = _sharded(
        checkpoint(texts.distinct()) if has_duplicate_ids else texts
    )
    level, responses = None, None
    for length in lengths:
        prev_level, level = level, _Level(
            exchange, length, only_screens=length < window, finds_first=length == window
        )
        responses = _count_level_windows(shards, level, prev_level, responses)

    def deduplicate_shard(_: int, shard: _Shard, responses: pa.Table) -> pa.Table:
        starts = level.later_occurrences(shard, responses)
        removed = MergedSpans(shard.words, starts, starts + window)
        remaining_text = pc.if_else(
            shard.table["text"].is_valid(), removed.remainders(), None
        )
        counts = {"n_words": shard.words.counts, "n_removed": removed.word_counts()}
        keys = {name: shard.table[name] for name in ("doc_id", "digest")}
        return pa.table(
            {**keys, "text": remaining_text, **counts, "removed": removed.spans()}
        )

    cleaned = _apply_per_shard(shards, responses, deduplicate_shard, _CLEANED_SCHEMA)
    if has_duplicate_ids:
        cleaned = LookupTable.of(cleaned).attach(
            texts.drop("text"), ["doc_id", "digest"]
        )
    return cleaned.drop("digest")


def count_repeats_by_length(
    documents: DataFrame,
    shortest: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count duplicate windows, doubling the length from ``shortest`` until none remain. Useful for tuning ``window``.

    Returns ``doc_id``, ``length`` and ``n_repeated``, the number of the document's windows of that length that occur
    more than once in the input. Documents with no duplicate windows or a null ID are omitted. Duplicate rows are
    counted once.
    """
    shards, exchange = _sharded(
        checkpoint(_select_texts_with_digest(documents, id_col, text_col).distinct())
    )
    level = _Level(exchange, shortest)
    prev_level = None
    responses = None
    result = None
    while True:
        responses = checkpoint(
            _count_level_windows(shards, level, prev_level, responses)
        )
        counts = checkpoint(
            _apply_per_shard(
                shards,
                responses,
                level.report,
                "doc_id long, length long, n_repeated long",
            )
        )
        result = counts if result is None else result.union(counts)
        if counts.isEmpty():
            return result
        prev_level = level
        level = _Level(exchange, 2 * level.length)


class _Shard:
    def __init__(self, table: pa.Table):
        # Sort so that word indices are the same at every level, regardless of row order after the shuffle.
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = TokenizedTexts(self.table["text"], WHITESPACE_RULE)
        self.word_fingerprints = self.words.fingerprints()
        self.ids = self.table["doc_id"].drop_null().to_numpy()

    def all_windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words. Rows with a null ID sort last and are skipped."""
        return np.flatnonzero(
            self.words.room()[: self.words.first[len(self.ids)]] >= length
        )


@dataclass(frozen=True)
class _Level:
    """A pass over all windows of one length, which either counts occurrences or finds each window's first document.

    A level that only prefilters candidates for the next one tolerates a few false positives, so it uses shorter keys.
    """

    census: ShardExchange
    length: int
    only_screens: bool = False
    finds_first: bool = False

    def ask(self, shard_id: int, shard: _Shard, starts: np.ndarray) -> pa.Table:
        groups = self._groups(shard, starts)
        values = (
            groups.reduce(np.minimum, shard.ids[shard.words.owners(starts)])
            if self.finds_first
            else groups.sizes
        )
        return self.census.ask(
            shard_id, groups.keys, values, note=np.diff(starts, prepend=0)
        )

    def repeated(self, shard: _Shard, responses: pa.Table) -> np.ndarray:
        starts = np.cumsum(read_exchange_metadata(responses))
        return starts[self._groups(shard, starts).spread(read_totals(responses) > 1)]

    def extended(self, shard: _Shard, responses: pa.Table, length: int) -> np.ndarray:
        """Return the start indices of ``length``-word windows whose prefix and suffix are duplicates at this level.

        ``length`` can be at most twice this level's length.
        """
        starts = self.repeated(shard, responses)
        is_repeated = np.zeros(len(shard.words), bool)
        is_repeated[starts] = True
        starts = starts[shard.words.room()[starts] >= length]
        return starts[is_repeated[starts + length - self.length]]

    def later_occurrences(self, shard: _Shard, responses: pa.Table) -> np.ndarray:
        starts = np.cumsum(read_exchange_metadata(responses))
        groups = self._groups(shard, starts)
        row_indices = shard.words.owners(starts)
        in_first_document = np.flatnonzero(
            shard.ids[row_indices] == groups.spread(read_totals(responses))
        )
        per_row_groups = ValueGroups(
            (row_indices * len(starts) + groups.spread(groups.heads))[in_first_document]
        )
        return np.delete(starts, per_row_groups.reduce(np.minimum, in_first_document))

    def report(self, _: int, shard: _Shard, responses: pa.Table) -> pa.Table:
        row_indices, counts = np.unique(
            shard.words.owners(self.repeated(shard, responses)), return_counts=True
        )
        lengths = np.full(len(row_indices), self.length)
        return pa.table(
            {"doc_id": shard.ids[row_indices], "length": lengths, "n_repeated": counts}
        )

    def _groups(self, shard: _Shard, starts: np.ndarray) -> ValueGroups:
        fingerprints = window_fingerprints(shard.word_fingerprints, self.length)[starts]
        return ValueGroups(
            self.census.shortened(fingerprints) if self.only_screens else fingerprints
        )


def _select_texts_with_digest(
    documents: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    texts = documents.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )
    return texts.withColumn(
        "digest", when(col("text").isNotNull(), text_digest(col("text")))
    )


def _sharded(texts: DataFrame) -> tuple[DataFrame, ShardExchange]:
    exchange = build_shard_exchange(texts, octet_length("text"))
    return texts.select("*", exchange.shard_of(col("doc_id"), col("digest"))), exchange


def _count_level_windows(
    shards: DataFrame,
    level: _Level,
    prev_level: _Level | None,
    responses: DataFrame | None,
) -> DataFrame:
    def build_requests(
        shard_id: int, shard: _Shard, responses: pa.Table | None
    ) -> pa.Table:
        starts = (
            shard.all_windows(level.length)
            if prev_level is None
            else prev_level.extended(shard, responses, level.length)
        )
        return level.ask(shard_id, shard, starts)

    return level.census.answer(
        _apply_per_shard(shards, responses, build_requests, MESSAGE_SCHEMA),
        np.minimum if level.finds_first else np.add,
    )


def _apply_per_shard(
    shards: DataFrame,
    responses: DataFrame | None,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(shard_id, shard, responses)`` to each shard. All calls within a query plan reuse one shuffle."""
    grouped = shards.groupBy("shard")
    if responses is None:
        return grouped.applyInArrow(
            lambda key, texts: func(key[0].as_py(), _Shard(texts), None), schema
        )
    cogrouped = grouped.cogroup(responses.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda key, texts, responses: func(key[0].as_py(), _Shard(texts), responses),
        schema,
    )
