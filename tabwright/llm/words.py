"""Word tokenization, fingerprinting and span merging for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from tabwright.llm.arrays import (
    flatten,
    lists,
    lengths_to_offsets,
    concat_ranges,
    structs,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizationRule:
    """Defines a word as a run of characters not in ``separators``, an ASCII regex class that must include the space."""

    separators: str
    fold_case: bool

    def word_bytes(self) -> bytes:
        """Return a lookup table that flags word bytes. With ``fold_case``, A-Z are lower-cased before matching."""
        codes = bytes(range(256)).lower() if self.fold_case else range(256)
        return bytes(
            re.match(f"[{self.separators}]", chr(code)) is None for code in codes
        )


WHITESPACE_RULE = TokenizationRule(r"\x20\x09-\x0D", fold_case=False)
WHITESPACE_CASEFOLD_RULE = TokenizationRule(WHITESPACE_RULE.separators, fold_case=True)
ALPHANUMERIC_CASEFOLD_RULE = TokenizationRule(
    r"\x00-\x2F\x3A-\x60\x7B-\x7F", fold_case=True
)


def count_words(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return zeroifnull(
        regexp_count(text, lit(f"[^{WHITESPACE_RULE.separators}]+"))
    ).cast("long")


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``i`` starts at word index ``first[i]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: TokenizationRule):
        self.rule = rule
        self.raw, self.offsets = flatten(texts, b" ")
        is_word_byte = np.frombuffer(
            self.raw.translate(rule.word_bytes()) + b"\0", bool
        )
        self.edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self.edges[::2], self.edges[1::2]
        self.first = np.searchsorted(self.edges, self.offsets, "right") // 2
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.first, positions, "right") - 1

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def spellings(self) -> pa.Array:
        """Return every word as bytes."""
        bounds = pa.py_buffer(np.append(self.edges, len(self.raw)))
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(self.edges),
            [None, bounds, pa.py_buffer(self._folded())],
        )
        return segments.take(np.arange(0, len(self.edges), 2))

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed in eight-byte chunks."""
        chunks = np.ndarray(len(self.raw), "<u8", self._folded() + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = _mix_hash(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * _GOLDEN
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            _mix_hash(tail_chunks + byte_offsets.view(np.uint64) * _GOLDEN),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes

    def _folded(self) -> bytes:
        return self.raw.lower() if self.rule.fold_case else self.raw


def window_fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` word fingerprints to 64 bits by combining the hashes of its two halves."""
    if length == 1:
        return words
    half_hashes = window_fingerprints(words, (length + 1) // 2)
    shift = length // 2
    combined = half_hashes[:-shift] * _GOLDEN
    combined += half_hashes[shift:]
    return _mix_hash(combined)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


class MergedSpans:
    """The union of a set of word spans. Overlapping or adjacent spans within the same text are merged."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray):
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        text_indices = words.owners(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        self.words = words
        self.owners = text_indices[is_new_span]
        self.starts = starts[is_new_span]
        self.ends = max_ends[np.roll(is_new_span, -1)]

    def word_counts(self) -> np.ndarray:
        """Return the number of words covered by spans in each text."""
        return np.bincount(
            self.owners, self.ends - self.starts, len(self.words.counts)
        ).astype(np.int64)

    def spans(self) -> pa.ListArray:
        """Return each text's spans as 0-based word indices, with exclusive ends."""
        first = self.words.first[self.owners]
        return lists(
            self.owners,
            structs(start=self.starts - first, end=self.ends - first),
            len(self.words.counts),
        )

    def remainders(self) -> pa.Array:
        """Return each text with its spans and their trailing separators removed."""
        words = self.words
        next_word_starts = np.append(words.starts, len(words.raw))[self.ends]
        starts = words.starts[self.starts]
        lengths = np.minimum(next_word_starts, words.offsets[self.owners + 1]) - starts
        bounds = np.concatenate(
            [[0], np.column_stack([starts, starts + lengths]).ravel(), [len(words.raw)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        keep_mask[words.offsets[:-1]] = False
        sizes = (
            np.diff(words.offsets)
            - 1
            - np.bincount(self.owners, lengths, len(words.counts)).astype(np.int64)
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes)),
            pa.py_buffer(np.frombuffer(words.raw, np.uint8)[keep_mask]),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).cast(
            pa.string()
        )
