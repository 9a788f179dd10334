"""Byte-level prediction by partial matching (PPM, method C with exclusions) using a static model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.arrays import ValueGroups, flatten

MAX_ORDER = 6
# Texts are processed in chunks of this many bytes, regardless of their length.
CHUNK_BYTES = 4 * 1024 * 1024

# Pads the context before a text's first byte. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
_LETTERS_ONLY_TABLE = bytes(
    code if code > 0x7F or chr(code).isalpha() else 0x20 for code in range(256)
)


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of integer-packed n-grams (each byte and the ``order`` before it) with each chunk's text offsets.

    Texts are lowercased and each run of non-letter ASCII characters is collapsed to one space, so that case,
    digits and punctuation, which carry little information about the language, do not affect the result.
    """
    raw, offsets = flatten(pc.utf8_lower(texts), bytes([PADDING_BYTE] * order) + b" ")
    data = np.frombuffer(raw.translate(_LETTERS_ONLY_TABLE), np.uint8)
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    offsets -= extra_spaces.searchsorted(offsets)
    windows = np.ndarray(
        offsets[-1],
        ">i8",
        bytes(7) + np.delete(data, extra_spaces).tobytes() + bytes(1),
        strides=1,
    )
    for start in range(0, len(windows), CHUNK_BYTES):
        ngrams = _last_bytes(windows[start : start + CHUNK_BYTES], order + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


class ContextTree:
    """PPM context tree for one language: a level of sorted arrays per order, built from highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            self.levels.append(
                _Level(ngrams, counts, depth, self.levels[-1] if depth else None)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes. Padding costs zero bits."""
        bits = np.zeros(len(ngrams))
        excluded_count = np.zeros(len(ngrams))
        n_excluded = np.zeros(len(ngrams))
        is_uncoded = ngrams & 0xFF != PADDING_BYTE
        for level in reversed(self.levels):
            pending = np.flatnonzero(is_uncoded)
            context_idx, is_known = _search_sorted(
                level.contexts, _last_bytes(ngrams[pending], level.depth + 1) >> 8
            )
            pending = pending[is_known]
            context_idx = context_idx[is_known]
            ngram_idx, is_seen = _search_sorted(
                level.grams, _last_bytes(ngrams[pending], level.depth + 1)
            )
            escape_count = level.n_symbols[context_idx]
            total_count = (
                level.totals[context_idx] - excluded_count[pending] + escape_count
            )
            bits[pending] += np.log2(
                total_count / np.where(is_seen, level.counts[ngram_idx], escape_count)
            )
            excluded_count[pending], n_excluded[pending] = (
                level.counts_in_parent[context_idx],
                escape_count,
            )
            is_uncoded[pending[is_seen]] = False
        bits[is_uncoded] += np.log2(256 - n_excluded[is_uncoded])
        return bits


class _Level:
    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: "_Level | None",
    ):
        ngram_groups = ValueGroups(_last_bytes(ngrams, depth + 1))
        self.depth = depth
        self.grams = ngram_groups.keys
        self.counts = ngram_groups.reduce(np.add, counts)
        context_groups = ValueGroups(self.grams >> 8)
        self.contexts = context_groups.keys
        self.n_symbols = context_groups.sizes
        self.totals = context_groups.reduce(np.add, self.counts)
        # Counts to exclude from the next shorter context after escaping from this one.
        parent_counts = (
            parent.counts[parent.grams.searchsorted(_last_bytes(self.grams, depth))]
            if parent
            else self.counts
        )
        self.counts_in_parent = context_groups.reduce(np.add, parent_counts)


def compute_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under each tree, and the number of bytes encoded per text."""
    bits = np.zeros((len(texts), len(trees)))
    n_bytes = np.full(len(texts), -order)
    for ngrams, offsets in iter_byte_ngrams(texts, order):
        # The model is static, so equal n-grams have equal code lengths and each distinct one is looked up only once.
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = ValueGroups(encoded.dictionary.to_numpy())
        indices = encoded.indices.to_numpy().astype(np.intp)
        n_bytes += np.diff(offsets)
        texts_in_chunk = np.flatnonzero(np.diff(offsets))
        for tree_idx, tree in enumerate(trees):
            lengths = distinct.spread(tree.code_lengths(distinct.keys))
            bits[texts_in_chunk, tree_idx] += np.add.reduceat(
                lengths.take(indices), offsets[texts_in_chunk]
            )
    return bits, n_bytes


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(table.searchsorted(keys), len(table) - 1)
    return indices, table[indices] == keys
