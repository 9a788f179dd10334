"""An FM-index (Ferragina and Manzini, 2000) over one shard's sequence of word ids, with vectorised queries."""

import numpy as np

from tabwright.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.blocks))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout: one bit vector per level, left children first."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for shift in reversed(range((n_symbols - 1).bit_length())):
            is_right = symbols & (1 << shift) != 0
            left_symbols = symbols.compress(~is_right)
            self.levels.append((shift, BitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])
        self.leaves = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self.leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for _, bits, n_left in self.levels:
            is_right = bits.at(positions)
            n_ones = bits.ones_before(positions)
            symbols = 2 * symbols + is_right
            positions = np.where(is_right, n_left + n_ones, positions - n_ones)
        return symbols, positions - self.leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, bits, n_left in self.levels:
            n_ones = bits.ones_before(positions)
            positions = np.where(
                symbols >> shift & 1, n_left + n_ones, positions - n_ones
            )
        return positions


class FMIndex:
    """A substring index over ``text``, whose symbols are in ``[1, n_symbols)``. Stores only a sampled suffix array."""

    def __init__(self, text: np.ndarray, n_symbols: int, sample_every: int = 8):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text, n_symbols)
        self.length = len(text)
        self.smaller = lengths_to_offsets(np.bincount(text, minlength=n_symbols))
        self.preceding = WaveletTree(text[suffix_array - 1], n_symbols)
        is_sampled = suffix_array % sample_every == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each pattern ``symbols[start : start + length]``; return first rows and counts."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.length)
        remaining = np.array(lengths)
        active = np.flatnonzero(remaining)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            for bound in (low, high):
                bound[active] = self.smaller[symbol] + self.preceding.rank(
                    symbol, bound[active]
                )
            active = active[(remaining[active] > 0) & (low[active] < high[active])]
        return low, high - low

    def locate(self, first_rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the text position of each row in the given ranges by following the LF mapping to a sampled suffix."""
        rows = concat_ranges(first_rows, counts)
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.ones_before(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.symbol_and_rank(rows[~is_sampled])
            rows = self.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray, n_symbols: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. ``text`` must end in a unique 0."""
    n, symbol_bits = len(text), n_symbols.bit_length()
    prefix_length = 63 // symbol_bits
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]
    suffixes = np.arange(n)
    rank = np.empty(n, np.int64)
    tied = np.arange(n)
    while True:
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied[order]]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = sorted_suffixes
        rank[sorted_suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(tied):
            return suffixes
        keys = rank[suffixes[tied]] * n + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
