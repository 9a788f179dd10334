"""Periodic run detection using the dictionary of basic factors (Karp, Miller and Rosenberg, 1972)."""

from collections.abc import Iterator

import numpy as np

from tabwright.llm.arrays import lengths_to_offsets, run_start_mask

_UNIQUE = -1


class BasicFactors:
    """Assigns IDs to the factors (substrings) of power-of-two length. Factors share an ID if and only if they are equal.

    ``names[k][i]`` identifies the 2**k symbols starting at ``i``. A unique factor needs no ID and cannot be half of
    a repeated one, so each level sorts only the previous level's repeats, and the levels stop at the longest repeat.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols, self.names = symbols, []

    def levels(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Populate ``names`` level by level, yielding each factor length and its successor table, which is not stored.

        The table holds the positions of repeated factors, sorted by ID and position, and the gap to each one's next
        occurrence.
        """
        symbols, self.names = self.symbols, []
        positions, keys = np.arange(len(symbols)), symbols
        while len(positions):
            order = np.argsort(keys, kind="stable")
            is_first = run_start_mask(keys[order])
            is_last = np.roll(is_first, -1)
            repeated = np.flatnonzero(~(is_first & is_last))
            positions = positions[order[repeated]].astype(np.int32)
            factor_ids = np.full(len(symbols) + 1, _UNIQUE, np.int32)
            factor_ids[positions] = is_first[repeated].cumsum()
            length = 1 << len(self.names)
            self.names.append(factor_ids)
            yield length, positions, np.where(
                is_last[repeated], 0, np.roll(positions, -1) - positions
            )
            positions = np.flatnonzero(
                (factor_ids[:-length] != _UNIQUE) & (factor_ids[length:] != _UNIQUE)
            )
            keys = (
                factor_ids[positions].astype(np.int64) << 32
                | factor_ids[positions + length]
            )

    def runs(self, min_exponent: int, min_length: int) -> np.ndarray:
        """Return the start, length and smallest period of each maximal run as a (3, n) array sorted by start and period.

        A run spans at least ``min_length`` symbols and ``min_exponent`` periods. ``min_exponent`` must be at least 2.
        """
        candidates = [
            (
                self._proposals(*level, min_exponent - 2)
                if min_exponent > 2
                else self._square_proposals(*level)
            )
            for level in self.levels()
        ]
        positions, periods = np.concatenate(
            [np.empty((2, 0), np.int64), *candidates], axis=1
        )
        starts = positions - self._agreement(positions, periods, backwards=True)
        lengths = (
            positions
            + periods
            + self._agreement(positions, periods, backwards=False)
            - starts
        )
        is_run = lengths >= np.maximum(min_exponent * periods, min_length)
        runs = np.unique(np.stack([starts, lengths, periods])[:, is_run], axis=1)
        # Multiples of a period give the same span. Of two runs with the same start, the longer has the longer period.
        return runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]

    @staticmethod
    def _proposals(
        length: int, positions: np.ndarray, gaps: np.ndarray, min_gaps: int
    ) -> np.ndarray:
        """Return candidate positions and periods from progressions of ``min_gaps`` equal gaps of up to ``2 * length``.

        A run with smallest period q between L and 2L has more than L distinct factors of length L, so one of them
        occurs exactly once per period. Its successive occurrences form an arithmetic progression with step q.
        """
        sizes = np.diff(np.flatnonzero(run_start_mask(gaps)), append=len(gaps))
        is_candidate = (
            np.repeat(sizes >= min_gaps, sizes)
            & (gaps > (length if length > 1 else 0))
            & (gaps <= 2 * length)
        )
        return _deduplicate_candidates(positions[is_candidate], gaps[is_candidate])

    @staticmethod
    def _square_proposals(
        length: int, positions: np.ndarray, gaps: np.ndarray
    ) -> np.ndarray:
        """Return candidate positions and periods from a factor's first and last occurrences one to two lengths ahead.

        In a run of only two periods, every factor may recur in less than the run's period. The factor's own periodicity
        then ends within the run, so the occurrence one full period ahead is at one end of the progression.
        """
        is_near = (gaps > 0) & (gaps <= 2 * length)
        # Map all occurrences onto one axis, spaced so that a search never matches a different factor.
        offsets = lengths_to_offsets(np.where(is_near, gaps, 2 * length + 1))
        positions, origins, lower_bound = (
            positions[is_near],
            offsets[:-1][is_near],
            length if length > 1 else 0,
        )
        endpoints = (
            np.searchsorted(offsets, origins + lower_bound, "right"),
            np.searchsorted(offsets, origins + 2 * length, "right") - 1,
        )
        periods = offsets[np.stack(endpoints)] - origins
        in_range = (periods > lower_bound) & (periods <= 2 * length)
        return np.hstack(
            [
                _deduplicate_candidates(positions[mask], candidates[mask])
                for candidates, mask in zip(periods, in_range, strict=True)
            ]
        )

    def _agreement(
        self, positions: np.ndarray, distances: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return the longest common extension of each position and position + distance, forwards or backwards."""
        match_lengths = np.zeros(len(positions), np.int64)
        for level, factor_ids in reversed(list(enumerate(self.names))):
            starts = (
                np.maximum(positions - match_lengths - (1 << level), -1)
                if backwards
                else positions + match_lengths
            )
            match_lengths += (
                (factor_ids[starts] != _UNIQUE)
                & (factor_ids[starts] == factor_ids[starts + distances])
            ) << level
        return match_lengths


def _deduplicate_candidates(positions: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Collapse adjacent positions with the same period into one candidate, since they would extend to the same run."""
    candidates = np.stack([positions, periods])[:, positions.argsort()]
    return candidates[
        :,
        run_start_mask(candidates[0] - np.arange(candidates.shape[1]))
        | run_start_mask(candidates[1]),
    ]
