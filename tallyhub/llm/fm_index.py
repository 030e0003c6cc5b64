"""An FM-index over a sequence of word ids, with vectorized search for many phrases at once.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

from __future__ import annotations

import numpy as np

# The suffix array is sampled at text positions that are multiples of this interval.
SAMPLE_INTERVAL = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class _WaveletTree:
    """A wavelet matrix: each level stores one bit per symbol and stably sorts the symbols by it.

    Levels start at the least significant bit, so the symbols are fully sorted after the last one.
    Traversing all levels thus maps a position to the count of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(max(int(symbols.max()).bit_length(), 1)):
            is_one = (symbols >> bit & 1).astype(bool)
            self._levels.append(_RankBitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions through all levels for ``symbols``, by default the symbols stored there."""
        for bit, level in enumerate(self._levels):
            is_one = (
                level[positions]
                if symbols is None
                else (symbols >> bit & 1).astype(bool)
            )
            n_ones = level.rank(positions)
            positions = np.where(is_one, level.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """An index over positive symbols that stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._n_rows = len(text)
        self._preceding = _WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each phrase, given as a slice of ``symbols``.

        Uses backward search, stopping early for a phrase once its range is empty. Symbols that do
        not occur in the text must be passed as -1.
        """
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1] = self._n_rows
        active, n_read = np.flatnonzero(lengths > 0), 0
        while len(active):
            n_read += 1
            symbol = symbols[starts[active] + lengths[active] - n_read]
            narrowed = np.where(
                symbol > 0, self._preceding.descend(ranges[:, active], symbol), 0
            )
            ranges[:, active] = narrowed
            active = active[(narrowed[0] < narrowed[1]) & (lengths[active] > n_read)]
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            rows = self._preceding.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = min(63 // symbol_bits, len(text))
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: len(text) - shift] |= text[shift:]

    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    rank = np.empty_like(keys)
    while len(tied):
        order = np.argsort(keys)
        sorted_suffixes = suffixes[tied][order]
        keys = keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = sorted_suffixes
        rank[sorted_suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied.compress(is_tied)
        sorted_suffixes = sorted_suffixes.compress(is_tied)
        keys = rank[sorted_suffixes] * len(text) + rank[sorted_suffixes + prefix_len]
        prefix_len *= 2
    return suffixes
