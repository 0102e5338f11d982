"""An FM-index (Ferragina and Manzini, 2000) over one text shard, with vectorized multi-pattern search.

Symbols are positive integers. The index stores the Burrows-Wheeler transform in a level-wise wavelet tree, plus every
``SAMPLE_RATE``-th suffix position. The text and its full suffix array are only needed at build time.
"""

import numpy as np

SAMPLE_RATE = 16
# Left-pads patterns that are shorter than the width of the pattern matrix.
PADDING = -1


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before_word = np.cumsum(popcounts) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before_word[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, which orders all zeros before all ones."""
        ranks = self.ones_before(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


class FMIndex:
    """A full-text index that finds all occurrences of a pattern in time independent of the text length."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self._n_rows = len(text)
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

        # Levels partition on the least significant bit first, which leaves the symbols sorted. A descent therefore
        # returns a symbol's rank plus the number of smaller symbols: the LF mapping used by backward search.
        self._levels = []
        bwt = text[suffix_array - 1]
        for bit in range(int(text.max()).bit_length()):
            is_one = (bwt & (1 << bit)) != 0
            self._levels.append(BitVector(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search on each row of ``patterns``; return its first suffix array row and match count."""
        bounds = np.tile([[0], [self._n_rows]], len(patterns))
        active = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            active = active[
                (bounds[0, active] < bounds[1, active]) & (column[active] != PADDING)
            ]
            new_bounds = bounds[:, active]
            symbols = column[active]
            for bit, level in enumerate(self._levels):
                new_bounds = level.descend(new_bounds, symbols & (1 << bit))
            bounds[:, active] = np.where(symbols >> len(self._levels), 0, new_bounds)
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array rows by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SAMPLE_RATE):
            is_sampled = self._sampled_rows.bits_at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.ones_before(rows[is_sampled])]
                + n_steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels if pending.size else ():
                rows = level.descend(rows, level.bits_at(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The text must end with a unique 0 sentinel.

    Uses prefix doubling: sort by as many symbols as fit in one integer, then double the prefix until no ties remain.
    """
    n = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    keys = np.zeros(n, np.int64)
    for shift in range(min(prefix_length, n)):
        keys <<= symbol_bits
        keys[: n - shift] |= text[shift:]

    suffix_array = np.arange(n)
    tied = np.arange(n)
    rank = np.empty(n, np.int64)
    while tied.size:
        sort_order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[sorted_suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = rank[suffix_array[tied]] * n + rank[suffix_array[tied] + prefix_length]
        prefix_length *= 2
    return suffix_array
