"""An FM-index (Ferragina and Manzini, 2000) over one shard's word symbols, with batched phrase search."""

import numpy as np

from eventpanel.llm.arrays import lengths_to_offsets

# Left-padding for phrases shorter than the width of the query matrix.
NO_SYMBOL = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffixes = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        starts = suffixes[tied_rows][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        suffixes[tied_rows] = starts
        ranks[starts] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_rows = tied_rows[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per symbol bit, in the level-wise layout of Claude et al. (2015)."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(max(int(symbols.max()).bit_length(), 1))):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits = level.get(positions)
            symbols = symbols << 1 | bits
            positions = _descend(level, bits, positions)
        return symbols

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        node_starts = np.zeros_like(positions)
        for shift, level in self._levels:
            bits = symbols >> shift & 1 == 1
            node_starts = _descend(level, bits, node_starts)
            positions = _descend(level, bits, positions)
        return positions - node_starts


class FMIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with the suffix array sampled every ``sample_rate`` symbols."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._first_rows = lengths_to_offsets(np.bincount(symbols))
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase, using backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._first_rows[-1])
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != NO_SYMBOL))
            low[active] = self._step_back(symbols[active], low[active])
            high[active] = self._step_back(symbols[active], high[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            rows = self._step_back(self._transform.get(rows), rows)
            steps = steps + 1
        return positions

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._first_rows[symbols] + self._transform.rank(symbols, rows)


def _descend(level: BitVector, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(bits, level.zeros + ones, positions - ones)
