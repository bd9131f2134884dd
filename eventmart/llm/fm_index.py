"""An FM-index over an integer sequence (Ferragina and Manzini, FOCS 2000).

Every operation is vectorised, so all phrases are searched and located in a single batch.
"""

import numpy as np

from eventmart.llm.arrays import lengths_to_offsets, ranges

END = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only `END`.

    Suffixes are first sorted by as many symbols as fit in a machine word. Prefix doubling is then
    applied only to the suffixes that are still tied.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys <<= bits_per_symbol
        keys |= padded[shift : shift + size]

    suffixes, ranks = np.empty((2, size), np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        suffixes[rows], ranks[tied] = tied, group_ranks
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = group_ranks[unresolved] * size + ranks[tied + prefix_len]
        prefix_len *= 2
    return suffixes


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        shifted = self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A balanced wavelet tree, with each level's nodes concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        height = max((alphabet - 1).bit_length(), 1)
        # A node's start offset is the count of symbols smaller than any in that node.
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=1 << height))
        self._levels = []
        for bit in reversed(range(height)):
            self._levels.append((1 << bit, BitVector((symbols & (1 << bit)) != 0)))
            if bit:
                nodes = (symbols >> bit).astype(np.min_scalar_type(alphabet >> bit))
                symbols = symbols[np.argsort(nodes, kind="stable")]

    def _descend(
        self, positions: np.ndarray, symbols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        path = np.zeros(positions.shape, np.int64)
        for mask, bits in self._levels:
            node_starts = self.smaller[path]
            go_right = (
                bits.at(node_starts + positions)
                if symbols is None
                else (symbols & mask) != 0
            )
            ones = bits.rank(node_starts + positions) - bits.rank(node_starts)
            positions = np.where(go_right, ones, positions - ones)
            path += go_right * mask
        return path, positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(positions, symbols)[1]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        return self._descend(positions, None)


class FmIndex:
    """A phrase search index over symbols in `[1, alphabet)` that does not store the original sequence."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample_every: int = 8):
        symbols = np.append(symbols, END).astype(np.min_scalar_type(alphabet))
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1], alphabet)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def _search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array range matching each phrase, using backward search."""
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        active = np.arange(len(phrases))
        for column in reversed(phrases.T):
            to_extend = active[column[active] != END]
            symbols = column[to_extend].astype(np.int64)
            ranks = self._preceding.rank(symbols, bounds[:, to_extend])
            bounds[:, to_extend] = self._preceding.smaller[symbols] + ranks
            active = active[bounds[0, active] < bounds[1, active]]
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Recover each suffix's position by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            symbols, ranks = self._preceding.access(rows[~is_sampled])
            rows = self._preceding.smaller[symbols] + ranks
            pending = pending[~is_sampled]
            positions[pending] += 1
        return positions

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every match. Phrases are rows padded with `END`."""
        starts, ends = self._search(phrases)
        phrase_idx = np.repeat(np.arange(len(phrases)), ends - starts)
        return phrase_idx, self._locate(ranges(starts, ends - starts))
