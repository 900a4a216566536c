"""Multi-pattern search from Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).

A window as long as the shortest pattern slides over the text. Its trailing block of bytes
determines how far it can shift without missing a match. When the shift is zero, the block's hash
selects a bucket of patterns to compare with the text. The scan is vectorized: the text is split
into lanes with one window each, so a single NumPy operation advances all windows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

_LANE_BYTES = 256
_MAX_WINDOW_BYTES = 32
_PREFIX_BITS = 32
_MAX_TABLE_BITS = 25

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian 64-bit word that starts at each byte offset."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))


def _hash(words: np.ndarray, n_bytes: int, bits: int) -> np.ndarray:
    leading_bytes = words & np.uint64(256**n_bytes - 1)
    return (leading_bytes * _HASH_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)


class _PatternTables:
    """Shift table and hash buckets for patterns of similar length."""

    def __init__(self, patterns: Sequence[bytes], indices: list[int]):
        self.window = min(
            _MAX_WINDOW_BYTES, min(len(patterns[index]) for index in indices)
        )
        self.block = min(self.window, max(3, self.window // 4))
        self.bits = min((8 * len(indices) * self.window).bit_length(), _MAX_TABLE_BITS)
        prefixes = _sliding_uint64(
            b"".join(patterns[index][: self.window] for index in indices)
        )

        max_offset = self.window - self.block
        self.shifts = np.full(2**self.bits, max_offset + 1, np.uint8)
        for offset in range(max_offset + 1):
            self.shifts[
                _hash(prefixes[offset :: self.window], self.block, self.bits)
            ] = (max_offset - offset)

        keys = self._keys(prefixes, np.arange(len(indices)) * self.window)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = np.array(indices)[order]

    def _suffix_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash(words[starts + (self.window - self.block)], self.block, self.bits)

    def _keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys from the suffix hash (the bucket) and prefix hash (the order within it)."""
        prefix_hashes = _hash(words[starts], min(self.window, 8), _PREFIX_BITS)
        return self._suffix_hashes(words, starts) << _PREFIX_BITS | prefix_hashes

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the start offsets of the windows that the shift table cannot rule out."""
        n_starts = len(words) - self.window + 1
        starts = np.arange(0, n_starts, _LANE_BYTES)
        lane_ends = np.minimum(starts + _LANE_BYTES, n_starts)
        candidate_starts = [starts[:0]]
        while len(starts):
            shifts = self.shifts[self._suffix_hashes(words, starts)]
            candidate_starts.append(starts[shifts == 0])
            starts = starts + np.maximum(shifts, 1)
            in_lane = starts < lane_ends
            starts = starts[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_starts)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the offset and pattern index of each candidate match to verify."""
        starts = self._stops(words)
        keys = self._keys(words, starts)
        left = self.keys.searchsorted(keys)
        right = self.keys.searchsorted(keys, "right")
        for start, low, high in np.column_stack([starts, left, right])[
            left < right
        ].tolist():
            for index in self.numbers[low:high].tolist():
                yield start, index


class WuManber:
    """Finds all occurrences of multiple non-empty byte patterns, including overlapping matches.

    The shortest pattern limits the shift distance, so short patterns get separate tables.
    """

    def __init__(self, patterns: Sequence[bytes]):
        self.patterns = patterns
        by_length = defaultdict(list)
        for index, pattern in enumerate(patterns):
            by_length[min(len(pattern), _MAX_WINDOW_BYTES).bit_length()].append(index)
        self._tables = [
            _PatternTables(patterns, indices) for indices in by_length.values()
        ]

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield the offset and pattern index of each match, in no particular order."""
        words = _sliding_uint64(text)
        for tables in self._tables:
            for start, index in tables.candidates(words):
                if text.startswith(self.patterns[index], start):
                    yield start, index
