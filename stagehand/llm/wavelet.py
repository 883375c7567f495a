"""A wavelet matrix: a sequence of ids as bit planes that can be read, counted and searched in place."""

from __future__ import annotations

import numpy as np

WORD = 512  # bits between two stored ranks


class WaveletMatrix:
    """Bit planes from the highest bit down; each plane first lists the ids whose bit above was 0.

    ``planes`` holds the packed bits of all planes, ``zeros`` the number of 0 bits in each.
    Ranks are rebuilt on reading, one for every ``WORD`` bits.
    """

    def __init__(self, size: int, zeros: np.ndarray, planes: np.ndarray):
        self.size, self.zeros = size, zeros.astype(np.int64)
        self.planes = planes.reshape(len(zeros), -1) if len(zeros) else planes.reshape(0, 0)
        self._ranks: np.ndarray | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes = np.zeros(bits, np.int64), []
        for level in range(bits):
            bit = (ids >> (bits - 1 - level)).astype(np.uint8) & 1
            planes.append(np.packbits(bit, bitorder="little"))
            one = bit.view(bool)
            low = np.compress(~one, ids)
            zeros[level] = len(low)
            ids = np.concatenate([low, np.compress(one, ids)])
        return cls(int(ids.size), zeros, np.concatenate(planes))

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """The whole sequence, put back from the lowest plane up."""
        levels = len(self.zeros)
        out = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            one, before = self._bits(level), out
            out = np.empty_like(before)
            zeros = self.zeros[level]
            out[~one] = before[:zeros]
            out[one] = before[zeros:] | out.dtype.type(1 << (levels - 1 - level))
        return out.astype(np.uint32)

    def _ones(self, level: int, end: int) -> int:
        """1 bits of a plane before position ``end``."""
        if self._ranks is None:
            padded = np.zeros((len(self.planes), -(-self.planes.shape[1] // (WORD // 8)) * (WORD // 8)), np.uint8)
            padded[:, : self.planes.shape[1]] = self.planes
            sums = np.bitwise_count(padded).reshape(len(padded), -1, WORD // 8).sum(axis=2, dtype=np.int64)
            self._ranks = np.concatenate([np.zeros((len(padded), 1), np.int64), sums.cumsum(axis=1)], axis=1)
        word, rest = divmod(end, WORD)
        tail = self.planes[level, word * WORD // 8 : -(-end // 8)]
        bits = np.unpackbits(tail, bitorder="little")[:rest]
        return int(self._ranks[level, word]) + int(bits.sum())

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, at)
            bit = self._ones(level, at + 1) - ones
            value, at = value << 1 | bit, int(zeros) + ones if bit else at - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of a token before ``end`` lie below the last plane."""
        levels, lo, hi = len(self.zeros), 0, end
        if token < 0 or token >> levels:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, lo), self._ones(level, hi)
            lo, hi = (int(zeros) + a, int(zeros) + b) if token >> (levels - 1 - level) & 1 else (lo - a, hi - b)
        return lo, hi

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs, up to a position."""
        lo, hi = self._range(token, self.size if end is None else end)
        return hi - lo

    def positions(self, token: int) -> np.ndarray:
        """Every position of a token, found by following its copies up through the planes."""
        at = np.arange(*self._range(token, self.size))
        for level in reversed(range(len(self.zeros))):
            one = self._bits(level)
            bit = token >> (len(self.zeros) - 1 - level) & 1
            at = np.flatnonzero(one)[at - self.zeros[level]] if bit else np.flatnonzero(~one)[at]
        return np.sort(at)
