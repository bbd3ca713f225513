"""Elias-Fano coding of sorted integers, searched without decoding."""

from __future__ import annotations

import numpy as np

_AT_ONCE = 1 << 17


class EliasFano:
    """Distinct sorted integers below ``2 ** 63``. The low ``width`` bits of each
    are packed as they are, the rest is unary: one bit for each integer, and a
    zero where the upper part grows by one. That takes two to three bits an
    integer beside the low bits. ``zeros`` counts those before each word of 64
    unary bits; it is kept with them, so that opening a code reads none of it."""

    def __init__(self, width: int, low: np.ndarray, upper: np.ndarray, zeros: np.ndarray):
        self.width, self.low, self.upper, self.zeros = width, low, upper, zeros
        self._words = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))  # eight bytes from each byte on

    @classmethod
    def build(cls, values: np.ndarray, width: int | None = None) -> EliasFano:
        """Without ``width`` the code is as short as can be."""
        values = values.astype("<u8")
        n, most = max(1, len(values)), int(values[-1]) if len(values) else 0
        if width is None:
            width = min(56, max(0, (most // n).bit_length() - 1))
        low = [np.packbits(np.unpackbits(values[a:a + _AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")[:, :width], bitorder="little")
               for a in range(0, len(values), _AT_ONCE)]
        high = (values >> np.uint64(width)).astype(np.int64)
        bits = np.zeros((len(values) + (most >> width) + 2 + 63) // 64 * 64, dtype=np.uint8)
        bits[high + np.arange(len(values))] = 1
        upper = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(upper).astype(np.int64)))).astype(np.uint32)
        return cls(width, np.concatenate([*low, np.zeros(8, np.uint8)]), upper, zeros)

    def _after_zero(self, nth: np.ndarray) -> np.ndarray:
        """Position after the ``nth`` zero of the upper bits, from 1; 0 for none."""
        word = np.maximum(np.searchsorted(self.zeros, nth.astype(np.uint32), "left") - 1, 0)
        left, rest, at = (nth - self.zeros[word]), ~self.upper[word], word * 64
        for step in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(rest & np.uint64((1 << step) - 1))
            beyond = left > here
            left = left - here * beyond
            at += step * beyond
            rest >>= (step * beyond).astype(np.uint64)
        return np.where(nth == 0, 0, at + 1)

    def _low(self, index: np.ndarray) -> np.ndarray:
        place = index * self.width
        return self._words[place >> 3] >> (place & 7).astype(np.uint64) & np.uint64((1 << self.width) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, -1 where it is absent."""
        return self.search(values)[0]

    def search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each value, -1 where it is absent, and how many integers
        share its upper part."""
        out, near = np.full(len(values), -1, dtype=np.int64), np.zeros(len(values), dtype=np.int64)
        mask = np.uint64((1 << self.width) - 1)
        for a in range(0, len(values), _AT_ONCE):
            part = values[a:a + _AT_ONCE].astype(np.uint64)
            high, low = (part >> np.uint64(self.width)).astype(np.int64), part & mask
            open_ = np.flatnonzero(high < self.zeros[-1])
            begin, low = self._after_zero(high[open_]) - high[open_], low[open_]
            end = last = self._after_zero(high[open_] + 1) - high[open_] - 1
            near[a + open_] = last - begin
            while (search := np.flatnonzero(begin < end)).size:  # halve what is left of the integers with equal upper part
                middle = (begin[search] + end[search]) >> 1
                less = self._low(middle) < low[search]
                begin[search[less]] = middle[less] + 1
                end = end.copy() if end is last else end
                end[search[~less]] = middle[~less]
            inside = np.flatnonzero(begin < last)
            same = inside[self._low(begin[inside]) == low[inside]]
            out[a + open_[same]] = begin[same]
        return out, near
