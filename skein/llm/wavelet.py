"""A wavelet matrix: one sequence of integers as bit-planes with ranks.

Plane ``k`` holds the ``k``-th highest bit of every value, after the values
have been parted stably by the bit of the plane above. Reading one value,
counting a value before a position and finding its occurrences all take one
step a plane, straight from the stored bits.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
_HEADER = struct.Struct("<4sBxxxq")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """``planes`` are packed bits, ``zeros`` the number of zeros in each, and
    ``ones`` the number of ones before each block of 512 bits."""

    def __init__(self, length: int, zeros: np.ndarray, ones: np.ndarray, planes: np.ndarray):
        self.length, self.zeros, self.ones, self.planes = length, zeros, ones, planes

    @classmethod
    def build(cls, values: np.ndarray, bits: int) -> WaveletMatrix:
        """Of unsigned integers below ``2 ** bits``."""
        n, blocks = len(values), -(-len(values) // BLOCK)
        planes = np.zeros((bits, blocks * BLOCK // 8), dtype=np.uint8)
        for k in range(bits):
            one = (values >> (bits - 1 - k) & 1).astype(bool)
            planes[k, :-(-n // 8)] = np.packbits(one, bitorder="little")
            values = np.concatenate((values[~one], values[one]))
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(bits, blocks, BLOCK // 64).sum(2, dtype=np.int64)
        ones = np.concatenate((np.zeros((bits, 1), np.int64), np.cumsum(counts, axis=1)), axis=1)
        return cls(n, n - ones[:, -1], ones.astype(np.uint32), planes)

    def to_bytes(self) -> bytes:
        return b"".join((_HEADER.pack(_MAGIC, len(self.planes), self.length), self.zeros.astype("<i8").tobytes(),
                         self.ones.astype("<u4").tobytes(), self.planes.tobytes()))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        magic, bits, n = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks, at = -(-n // BLOCK), _HEADER.size
        zeros = np.frombuffer(data, "<i8", bits, at)
        at += 8 * bits
        ones = np.frombuffer(data, "<u4", bits * (blocks + 1), at).reshape(bits, -1)
        at += 4 * bits * (blocks + 1)
        return cls(n, zeros, ones, np.frombuffer(data, np.uint8, bits * blocks * BLOCK // 8, at).reshape(bits, -1))

    def _rank(self, plane: int, at: int) -> int:
        """Ones before ``at`` in a plane."""
        block, rest = divmod(at, BLOCK)
        bits = self.planes[plane, block * BLOCK // 8:-(-at // 8)]
        if rest == 0:
            return int(self.ones[plane, block])
        tail = int.from_bytes(bits.tobytes(), "little") & ((1 << rest) - 1)
        return int(self.ones[plane, block]) + tail.bit_count()

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for k in range(len(self.planes)):
            bit = self.planes[k, at >> 3] >> (at & 7) & 1
            ones = self._rank(k, at)
            at = int(self.zeros[k]) + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last plane."""
        start = 0
        for k in range(len(self.planes)):
            a, b = self._rank(k, start), self._rank(k, end)
            one = value >> (len(self.planes) - 1 - k) & 1
            start, end = (int(self.zeros[k]) + a, int(self.zeros[k]) + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end``."""
        a, b = self._range(value, self.length if end is None else end)
        return b - a

    def _select(self, plane: int, nth: int, one: bool) -> int:
        """Position of the ``nth`` one or zero of a plane, from 0."""
        before = self.ones[plane].astype(np.int64)
        if not one:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.length) - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        bits = np.unpackbits(self.planes[plane, block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[nth - before[block]])

    def find(self, value: int, nth: int = 0) -> int:
        """Position of the ``nth`` occurrence of ``value``, from 0; -1 if there is none."""
        a, b = self._range(value, self.length)
        at = a + nth
        if not 0 <= nth < b - a:
            return -1
        for k in reversed(range(len(self.planes))):
            one = bool(value >> (len(self.planes) - 1 - k) & 1)
            at = self._select(k, at - int(self.zeros[k]) if one else at, one)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, plane by plane from the lowest."""
        out = np.zeros(self.length, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[k], count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(out)
            above[~one] = out[:self.zeros[k]]
            above[one] = out[self.zeros[k]:] | out.dtype.type(1 << (len(self.planes) - 1 - k))
            out = above
        return out
