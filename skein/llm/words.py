"""Words and shingles of whole Arrow batches, as 64-bit hashes.

Texts are lower-cased in A-Z only and cut at the bytes 0x20 and 0x09-0x0D.
Everything works on the UTF-8 bytes of a batch at once, so a task spends its
time in array operations and holds one slice of texts in memory. Equal words
have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 20

_RADIX = np.uint64(0x9E3779B97F4A7C15)
_RADIX_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False

_powers: dict[str, np.ndarray] = {}


def _power(radix: np.uint64, size: int, name: str) -> np.ndarray:
    """1, radix, radix^2, ... modulo 2^64; kept for the next batch."""
    known = _powers.get(name)
    if known is None or len(known) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), radix, dtype=np.uint64)
        steps[0] = 1
        known = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of consecutive texts: document ``i`` has words ``first[i]`` to
    ``first[i + 1]``; ``start`` and ``end`` are byte offsets in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of runs of texts holding about
    ``most`` bytes; a longer text is a run of its own. Nulls are empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def cut_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that ``offsets`` cuts out of ``data``."""
    inside = _IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _power(_RADIX, len(data), "up"), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power(_RADIX_INVERSE, len(data) + 1, "down")[start]
    return Words(mix(hashes ^ (end - start).astype(np.uint64)), first, start, end, data, offsets)


def shingle_sets(w: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text: (sorted hashes, first),
    text ``i`` having ``first[i]`` to ``first[i + 1]``. A text with fewer
    words has its whole word sequence as one shingle; one without words has
    none."""
    lengths = np.diff(w.first)
    n = len(w.hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        rolled[:n - k] = rolled[:n - k] * _STEP + w.hashes[k:]
    # hashes of one word after another, last word first; only whole windows inside one text stay
    counts = np.where(lengths >= size, lengths - size + 1, 0)
    keep = np.zeros(n + 1, dtype=np.int64)
    whole = np.flatnonzero(counts)
    np.add.at(keep, w.first[:-1][whole], 1)
    np.add.at(keep, w.first[:-1][whole] + counts[whole], -1)
    out = [mix(rolled[np.cumsum(keep[:-1]) > 0])]
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole_text = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = lengths[short] > k
            whole_text[has] = whole_text[has] * _STEP + w.hashes[w.first[short[has]] + k]
        whole_text = mix(whole_text + lengths[short].astype(np.uint64))
        merged = np.zeros(int(counts.sum()) + len(short), dtype=np.uint64)
        counts[short] = 1
        first = np.concatenate(([0], np.cumsum(counts)))
        is_short = np.zeros(len(merged), dtype=bool)
        is_short[first[short]] = True
        merged[is_short], merged[~is_short] = whole_text, out[0]
        out = [merged]
    else:
        first = np.concatenate(([0], np.cumsum(counts)))
    hashes = out[0]
    for a, b in zip(first[:-1], first[1:]):
        if b - a > 1:
            hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[first]
