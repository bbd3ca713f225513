"""Stretches of words that repeat periodically, such as looped output.

The words of a text are read through a dictionary of basic factors: for each
power of two, equal stretches of that many words share a number. Where a
stretch occurs again within twice its length, the occurrences form arithmetic
progressions, whose steps are the only possible periods. Each proposal is
extended both ways by comparing factor numbers, which takes as many steps as
there are powers of two, and equal results are merged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.words import Words, cut_words, text_slices
from skein.session import ship_package

LEAST_WORDS = 12
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Runs(NamedTuple):
    """Runs ordered by start, then period; positions count words of all texts
    of a slice."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _numbered(order: np.ndarray, new: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of each position, or 0 where its factor occurs once; positions
    of factors that recur, grouped; first position of each group)."""
    opens = np.append(new, True)
    recurs = ~(opens[:-1] & opens[1:])
    ranks = np.zeros(n, dtype=np.int32)
    ranks[order[recurs]] = np.cumsum(new)[recurs]
    return ranks, order[recurs], new[recurs]


def basic_factors(w: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each power of two, the numbered factors of that many words, as long
    as any recurs in its text. Factors of different texts are never equal."""
    n = len(w.hashes)
    text = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first))
    order = np.argsort(w.hashes, kind="stable")
    sorted_hashes, of_text = w.hashes[order], text[order]
    new = np.ones(n, dtype=bool)
    new[1:] = (sorted_hashes[1:] != sorted_hashes[:-1]) | (of_text[1:] != of_text[:-1])
    levels = [_numbered(order, new, n)]
    size = 1
    while len(levels[-1][1]):
        ranks = levels[-1][0]
        at = np.flatnonzero(ranks[:max(n - size, 0)])
        after = ranks[at + size]
        whole = (after > 0) & (text[at] == text[at + size])
        at, after = at[whole], after[whole]
        pairs = ranks[at].astype(np.int64) << 32 | after
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        new = np.ones(len(pairs), dtype=bool)
        new[1:] = pairs[1:] != pairs[:-1]
        levels.append(_numbered(at[order], new, n))
        size *= 2
    return levels[:-1]


def _proposals(places: np.ndarray, opens: np.ndarray, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) for recurrences within twice the factor's length: the
    step to the next occurrence, and to the first one after the arithmetic
    progression that begins here. Of a streak of equal steps, the first."""
    last = np.append(opens[1:], True)
    step = np.where(last, 0, np.append(places[1:], 0) - places)
    breaks = np.flatnonzero((step != np.append(step[1:], 0)) | last)
    here = np.arange(len(places))
    end = breaks[np.searchsorted(breaks, here)] + 1
    beyond = np.minimum(end + 1, len(places) - 1)
    group = np.cumsum(opens)
    past = np.where(~last & (end + 1 < len(places)) & (group[beyond] == group), places[beyond] - places, 0)

    near = np.zeros(n + 1, dtype=np.int64)
    near[places + 1] = np.where(step <= 2 * size, step, 0)
    first = np.flatnonzero((near[1:] > 0) & (near[1:] != near[:-1]))
    far = (past > 0) & (past <= 2 * size)
    return np.concatenate((first, places[far])), np.concatenate((near[first + 1], past[far]))


def find_runs(w: Words, least: int = LEAST_WORDS) -> Runs:
    """Every longest stretch of words in one text that equals itself moved by a
    period and holds at least two periods and ``least`` words, with its
    smallest period. Words are compared as 64-bit hashes."""
    n, levels = len(w.hashes), basic_factors(w)
    found = [_proposals(places, opens, 1 << k, n) for k, (_, places, opens) in enumerate(levels)]
    at = np.concatenate([f[0] for f in found] or [np.zeros(0, np.int64)])
    period = np.concatenate([f[1] for f in found] or [np.zeros(0, np.int64)])
    begin, end = at.copy(), at + period
    for k in range(len(levels) - 1, -1, -1):
        ranks, size = levels[k][0], 1 << k
        fits = end + size <= n
        a, b = ranks[np.where(fits, end - period, 0)], ranks[np.where(fits, end, 0)]
        end = np.where(fits & (a > 0) & (a == b), end + size, end)
        fits = begin >= size
        a, b = ranks[np.where(fits, begin - size, 0)], ranks[np.where(fits, begin - size + period, 0)]
        begin = np.where(fits & (a > 0) & (a == b), begin - size, begin)
    long = end - begin >= np.maximum(least, 2 * period)
    begin, end, period = begin[long], end[long], period[long]
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    new = np.ones(len(begin), dtype=bool)
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[new], end[new], period[new]
    order = np.lexsort((period, begin))
    return Runs(begin[order], (end - begin)[order], period[order])


def keep_first_periods(w: Words, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the texts without the words that lie in a run after
    its first period; the words left are joined by single spaces."""
    n = len(w.hashes)
    depth = np.zeros(n + 1, dtype=np.int64)
    np.add.at(depth, runs.start + runs.period, 1)
    np.add.at(depth, runs.start + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    # Every kept word but its text's first takes the byte before it as a space.
    text = np.searchsorted(w.first, kept, "right") - 1
    joined = np.zeros(len(kept), dtype=bool)
    joined[1:] = text[1:] == text[:-1]
    data = w.data.copy()
    data[w.start[kept[joined]] - 1] = 0x20
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[w.start[kept] - joined] += 1
    edge[w.end[kept]] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    return data[inside], np.concatenate(([0], np.cumsum(inside)))[w.offsets]


def _runs_of_texts(texts: pa.Array, least: int) -> pa.Array:
    parts = []
    for _, data, offsets in text_slices(texts):
        w = cut_words(data, offsets)
        runs = find_runs(w, least)
        left, ends = keep_first_periods(w, runs)
        text = np.searchsorted(w.first, runs.start, "right") - 1
        rows = pa.StructArray.from_arrays([runs.start - w.first[text], runs.length, runs.period], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32), rows)
        kept = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                     [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(left)]).cast(pa.string())
        parts.append(pa.StructArray.from_arrays([pa.array(np.diff(w.first)), lists, kept], ["n_words", "runs", "collapsed"]))
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                      ("collapsed", pa.string())])
    return pa.concat_arrays([p.cast(kind) for p in parts]) if parts else pa.array([], kind)


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the periodic runs of each text.

    Adds ``n_words``; ``runs``, an array of (start, length, period) in words,
    by start, then period; and ``collapsed``, the text's words joined by single
    spaces, without those that only repeat a run's first period. Runs may
    overlap. Null and empty texts have no words, no runs and an empty
    ``collapsed``. All rows and other columns stay; columns of the added names
    are replaced. A text is read whole by one task, whatever its length.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"struct<n_words:bigint,runs:{RUN_TYPE},collapsed:string>")
    def read(texts: pa.Array) -> pa.Array:
        return _runs_of_texts(texts, least)

    added = ["n_words", "runs", "collapsed"]
    rows = docs.withColumn("_runs", read(F.col(text_col)))
    return rows.select(*[c for c in docs.columns if c not in added], *[F.col(f"_runs.{c}").alias(c) for c in added])
