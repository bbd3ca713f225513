"""Benchmark passages in training documents.

An item counts as found where a document holds it within an edit budget.
Such a place shares a least number of character q-grams with the item, and
they lie near one diagonal of the two texts (the q-gram lemma). Shared
q-grams are counted in overlapping diagonal bands, and only bands with enough
of them are aligned. Texts are compared by their letters and digits, with
case folded and everything between words read as one space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import mix, text_slices
from skein.session import ship_package
from skein.sources.tables import read_table

GRAM = 12
EDITS = 0.05
#: Items are compared in blocks of about so many bytes.
BLOCK_BYTES = 16 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22

_SIGN = np.full(256, 32, dtype=np.uint8)
for _codes in (range(48, 58), range(97, 123), range(128, 256)):
    _SIGN[list(_codes)] = list(_codes)
_SIGN[65:91] = np.arange(97, 123)


def squeezed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as compared: (bytes, their places in ``data``, offsets)."""
    sign = _SIGN[data]
    keep = sign != 32
    keep[1:] |= sign[:-1] != 32
    begins = offsets[:-1][offsets[:-1] < len(data)]
    keep[begins] = sign[begins] != 32
    place = np.flatnonzero(keep)
    return sign[keep], place, np.searchsorted(place, offsets)


def gram_hashes(signs: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    n = max(0, len(signs) - GRAM + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM):
        hashes *= _RADIX
        hashes += signs[k:k + n]
    return hashes


class Items(NamedTuple):
    """Benchmark items with an index of their q-grams, sorted by hash."""

    ids: pa.Array
    signs: list[bytes]
    edits: np.ndarray
    least: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    table: np.ndarray


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _TABLE_BITS)


def index_items(ids: pa.Array, texts: list[str], edits: float) -> Items:
    """An item has a budget of ``edits`` times its length, or what its number of
    q-grams can still vouch for. Items shorter than a q-gram match nothing."""
    signs = []
    for _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        found, _, cuts = squeezed(data, offsets)
        signs += [found[a:b].tobytes().rstrip() for a, b in zip(cuts[:-1], cuts[1:])]
    sizes = np.array([len(s) for s in signs], dtype=np.int64)
    budget = np.maximum(0, np.minimum((sizes * edits).astype(np.int64), (sizes - 2 * GRAM) // GRAM))
    hashes = [gram_hashes(np.frombuffer(s, np.uint8)) for s in signs]
    at = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, np.int64)])
    item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    hashes = np.concatenate(hashes or [np.zeros(0, np.uint64)])
    order = np.argsort(hashes, kind="stable")
    table = np.zeros(1 << _TABLE_BITS, dtype=bool)
    table[_slot(hashes)] = True
    return Items(ids, signs, budget, sizes - GRAM + 1 - GRAM * budget, hashes[order], item[order], at[order], table)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """(edits, end in ``text``) of the best alignment of the whole item that
    stays between the diagonals ``low`` and ``high``."""
    shift = np.arange(high - low + 1)
    row = np.zeros(len(shift), dtype=np.int64)
    far = len(item) + len(text)
    for i, sign in enumerate(item):
        j = i + low + shift
        inside = (j >= 0) & (j < len(text))
        step = np.where(inside, row + (text[np.clip(j, 0, len(text) - 1)] != sign), far)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        np.minimum(step[:-1], np.where(j[:-1] >= -1, step[:-1], far), out=step[:-1])
        row = np.minimum.accumulate(step - shift) + shift
        row[(j < -1) | (j >= len(text))] = far
    best = int(np.argmin(row))
    return int(row[best]), len(item) + low + best


def find_items(items: Items, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of every place, in bytes of its text."""
    signs, place, cuts = squeezed(data, offsets)
    hashes = gram_hashes(signs)
    hit = np.flatnonzero(items.table[_slot(hashes)])
    low, high = np.searchsorted(items.hashes, hashes[hit], "left"), np.searchsorted(items.hashes, hashes[hit], "right")
    hit, low, count = hit[high > low], low[high > low], (high - low)[high > low]
    doc = np.searchsorted(cuts, hit, "right") - 1
    whole = hit + GRAM <= cuts[doc + 1]
    hit, low, count, doc = hit[whole], low[whole], count[whole], doc[whole]
    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    hit, doc, item = np.repeat(hit, count), np.repeat(doc, count), items.item[entry]
    diagonal = hit - cuts[doc] - items.at[entry]
    half = items.edits[item] + 1  # two bands, shifted by half, hold any run of diagonals within the budget
    band = np.concatenate((np.floor_divide(diagonal, 2 * half) * 2, np.floor_divide(diagonal + half, 2 * half) * 2 + 1))
    keys, shared = np.unique(np.stack((np.tile(doc, 2), np.tile(item, 2), band)), axis=1, return_counts=True)
    seen: set[tuple[int, int, int]] = set()
    for (d, i, b), n in zip(keys.T.tolist(), shared.tolist()):
        if n < items.least[i] or items.least[i] < 1:
            continue
        budget, own = int(items.edits[i]), np.frombuffer(items.signs[i], np.uint8)
        first = (b // 2) * 2 * (budget + 1) - (b % 2) * (budget + 1)
        text = signs[cuts[d]:cuts[d + 1]]
        start = max(0, first - budget)
        window = text[start:first + 2 * (budget + 1) + budget + len(own)]
        exact = window.tobytes().find(items.signs[i])
        if exact >= 0:
            edits, begin, end = 0, start + exact, start + exact + len(own)
        else:
            edits, end = align(own, window, first - budget - start, first + 3 * budget + 1 - start)
            if edits > budget:
                continue
            back = window[:end][::-1]
            begin = start + end - align(own[::-1], back, -budget, budget)[1]
            end += start
        if (d, i, begin) not in seen:
            seen.add((d, i, begin))
            at = place[cuts[d]:cuts[d + 1]] - offsets[d]
            yield d, i, int(at[begin]), int(at[end - 1]) + 1, edits


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, edits: float) -> Iterator[Items]:
    """The benchmark in blocks that a task can hold, however large it is."""
    items = benchmark.select(F.col(item_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        yield index_items(rows["id"].combine_chunks(), rows["text"].to_pylist(), edits)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", edits: float = EDITS) -> DataFrame:
    """Every place where a document holds a benchmark item: document id, item
    id, ``start`` and ``end`` (characters of the text) and ``edits``.

    Null and empty texts hold nothing; repeated rows are each reported.
    """
    ship_package(docs.sparkSession)
    own, other = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType
    schema = f"id {own}, item {other.simpleString()}, start long, end long, edits long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item_col, item_text_col, edits):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for at, data, offsets in text_slices(batch.column("text")):
                    for d, i, a, b, e in find_items(items, data, offsets):
                        text = data[offsets[d]:offsets[d + 1]].tobytes()
                        start = len(text[:a].decode(errors="ignore"))
                        rows.append((at + d, i, start, start + len(text[a:b].decode(errors="ignore")), e))
                if rows:
                    d, i, a, b, e = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(d)), items.ids.take(pa.array(i)), pa.array(a), pa.array(b), pa.array(e)],
                                                     ["id", "item", "start", "end", "edits"])
        found = found.union(texts.mapInArrow(run, schema))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col if item_col != id_col else "item"), "start", "end", "edits")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", edits: float = EDITS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    ship_package(docs.sparkSession)
    for items in _blocks(benchmark, item_col, item_text_col, edits):
        def run(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), dtype=bool)
                for at, data, offsets in text_slices(batch.column(text_col)):
                    clean[[at + d for d, *_ in find_items(items, data, offsets)]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
