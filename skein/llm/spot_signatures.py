"""Document fingerprints from the words that follow common words.

Running text is dense in common words ("the", "of", "und"), while menus,
lists and other boilerplate hold few. Each common word is an anchor, and the
chain of content words after it is one spot signature, so a fingerprint
describes what a text says and not its frame. The beginning of a text is an
anchor too, so that every text with a content word has a signature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import cut_words, mix, text_slices
from skein.session import ship_package
from skein.sources.tables import read_table

#: Common words of English, French, German and Spanish.
ANCHORS = ("a an and are as at be by for from in is it of on or that the this to was with "
           "au avec dans de des du en est et la le les par pour que qui sur un une "
           "auf das dem den der die ein eine im ist mit und von zu "
           "como con del el las lo los no para por se su y").split()
CHAIN = 2
_STEP = np.uint64(0x9FB21C651E98DF25)


def _anchor_hashes(anchors: list[str]) -> np.ndarray:
    data = pa.array([" ".join(sorted(set(anchors)))])
    return np.concatenate([cut_words(d, o).hashes for _, d, o in text_slices(data)])


def spot_sets(texts: pa.Array, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> list[np.ndarray]:
    """Sorted distinct 32-bit spot signatures of each text: ``chain`` content
    words after each anchor, with anchors in between skipped. At the end of a
    text a chain is as long as the words that are left."""
    common = _anchor_hashes(anchors)
    found: list[np.ndarray] = []
    for _, data, offsets in text_slices(texts):
        w = cut_words(data, offsets)
        anchor = np.isin(w.hashes, common)
        content = np.flatnonzero(~anchor)
        begins = w.first[:-1][np.diff(w.first) > 0]
        spots = np.union1d(np.flatnonzero(anchor) + 1, begins)
        doc = np.searchsorted(w.first, np.minimum(spots, len(w.hashes) - 1), "right") - 1 if len(spots) else spots
        # an anchor that ends its text has nothing after it
        inside = spots < w.first[1:][doc] if len(spots) else np.zeros(0, bool)
        before = np.searchsorted(w.first, spots - 1, "right") - 1 if len(spots) else spots
        inside &= (before == doc) | np.isin(spots, begins)
        spots, doc = spots[inside], doc[inside]
        at = np.searchsorted(content, spots)
        signature = np.zeros(len(spots), dtype=np.uint64)
        alive = np.zeros(len(spots), dtype=bool)
        padded = np.append(content, np.full(chain, len(w.hashes)))
        for k in range(chain):
            word = padded[at + k]
            has = word < w.first[1:][doc]
            signature[has] = signature[has] * _STEP + w.hashes[word[has]]
            alive |= has
        keys = mix(signature) >> np.uint64(32)
        cuts = np.searchsorted(doc, np.arange(len(offsets)))
        found += [np.unique(keys[a:b][alive[a:b]]).astype(np.uint32) for a, b in zip(cuts[:-1], cuts[1:])]
    return found


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, 0 if it is under ``least``. Sets
    whose sizes alone rule ``least`` out aren't compared; two empty ones are
    equal."""
    small, large = sorted((len(a), len(b)))
    if large == 0:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    value = common / (small + large - common)
    return value if value >= least else 0.0


def length_partition(size: int, least: float = 0.8) -> int:
    """Partition of a set size such that sets of a likeness of ``least`` or more
    are in the same partition or in neighbouring ones."""
    return int(np.log(max(size, 1)) / -np.log(least))


def _hex(keys: np.ndarray) -> str:
    return keys.astype(">u4").tobytes().hex()


def in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows dealt into runs of ascending ids, one after another in a partition:
    ``run``, ``last``, ``id``, ``text``. Each run ends with a copy of the row
    that follows it (``last``), the final one with the very first row."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / parts for i in range(parts)]
    cuts = docs.agg(F.percentile_approx(id_col, steps, 100 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    @F.pandas_udf("array<int>")
    def runs(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(cuts, ids, "right") - 1
        first = cuts[np.maximum(at, 0)] == ids
        return pd.Series([[a, (a - 1) % len(cuts)] if f else [a] for a, f in zip(at.tolist(), first.tolist())])

    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null") \
        .withColumn("runs", runs("id")).select(F.posexplode("runs").alias("last", "run"), "id", "text")
    return dealt.repartition(parts, "run").sortWithinPartitions("run", "last", "id", "text")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half is replaced.

    The copy loses its last ``n_chars // 2`` code points and ends with as many
    (or all) from the beginning of the next text by id; the last text is
    followed by the first. Returns the id, ``n_chars``, ``edited_sha256``,
    both fingerprints (hexadecimal, 8 digits a signature), their likeness
    ``near_edited``, the likeness ``near_next`` to the next text, and
    ``length_partition``. Null texts are empty, rows without an id are left
    out, and rows with equal ids follow each other by text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        closed = None
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for row in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if row[0] and row[1] == closed:
                        continue  # more rows share the id that follows the run
                    if held is not None:
                        rows.append((held[2], held[3], row[3]))
                    held = None if row[0] else row
                    closed = row[1] if row[0] else None
                if not rows:
                    continue
                ids, texts, nexts = zip(*rows)
                edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, nexts)]
                own = spot_sets(pa.array([*texts, nexts[-1]], pa.large_string()))
                new = spot_sets(pa.array(edited, pa.large_string()))
                after = [own[i + 1] if nexts[i] == texts[i + 1] else spot_sets(pa.array([nexts[i]]))[0] for i in range(len(ids) - 1)] + [own[-1]]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
                    "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                    "fingerprint": [_hex(a) for a in own[:-1]], "edited_fingerprint": [_hex(a) for a in new],
                    "near_edited": [likeness(a, b) for a, b in zip(own, new)],
                    "near_next": [likeness(a, b) for a, b in zip(own, after)],
                    "length_partition": pa.array([length_partition(len(a)) for a in own[:-1]], pa.int32())})

    return in_order(docs, id_col, text_col).select("last", "run", "id", "text").mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double, length_partition int").withColumnRenamed("id", id_col)


def fingerprints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
