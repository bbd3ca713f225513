"""Hard negatives: rows of another label that lie almost as near to an anchor
as its positives.

Candidate vectors are ordered by label, then along a Hilbert curve over their
most varied dimensions, and cut into Parquet blocks. The zone map of a block
holds its labels and the least and greatest value of every dimension. For an
anchor, interval arithmetic on a zone gives bounds of all scores in the block,
so a block is read only where it can still hold one of the best rows of a
wanted window. Results are exact: a bound skips a block, never a row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.paths import filesystem
from skein.llm.hilbert_shards import hilbert_index
from skein.session import ship_package, work_dir

BLOCK_ROWS = 4096
# Zone maps go to every task, so blocks grow with the table once the maps hold this many bytes.
ZONE_BYTES = 64 << 20
PACK_ANCHORS = 1 << 16
SLICE_ANCHORS = 512
CURVE_DIMENSIONS, CURVE_BITS = 8, 4
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
LOWEST = np.iinfo(np.int64).min


class Block(NamedTuple):
    """Rows of one block in the order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Best:
    """The best rows found so far for each wanted list: greatest score first,
    then smallest id. Rows must come with ids ascending within a block."""

    def __init__(self, lists: int, most: int):
        self.scores = np.full((lists, most), LOWEST, dtype=np.int64)
        self.ids = np.zeros((lists, most), dtype=np.int64)

    def add(self, at: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Offer the rows that ``fits`` marks to the lists ``at``."""
        fits = fits & (scores >= self.scores[at, -1:])
        some = np.flatnonzero(fits.any(axis=1))
        if not len(some):
            return
        at, left = at[some], np.where(fits[some], scores[some], LOWEST)
        most = self.scores.shape[1]
        new_scores, new_ids = [self.scores[at]], [self.ids[at]]
        row = np.arange(len(at))
        for _ in range(min(most, left.shape[1])):
            top = left.argmax(axis=1)  # of equal scores the first, which has the smallest id
            new_scores.append(left[row, top][:, None])
            new_ids.append(ids[top][:, None])
            left[row, top] = LOWEST
        all_scores, all_ids = np.hstack(new_scores), np.hstack(new_ids)
        order = np.lexsort((all_ids, -np.maximum(all_scores, LOWEST + 1)), axis=1)[:, :most]
        self.scores[at] = np.take_along_axis(all_scores, order, 1)
        self.ids[at] = np.take_along_axis(all_ids, order, 1)


class Zones:
    """Zone maps of all blocks, and the bounds they give."""

    def __init__(self, rows: list):
        self.paths = [r["path"] for r in rows]
        self.labels = np.array([(r["least_label"], r["greatest_label"]) for r in rows], dtype=np.int64).reshape(-1, 2)
        self.low = np.array([r["low"] for r in rows], dtype=np.float64)
        self.high = np.array([r["high"] for r in rows], dtype=np.float64)

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(least, greatest) score that each vector (row) can have in each
        block (column), widened by more than floating point can lose."""
        up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
        slack = 1e-12 * np.abs(vectors).astype(float) @ np.maximum(np.abs(self.low), np.abs(self.high)).T
        return up @ self.low.T + down @ self.high.T - slack, up @ self.high.T + down @ self.low.T + slack


def read_block(path: str) -> Block:
    store, name = filesystem(path)
    with store.open_input_file(name) as f:
        rows = pq.read_table(f)
    vectors = rows["vector"].combine_chunks()
    return Block(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1))


def scores_of(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers, in floating point where that is exact."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2 ** 53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def mine_pack(anchors: Block, zones: Zones, positives: int, negatives: int, least: int, most: int) -> dict[str, np.ndarray]:
    """The result rows of one pack of anchors. Blocks are read in the order of
    what they promise, so that the best rows come early and rule out others."""
    n = len(anchors.ids)
    low, high = zones.bounds(anchors.vectors)
    order = np.argsort(-high.max(axis=0), kind="stable")

    def blocks(wanted) -> Iterator[tuple[np.ndarray, Block, np.ndarray]]:
        """(anchors, block, scores) for every block that ``wanted`` asks for."""
        for b in order:
            at = np.flatnonzero(wanted(b))
            if len(at):
                block = read_block(zones.paths[b])
                for part in np.array_split(at, -(-len(at) // SLICE_ANCHORS)):
                    for a in range(0, len(block.ids), BLOCK_ROWS):
                        piece = Block(*[x[a:a + BLOCK_ROWS] for x in block])
                        yield part, piece, scores_of(anchors.vectors[part], piece.vectors)

    same = Best(n, positives)
    for at, block, scores in blocks(lambda b: (zones.labels[b, 0] <= anchors.labels) & (anchors.labels <= zones.labels[b, 1])
                                    & (high[:, b] >= same.scores[:, -1])):
        fits = (block.labels == anchors.labels[at, None]) & (block.ids != anchors.ids[at, None])
        same.add(at, scores, fits, block.ids)

    found = same.scores > LOWEST
    score = np.where(found, same.scores, -1)
    floor, ceiling = -(-score * least // 100), score * most // 100
    open_window = found & (floor <= ceiling)
    others = [Best(n, negatives) for _ in range(positives)]

    def may_hold(b: int) -> np.ndarray:
        worst = np.stack([o.scores[:, -1] for o in others], axis=1)
        return (open_window & (high[:, b, None] >= np.maximum(floor, worst)) & (low[:, b, None] <= ceiling)).any(axis=1)

    for at, block, scores in blocks(may_hold):
        other = block.labels != anchors.labels[at, None]
        for k, best in enumerate(others):
            use = open_window[at, k]
            within = other[use] & (scores[use] >= floor[at[use], k, None]) & (scores[use] <= ceiling[at[use], k, None])
            best.add(at[use], scores[use], within, block.ids)

    scores = np.stack([o.scores for o in others], axis=1)
    ids = np.stack([o.ids for o in others], axis=1)
    anchor, positive, rank = np.nonzero(scores > LOWEST)
    return {"anchor_id": anchors.ids[anchor], "positive_id": same.ids[anchor, positive], "rank": (rank + 1).astype(np.int32),
            "negative_id": ids[anchor, positive, rank], "positive_score": same.scores[anchor, positive],
            "negative_score": scores[anchor, positive, rank]}


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        vectors = batch.column("vector")
        if len(batch):
            yield Block(batch.column("id").to_numpy(), batch.column("label").to_numpy(),
                        vectors.flatten().to_numpy().reshape(len(batch), -1))


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) of the usable rows; a component x becomes
    floor(scale * x). Rows without an id, label or vector, and rows with a null
    or non-finite component, are left out"""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    # Beyond 2^28 a score of 64 dimensions could leave 64 bits.
    scaled = F.transform(vector_col, lambda x: F.greatest(F.lit(-2.0 ** 28), F.least(F.lit(2.0 ** 28), x.cast("double") * scale)))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0)
    return rows.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                     F.transform(scaled, lambda x: F.floor(x).cast("long")).alias("vector"))


def _spread(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(rows, dimensions of the curve, their means, their deviations)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks_of(batches):
            v = block.vectors.astype(float)
            yield pa.RecordBatch.from_pydict({"rows": [len(v)] * v.shape[1], "at": np.arange(v.shape[1]), "total": v.sum(0), "squares": (v * v).sum(0)})

    sums = vectors.mapInArrow(run, "rows long, at long, total double, squares double").groupBy("at") \
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.sum("squares").alias("squares")).orderBy("at").collect()
    if not sums:
        return 0, np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
    rows = np.array([s["rows"] for s in sums], dtype=float)
    mean = np.array([s["total"] for s in sums]) / rows
    deviation = np.sqrt(np.maximum(np.array([s["squares"] for s in sums]) / rows - mean ** 2, 0))
    widest = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    return int(rows[0]), widest, mean[widest], deviation[widest]


def write_blocks(vectors: DataFrame, folder: str) -> DataFrame:
    """Write the blocks under ``folder`` and return their zone maps.

    Each task writes files of its own and reports those it finished, so one
    that runs again leaves nothing half done in the list."""
    spark = vectors.sparkSession
    rows, dimensions, mean, deviation = _spread(vectors)
    step = np.where(deviation > 0, deviation, 1) * 4 / (1 << CURVE_BITS)

    @F.arrow_udf("long")
    def curve(vector: pa.Array) -> pa.Array:
        if not len(vector):
            return pa.array([], pa.int64())
        values = vector.flatten().to_numpy().reshape(len(vector), -1)[:, dimensions]
        cells = np.clip(np.floor((values - mean) / step) + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
        return pa.array(hilbert_index(cells.T.astype(np.int64), CURVE_BITS))

    placed = vectors.withColumn("curve", curve("vector") if rows else F.lit(0).cast("long"))
    size = len(vectors.select("vector").first()[0]) if rows else 1
    block_rows = max(BLOCK_ROWS, -(-rows * 16 * size // ZONE_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem(folder)
        store.create_dir(base)
        held: list[pa.RecordBatch] = []

        def flush(rows: pa.Table) -> pa.RecordBatch:
            path = f"block-{uuid.uuid4().hex}.parquet"
            rows = rows.sort_by("id")
            with store.open_output_stream(f"{base}/{path}") as out:
                pq.write_table(rows.select(["id", "label", "vector"]), out)
            block = next(_blocks_of(iter(rows.combine_chunks().to_batches())))
            return pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{path}"], "rows": [len(block.ids)], "least_label": [block.labels.min()], "greatest_label": [block.labels.max()],
                "low": [block.vectors.min(axis=0)], "high": [block.vectors.max(axis=0)]})

        for batch in batches:
            while sum(map(len, held)) + len(batch) >= block_rows:
                room = block_rows - sum(map(len, held))
                yield flush(pa.Table.from_batches([*held, batch.slice(0, room)]))
                held, batch = [], batch.slice(room)
            if len(batch):
                held.append(batch)
        if held:
            yield flush(pa.Table.from_batches(held))

    # Repeats of a row share all keys, so they meet in one task.
    ordered = placed.repartitionByRange(max(1, -(-rows // (8 * block_rows))), "label", "curve", "id", "vector") \
        .dropDuplicates(["label", "curve", "id", "vector"]).sortWithinPartitions("label", "curve", "id")
    ordered.mapInArrow(run, "path string, rows long, least_label long, greatest_label long, low array<long>, high array<long>") \
        .write.parquet(f"{folder}/zones")
    return spark.read.parquet(f"{folder}/zones")


def mine_hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                        scale: int = 256, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives of the rows that ``anchor`` marks, searched among all rows.

    A score is the inner product of two scaled vectors. The positives of an
    anchor are its best ``positives`` other rows of the same label. For each of
    them the best ``negatives`` rows of another label are returned whose score
    is from ``least`` to ``most`` percent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Equal scores go by smaller id. Labels and ids are whole numbers, and vectors
    have one length. See ``whole_vectors`` for rows that take no part; a row
    that is repeated whole counts once. An anchor without positives, or without
    a row in any window, returns nothing.
    """
    spark = rows.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "vector-blocks")
    zones = write_blocks(whole_vectors(rows, id_col, label_col, vector_col, scale), folder)
    maps = spark.sparkContext.broadcast(Zones(zones.collect()))  # ZONE_BYTES bounds it

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(_blocks_of(batches))
        for a in range(0, sum(len(b.ids) for b in held), PACK_ANCHORS):
            pack = Block(*[np.concatenate(part)[a:a + PACK_ANCHORS] for part in zip(*held)])
            yield pa.RecordBatch.from_pydict(mine_pack(pack, maps.value, positives, negatives, least, most))

    anchors = whole_vectors(rows.where(anchor), id_col, label_col, vector_col, scale).distinct()
    tasks = max(spark.sparkContext.defaultParallelism, -(-anchors.count() // PACK_ANCHORS))
    return anchors.repartition(tasks, "id").mapInArrow(run, RESULT)
