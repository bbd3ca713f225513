"""Exact near-duplicate groups under the Jaccard distance of word shingles.

Documents are points of a metric space: the distance of two sets of shingles
is one minus their Jaccard similarity. The join works in narrowing regions:

1. Equal sets become one point.
2. A point can only have a neighbour if enough of its shingles also occur
   elsewhere. Shingles are counted over the whole corpus, and two neighbours
   always share one of their few rarest shingles; points that share one such
   shingle, directly or through others, form a region. Most documents drop
   out here, and passages that many documents quote bring none together.
3. A region too large for one task gets pivots. Each point moves to the
   Voronoi region of its nearest pivot, and a point near a border is
   replicated into every region that the triangle inequality leaves open.
   Points already joined through pivots are not compared with each other.
4. Within a task the same idea goes on in memory: a pivot's distances to all
   points are computed at once, and only points outside the largest group
   become pivots after it.

No step samples, caps or guesses: every link between different texts is
found or already implied by the group it would join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.components import connected_components
from skein.llm.words import cut_words, mix, shingle_sets, text_slices
from skein.session import ship_package, work_dir
from skein.sources.tables import read_table

BUCKET_SHINGLES = 3_000_000
REGION_SHINGLES = 4_000_000
# Points are gathered in as many parts as there are buckets, and at least so many.
LEAST_PARTS = 64
PIVOTS = 16
LOW_BITS = np.uint64((1 << 48) - 1)


def _points(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first index, shingles, cuts, set fingerprint) of each slice of texts."""
    for at, data, offsets in text_slices(texts):
        shingles, cuts = shingle_sets(cut_words(data, offsets), words)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))[cuts]
        yield at, shingles, cuts, mix((sums[1:] - sums[:-1]) ^ np.diff(cuts).astype(np.uint64)).view(np.int64)


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.diff(cuts), prints) for _, _, cuts, prints in _points(batch.column("text"), words)]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.concatenate([p[0] for p in parts]).astype(np.int64)),
                     pa.array(np.concatenate([p[1] for p in parts]))], ["id", "n", "point"])
    return run


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _postings(words: int, buckets: int):
    """Shingles of each distinct set, dealt out by hash. A row holds one bucket
    of a slice of texts: its points, their sizes and counts, and six bytes of
    each shingle, the bucket fixing the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for _, shingles, cuts, prints in _points(batch.column("text"), words):
                lengths = np.diff(cuts)
                fresh = np.zeros(len(prints), dtype=bool)
                for i in np.flatnonzero(lengths):
                    if prints[i] not in known:
                        known.add(prints[i])
                        fresh[i] = True
                keep = np.repeat(fresh, lengths)
                owner = np.repeat(np.arange(len(prints)), lengths)[keep]
                shingles = shingles[keep]
                bucket = ((shingles >> np.uint64(48)) % np.uint64(buckets)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                bucket, owner, shingles = bucket[order], owner[order], shingles[order]
                run_at = np.flatnonzero(np.concatenate(([True], (np.diff(bucket) != 0) | (np.diff(owner) != 0)))[:len(bucket)])
                counts = np.diff(np.append(run_at, len(bucket)))
                low = (shingles & LOW_BITS).view(np.uint8).reshape(-1, 8)[:, :6]
                at = np.searchsorted(bucket[run_at], np.arange(buckets + 1))
                ends = np.append(run_at, len(bucket))
                rows = [b for b in range(buckets) if at[b] < at[b + 1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows, pa.int32()),
                    pa.array([_binary(prints[owner[run_at[at[b]:at[b + 1]]]]) for b in rows], pa.binary()),
                    pa.array([_binary(lengths[owner[run_at[at[b]:at[b + 1]]]].astype(np.uint32)) for b in rows], pa.binary()),
                    pa.array([_binary(counts[at[b]:at[b + 1]].astype(np.uint32)) for b in rows], pa.binary()),
                    pa.array([_binary(low[ends[at[b]]:ends[at[b + 1]]]) for b in rows], pa.binary()),
                ], ["bucket", "points", "sizes", "counts", "low"])
    return run


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """The shingles of a bucket that several points have, with the number of
    those points. They are packed by the part that each point belongs to, so
    rows don't multiply with documents and buckets."""
    bucket = table.column("bucket")[0].as_py()
    points, first = np.unique(_joined(table.column("points"), np.int64), return_index=True)
    sizes, counts = _joined(table.column("sizes"), np.uint32), _joined(table.column("counts"), np.uint32)
    once = np.zeros(len(counts), dtype=bool)
    once[first] = True  # a set seen by several tasks counts once
    place = np.zeros(len(counts), dtype=np.int64)
    place[first] = np.arange(len(points))
    keep = np.repeat(once, counts)
    low = np.zeros((int(keep.sum()), 8), dtype=np.uint8)
    low[:, :6] = _joined(table.column("low"), np.uint8).reshape(-1, 6)[keep]
    keys = low.view(np.uint64).ravel() | np.uint64(bucket << 48)
    owner = np.repeat(place, counts * once).astype(np.uint32)
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    run = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[:len(keys)])
    length = np.diff(np.append(run, len(keys)))
    found = np.repeat(length, length)
    many = found > 1
    keys, owner, found = keys[many], owner[many], found[many].astype(np.uint32)
    part = (points.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((owner, part[owner]))
    keys, owner, found = keys[order], owner[order], found[order]
    run = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))[:len(owner)])
    held, ends = owner[run], np.append(run, len(owner))
    at = np.searchsorted(part[held], np.arange(parts + 1))
    rows = [p for p in range(parts) if at[p] < at[p + 1]]

    def packed(values: np.ndarray) -> pa.Array:
        return pa.array([_binary(values[at[p]:at[p + 1]]) for p in rows], pa.binary())

    return pa.table({
        "part": pa.array(rows, pa.int32()), "points": packed(points[held]), "sizes": packed(sizes[first][held]),
        "counts": packed(np.diff(ends).astype(np.uint32)),
        "keys": pa.array([_binary(keys[ends[at[p]]:ends[at[p + 1]]]) for p in rows], pa.binary()),
        "found": pa.array([_binary(found[ends[at[p]]:ends[at[p + 1]]]) for p in rows], pa.binary())})


def _rarest(table: pa.Table, percent: int) -> pa.Table:
    """For each point of a part that shares enough of its shingles to have a
    neighbour: all that it shares, and the rarest of them, one of which any
    neighbour has among its own. Shingles of one point alone come before them."""
    points, place = np.unique(_joined(table.column("points"), np.int64), return_inverse=True)
    sizes = np.zeros(len(points), dtype=np.int64)
    sizes[place] = _joined(table.column("sizes"), np.uint32)
    owner = np.repeat(place, _joined(table.column("counts"), np.uint32))
    keys, found = _joined(table.column("keys"), np.uint64), _joined(table.column("found"), np.uint32)
    shared = np.bincount(owner, minlength=len(points))
    crowded = 100 * shared >= percent * sizes
    keep = crowded[owner]
    keys, found, owner = keys[keep], found[keep], owner[keep]
    shared, sizes, points = shared[crowded], sizes[crowded], points[crowded]
    cuts = np.concatenate(([0], np.cumsum(shared)))
    most = shared - -(-sizes * percent // 100) + 1
    rare = (np.arange(len(keys)) - np.repeat(cuts[:-1], shared)) < np.repeat(most, shared)
    items = keys[np.lexsort((keys, owner))]
    return pa.table({
        "point": points, "n": sizes, "items": pa.array([_binary(items[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        "rare": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(most))).astype(np.int32),
                                         pa.array(keys[np.lexsort((keys, found, owner))][rare].view(np.int64)))})


def _overlaps(items: np.ndarray, starts: np.ndarray, holders: np.ndarray, points: int) -> np.ndarray:
    """How many of ``items`` each point has, from the list of holders by item."""
    a, length = starts[items], starts[items + 1] - starts[items]
    steps = np.ones(int(length.sum()), dtype=np.int64)
    borders = np.cumsum(length)[:-1]
    steps[0] = a[0]
    steps[borders] = a[1:] - (a[:-1] + length[:-1] - 1)
    return np.bincount(holders[np.cumsum(steps)], minlength=points)


def link_points(sizes: np.ndarray, items: list[np.ndarray], group: np.ndarray, percent: int) -> np.ndarray:
    """Group of each point of one region: the smallest index that links of at
    least ``percent`` similarity reach. Points with equal ``group`` are known
    to be linked; -1 stands for none."""
    count = len(items)
    lengths = np.array([len(x) for x in items])
    cuts = np.concatenate(([0], np.cumsum(lengths)))
    _, item = np.unique(np.concatenate(items), return_inverse=True)
    order = np.argsort(item, kind="stable")
    holders = np.repeat(np.arange(count), lengths)[order]
    starts = np.concatenate(([0], np.cumsum(np.bincount(item))))
    held = np.diff(starts)
    centre = np.add.reduceat(held[item], cuts[:-1]) / sizes  # high for a point that much of the region resembles
    label = np.arange(count)
    for g in np.unique(group[group >= 0]):
        label[group == g] = np.flatnonzero(group == g)[0]
    done = np.zeros(count, dtype=bool)
    while True:
        outside = ~done & (label != np.argmax(np.bincount(label, minlength=count)))
        if not outside.any():
            return label
        if not done.any():
            outside[:] = True
        pivot = int(np.argmax(np.where(outside, centre, -1.0)))
        common = _overlaps(item[cuts[pivot]:cuts[pivot + 1]], starts, holders, count)
        near = 100 * common >= percent * (sizes + sizes[pivot] - common)
        near[pivot] = done[pivot] = True
        joined = np.unique(label[near])
        label[np.isin(label, joined)] = joined[0]


def _link_region(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        point = table.column("point").to_numpy()
        point, first = np.unique(point, return_index=True)
        table = table.take(pa.array(first))
        label = link_points(table.column("n").to_numpy(), [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()],
                            table.column("settled").to_numpy().astype(np.int64), percent)
        return pa.table({"a": point, "b": point[label]})
    return run


def _to_pivots(percent: int):
    """Distances of each point to the pivots of its region: links, the nearest
    pivot, and the pivots whose regions may hold a neighbour."""
    slack = 2 * (1 - percent / 100) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, home, reach = [], [], []
            for n, items, pivots in zip(batch.column("n").to_pylist(), batch.column("items").to_pylist(), batch.column("pivots").to_pylist()):
                items = np.frombuffer(items, np.uint64)
                common = np.array([np.isin(items, np.frombuffer(p["items"], np.uint64), assume_unique=True).sum() for p in pivots])
                union = np.array([p["n"] for p in pivots]) + n - common
                names = np.array([p["point"] for p in pivots])
                away = 1 - common / union
                links.append(names[100 * common >= percent * union])
                home.append(names[np.argmin(away)])
                reach.append(names[away <= away.min() + slack])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("region", "point", "n", "items")]
                + [pa.array(links, pa.list_(pa.int64())), pa.array(home, pa.int64()), pa.array(reach, pa.list_(pa.int64()))],
                ["region", "point", "n", "items", "links", "home", "reach"])
    return run


def _split(large: DataFrame, percent: int, most: int) -> tuple[DataFrame, DataFrame]:
    """Cut regions (``region``, ``weight``, points) that are too large for one
    task: (links found, smaller regions that together hold every open pair)."""
    spark, root = large.sparkSession, work_dir(large.sparkSession, "regions")
    pivots = large.withColumn("draw", F.pmod(F.xxhash64("point"), F.col("members"))) \
        .where((F.col("draw") < PIVOTS) | (F.col("point") == F.col("region"))) \
        .groupBy("region").agg(F.collect_list(F.struct("point", "n", "items")).alias("pivots"))
    large.join(pivots, "region").select("region", "point", "n", "items", "pivots").mapInArrow(
        _to_pivots(percent), "region long, point long, n long, items binary, links array<long>, home long, reach array<long>") \
        .write.parquet(f"{root}/pivots")
    far = spark.read.parquet(f"{root}/pivots")
    links = far.select(F.col("point").alias("a"), F.explode("links").alias("b"))
    groups = connected_components(links)
    far = far.join(groups.withColumnRenamed("node", "point"), "point", "left")
    largest = far.where("component is not null").groupBy("region", "component").count() \
        .groupBy("region").agg(F.max_by("component", "count").alias("main"))
    far = far.join(largest, "region", "left").withColumn("open", ~F.coalesce(F.col("component") == F.col("main"), F.lit(False)))
    half = most // 2
    homed = far.groupBy("region", "home").agg(F.ceil(F.sum("n") / half).alias("chunks"))
    open_ = far.where("open").withColumn("home", F.explode("reach"))
    blocks = open_.groupBy("region", "home").agg(F.ceil(F.sum("n") / half).alias("blocks"))
    cut = homed.join(blocks, ["region", "home"])  # a region without open points has nothing left to compare

    def dealt(points: DataFrame, own: str, other: str, shape) -> DataFrame:
        mine = F.pmod(F.xxhash64(F.lit(own), "point"), F.col(own))
        return points.join(cut, ["region", "home"]) \
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))) \
            .select(F.xxhash64("region", "home", *shape(mine, F.col("other"))).alias("region"), "point", "n", "items",
                    F.when(F.col("open"), F.lit(-1)).otherwise(F.lit(0)).alias("settled"))

    small = dealt(far, "chunks", "blocks", lambda mine, other: (mine, other)).union(
        dealt(open_, "blocks", "chunks", lambda mine, other: (other, mine)))
    return links, small


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                   words: int = 5, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are linked by a
    Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set) and ``component_id`` (the smallest id that links reach, its own
    included). Texts that are null or hold no word have an empty set and are
    linked with nothing. Repeated rows and equal texts are linked. Other
    columns of ``docs`` are ignored; an empty table gives an empty result. A
    null id is kept and never names a group of others.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = work_dir(spark, "jaccard")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(_sizes(words), f"id {kind}, n long, point long").write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    buckets = min(65_536, max(1, math.ceil(total / BUCKET_SHINGLES)))

    parts = max(LEAST_PARTS, buckets)
    found = texts.mapInArrow(_postings(words, buckets), "bucket int, points binary, sizes binary, counts binary, low binary") \
        .groupBy("bucket").applyInArrow(lambda t: _shared(t, parts), "part int, points binary, sizes binary, counts binary, keys binary, found binary")
    found.groupBy("part").applyInArrow(lambda t: _rarest(t, percent), "point long, n long, items binary, rare array<long>") \
        .write.parquet(f"{root}/crowded")
    crowded = spark.read.parquet(f"{root}/crowded")

    cells = crowded.select("point", F.explode("rare").alias("cell"))
    leaders = cells.groupBy("cell").agg(F.min("point").alias("b"), F.max("point").alias("last")).where("b < last").select("cell", "b")
    regions = connected_components(cells.join(leaders, "cell").select(F.col("point").alias("a"), "b"))
    points = crowded.select("point", "n", "items").join(
        regions.select(F.col("node").alias("point"), F.col("component").alias("region")), "point")
    weights = points.groupBy("region").agg(F.sum("n").alias("weight"), F.count("*").alias("members"))
    points.join(weights, "region").write.parquet(f"{root}/regions")
    points = spark.read.parquet(f"{root}/regions")

    small = points.where(F.col("weight") <= region_shingles).select("region", "point", "n", "items", F.lit(-1).alias("settled"))
    large = points.where(F.col("weight") > region_shingles)
    links = None
    if not large.isEmpty():
        links, more = _split(large, percent, region_shingles)
        small = small.union(more)
    within = small.groupBy("region").applyInArrow(_link_region(percent), "a long, b long")
    groups = connected_components(within if links is None else within.union(links))

    named = sets.join(groups.select(F.col("node").alias("point"), "component"), "point", "left") \
        .withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "point")))
    least = named.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return named.join(least, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def similar_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.8."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
