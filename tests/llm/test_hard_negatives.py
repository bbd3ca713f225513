"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from skein.llm import hard_negatives
from skein.llm.hard_negatives import mine_hard_negatives, whole_vectors, write_blocks, Zones

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


def plain_result(rows, step, positives=5, negatives=3):
    usable = {(i, l, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v, l, *_ in rows
              if i is not None and v and l is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, l, v in usable:
        if i % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in usable)
        for p, j, _ in [s for s in scored if s[2] == l and s[1] != i][:positives]:
            fits = [s for s in scored if s[2] != l and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits[:negatives])]
    return sorted(out)


def clustered(rng, n, size, clusters):
    """Vectors around a few centres, with ties and repeats, made up for the test."""
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(clusters)]
    rows = []
    for i in range(n):
        c = rng.randrange(clusters)
        v = [round(x + rng.gauss(0, 0.1), 1) for x in centres[c]]
        rows.append((i, v, rng.choice([c, c, 0]), "x", "y"))
    return rows


def test_equal_to_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 37)
    rng = random.Random(6)
    rows = clustered(rng, 900, 6, 5)
    rows += [(2000, None, 1, "", ""), (2001, [0.1] * 5 + [float("nan")], 1, "", ""), (2002, [0.1] * 5 + [None], 1, "", ""), (2005, [0.3] * 6, None, "", ""),
             (None, [0.3] * 6, 1, "", ""), (2010, [float("inf")] * 6, 1, "", ""), (2015, [0.0] * 6, 2, "", ""), rows[0], rows[0], rows[7]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in mine_hard_negatives(docs, F.col("vec_id") % 5 == 0).collect())
    assert got == plain_result(rows, 5) and len(got) > 500


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    rows = clustered(random.Random(7), 2000, 3, 12)
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "label", "embedding", 256)
    zones = write_blocks(vectors, f"{scratch_dir}/blocks")
    maps = Zones(zones.collect())
    assert sum(r.rows for r in zones.collect()) == 2000
    read = []
    monkeypatch.setattr(hard_negatives, "read_block", lambda path, f=hard_negatives.read_block: read.append(path) or f(path))
    one = next(hard_negatives._blocks_of(iter(vectors.where("id = 3").toArrow().to_batches())))
    hard_negatives.mine_pack(one, maps, 5, 3, 50, 95)
    assert 0 < len(read) < len(maps.paths)


def test_large_components_and_few_rows(spark):
    rows = [(0, [3e6, 1.0], 1, "", ""), (1, [2e6, 1.0], 1, "", ""), (2, [1.5e5, 1.0], 2, "", ""), (3, [9e5, -4.0], 2, "", "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.negative_id) for r in got] == [(1, 3)]
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.lit(True)).collect() == []
    assert mine_hard_negatives(spark.createDataFrame(rows[:1], SCHEMA), F.lit(True)).collect() == []
