"""The curve, equal shards and skipped files."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from skein.llm.hilbert_shards import hilbert_index, write_shards


def test_curve_visits_every_cell_in_single_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(2 ** bits), repeat=dims))).T
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(2 ** (bits * dims)))
        path = cells[:, np.argsort(index)]
        assert (np.abs(np.diff(path, axis=1)).sum(0) == 1).all()


def test_shards_are_even_whole_and_gapless(spark, scratch_dir):
    rows = [(i, None if i % 50 == 0 else f"text {i}", None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 11}", i % 13, "x") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shard string").repartition(5)
    got = write_shards(docs, f"{scratch_dir}/out", ["source", "size", "doc_id"], shards=16)
    found = got.select("doc_id", "text", "shard", "slot", "curve").collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted((r[0], r[1]) for r in rows)
    by = {}
    for r in found:
        by.setdefault(r.shard, []).append(r)
    assert sorted(by) == list(range(16)) and {len(v) for v in by.values()} == {62, 63}
    last = (-1, -1)
    for k in range(16):
        order = sorted(by[k], key=lambda r: r.slot)
        assert [r.slot for r in order] == list(range(len(order)))
        for r in order:
            assert (r.curve, r.doc_id) > last
            last = (r.curve, r.doc_id)


def test_few_repeated_and_no_rows(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert write_shards(docs, f"{scratch_dir}/few", ["doc_id"]).count() == 3
    assert write_shards(docs.where("doc_id = 9"), f"{scratch_dir}/none", ["doc_id"]).count() == 0
