"""Stages of the corpus pipeline on rows whose ids don't tell them apart."""

import random
from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import keep_good, keep_one_of_each_group, numbered


def test_bad_rows_go_whatever_their_id(spark, scratch_dir):
    rng = random.Random(2)  # made-up texts
    good = lambda: " ".join("".join(rng.choice("abdeghlnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(60))
    bad = lambda: " ".join(str(rng.randrange(10 ** 6)) + "!!" for _ in range(60))
    rows = [(i, bad() if i % 3 == 0 else good()) for i in range(300)]
    spark.createDataFrame([(i, float(i % 3 > 0)) for i, _ in rows], "doc_id long, quality double").selectExpr(
        "doc_id", "cast(quality as int) quality").write.parquet(f"{scratch_dir}/labels.parquet")
    more = [(None, bad()), (None, good()), (500, bad()), (500, good()), (500, good())]
    docs = spark.createDataFrame([(i, t, f"s{n % 3}", "en", n) for n, (i, t) in enumerate(rows + more)],
                                 "doc_id long, text string, source string, lang string, row long")
    kept = keep_good(spark, docs, scratch_dir)
    assert kept.schema == docs.schema
    assert {r.row for r in kept.collect()} == {n for n, (_, t) in enumerate(rows + more) if "!" not in t}


def test_one_row_of_each_group_stays(spark):
    # made-up texts
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a)] * 50 + [(2, a + " more"), (None, a)] + [(None, b)] * 50 + [(None, c)] + [(1, d), (3, d), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (None, c), (1, d), (4, None)])


def test_numbered_copy_is_compressed_well(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, None), (1, "a b c")], "doc_id long, text string")
    rows = numbered(spark, docs)
    assert rows.select("row").distinct().count() == 3
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in rows.inputFiles()]
    assert {f.row_group(g).column(0).compression for f in files for g in range(f.num_row_groups)} == {"ZSTD"}
