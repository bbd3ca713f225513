"""Common lines against a plain count over all documents."""

import random
import uuid

from pyspark.sql import functions as F

from skein.llm.line_runs import LineRuns, add_lines, current_runs, drop_common_lines

SPACES = " \t\n\x0b\x0c\r"


def new_store():
    name = f"lines_{uuid.uuid4().hex[:10]}"
    return LineRuns(name, name, 4)


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))


def plain_result(texts):
    """{id: (lines, lines dropped, text left)}; texts maps ids to texts."""
    holders = {}
    for i, t in texts.items():
        for k in {key(x) for x in (t or "").split("\n")}:
            holders.setdefault(k, set()).add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_batches_equal_a_plain_count(spark):
    rng = random.Random(5)
    pool = ["All rights reserved by É. Société", "ÀB" * 10, "É" * 19, "short", "", "x" * 20, " " + "y" * 19] + [f"line number {i} of the pool" for i in range(30)]
    texts = {}
    for i in range(400):
        lines = [rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(pool)) + rng.choice(["", "\r", "\x0b "]) for _ in range(rng.randrange(0, 9))]
        texts[i * 3 - 200] = "\n".join(lines + ["Every one of the documents ends so."])
    texts[5000], texts[5001] = None, ""
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("at", F.lit("a")).withColumn("kept", F.lit(0)).cache()
    store = new_store()
    for b in range(6):
        add_lines(rows.where(F.pmod(F.col("doc_id"), F.lit(6)) == b), store)
    assert [(a, b) for a, b, _ in current_runs(spark, store)] == [(0, 3), (4, 4), (5, 5)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in drop_common_lines(rows, store).collect()}
    assert got == plain_result(texts)


def test_a_later_batch_meets_the_known_lines(spark):
    line = "One licence line of all documents"
    store = new_store()
    add_lines(spark.createDataFrame([(1, line), (2, line)], "doc_id long, text string"), store)
    later = spark.createDataFrame([(3, "a\n" + line)], "doc_id long, text string")
    add_lines(later, store)
    assert [r.n_dropped for r in drop_common_lines(later, store).collect()] == [0]
    earlier = spark.createDataFrame([(1, line + "\nb")], "doc_id long, text string")
    assert [(r.n_dropped, r.kept) for r in drop_common_lines(earlier, store).collect()] == [(1, "b")]


def test_repeated_ids_and_missing_ids(spark):
    line = "This line is in all of the rows here"
    rows = [(1, line), (1, line), (1, "x\n" + line), (2, line), (None, line), (None, line), (3, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = new_store()
    add_lines(docs, store)
    got = sorted((r.doc_id or 0, r.n_dropped, r.kept) for r in drop_common_lines(docs, store).collect())
    assert got == [(0, 0, line), (0, 0, line), (1, 1, ""), (1, 1, ""), (1, 1, "x"), (2, 1, ""), (3, 0, line)]


def test_empty_table_and_empty_store(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    store = new_store()
    assert [r.n_dropped for r in drop_common_lines(spark.createDataFrame([(1, "x" * 30)], "doc_id long, text string"), store).collect()] == [0]
    add_lines(none, store)
    assert drop_common_lines(none, store).collect() == []
