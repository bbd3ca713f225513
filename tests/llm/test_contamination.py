"""Benchmark passages, planted with edits, against a plain search."""

import random

import numpy as np

from skein.llm.contamination import align, benchmark_passages, without_benchmark


def best_infix(item, text):
    """Fewest edits that turn a part of ``text`` into ``item``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_banded_alignment_is_the_edit_distance():
    rng = random.Random(3)
    for _ in range(200):
        item = [rng.randrange(4) for _ in range(rng.randrange(1, 12))]
        text = [rng.randrange(4) for _ in range(rng.randrange(1, 15))]
        got, end = align(np.array(item), np.array(text), -15, 16)
        assert got == best_infix(item, text) and best_infix(item, text[:end]) == got


def test_finds_edited_passages_and_nothing_else(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghiklmno") for _ in range(rng.randrange(2, 9)))
    text = lambda n: [word() for _ in range(n)]
    items = [(i, " ".join(text(30))) for i in range(20)] + [(20, None), (21, "short"), (22, "")]
    rows, want = [], set()
    for d in range(120):
        words, i = text(rng.choice((0, 5, 200))), rng.randrange(20)
        passage = items[i][1].split()
        if d % 3 == 0:  # case, signs and a few letters differ
            passage = [w.upper() + "!!" if d % 2 else w for w in passage]
            passage[7] = passage[7][::-1][:3]
            passage[20] += "\n\n"
            want.add((d, i))
        elif d % 3 == 1:  # a third of the words stay: not the item any more
            passage = [w if k % 3 else word() for k, w in enumerate(passage)]
        else:
            passage = []
        rows.append((d, "é " + " ".join(words + passage + text(3)), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " !! ", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) + 1
    for r in got:
        found = dict((a, b) for a, b, _ in rows)[r.doc_id][r.start:r.end].lower().replace("!!", "").split()
        assert found[1:6] == items[r.item_id][1].split()[1:6] and found[-5:-1] == items[r.item_id][1].split()[-5:-1]
    left = without_benchmark(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r[0] for r in rows if r[0] not in {d for d, _ in want})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_passages(docs, none).collect() == [] and without_benchmark(docs, none).count() == 1
