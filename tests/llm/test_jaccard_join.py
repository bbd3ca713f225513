"""Near-duplicate groups against all pairs computed in plain Python."""

import random
import re

import pytest

from skein.llm.jaccard_join import similar_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def corpus():
    """Made-up words: edited copies of a few texts, a passage that many quote,
    and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(50)]
    rows = []
    for _ in range(6):
        base = [word() for _ in range(rng.choice((30, 120, 300)))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, len(base) // 25 + 1)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    for _ in range(40):
        rows.append(" ".join([word() for _ in range(rng.choice((8, 20, 60)))] + passage))
    rows += ["", None, " \n\t", "one", "ONE", "one two", "a b c d", "A  B\tc d", "a b c d e", rows[0], rows[0]]
    return [(i + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("region_shingles", [4_000_000, 2_000])
def test_matches_all_pairs(spark, region_shingles):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, point string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, region_shingles=region_shingles).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect()), key=str)
    assert got == [(4, 1, 4), (4, 1, 4), (None, 0, None), (None, 1, 4)]
