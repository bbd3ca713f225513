"""Periodic runs against a plain search over all periods."""

import random

import numpy as np
import pyarrow as pa

from skein.llm.repeated_runs import collapse_runs, find_runs
from skein.llm.words import cut_words, text_slices


def plain_runs(words, least=12):
    """Every longest stretch for every period; the smallest period of equal ones."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                best.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in best.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looped(rng):
    """Words with loops inside loops, made up for the test."""
    letters = "abcdé"[:rng.choice([1, 2, 2, 3, 5])]
    words = [rng.choice(letters) for _ in range(rng.randrange(0, 12))]
    for _ in range(rng.randrange(0, 4)):
        a = rng.randrange(0, len(words) + 1)
        unit = words[a:a + rng.randrange(1, 14)]
        words = words[:a] + unit * rng.randrange(1, 5) + unit[:rng.randrange(0, 4)] + words[a:][:40]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    texts = [looped(rng) for _ in range(1500)]
    for least in (2, 12):
        at = 0
        for _, data, offsets in text_slices(pa.array([" ".join(t) for t in texts]), 4000):
            w = cut_words(data, offsets)
            runs = find_runs(w, least)
            text = np.searchsorted(w.first, runs.start, "right") - 1
            for i in range(len(offsets) - 1):
                mine = text == i
                got = list(zip((runs.start[mine] - w.first[i]).tolist(), runs.length[mine].tolist(), runs.period[mine].tolist()))
                assert got == plain_runs(texts[at], least), texts[at]
                at += 1
        assert at == len(texts)


def test_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [looped(rng) for _ in range(300)]
    spaced = ["\t ".join(t) + rng.choice(["", "\n"]) for t in texts] + [None, "", " \n", "ok " * 30000]
    texts += [[], [], [], ["ok"] * 30000]
    rows = [(i, t, "x") for i, t in enumerate(spaced)]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id]
        want = plain_runs(words) if len(words) < 1000 else [(0, 30000, 1)]
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), want)
        assert r.collapsed == plain_collapse(words, want) and r.text == spaced[r.doc_id]


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
