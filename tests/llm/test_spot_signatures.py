"""Spot signatures against a plain reading, and edited texts by hand."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from skein.llm.spot_signatures import ANCHORS, fingerprint_edits, length_partition, likeness, spot_sets


def chains(text):
    """Content words after each anchor and after the beginning."""
    words = text.lower().split()
    out = set()
    for i in range(len(words) + 1):
        if words and (i == 0 or words[i - 1] in ANCHORS) and i < len(words):
            chain = tuple([w for w in words[i:] if w not in ANCHORS][:2])
            if chain:
                out.add(chain)
    return out


def test_signatures_are_the_chains_after_anchors():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["the", "of", "Und", "cat", "dog", "sun", "sky", "sea"]) for _ in range(rng.randrange(0, 40))) for _ in range(300)]
    texts += ["", "the", "the of", "cat", "cat the", "the cat"]
    sets = spot_sets(pa.array(texts))
    want = [chains(t) for t in texts]
    assert [len(s) for s in sets] == [len(w) for w in want]
    for i in range(0, 300, 7):
        for j in range(1, 300, 11):
            a, b = want[i], want[j]
            assert likeness(sets[i], sets[j]) == (len(a & b) / len(a | b) if a | b else 1.0)


def test_sizes_rule_out_what_cannot_match():
    a, b = np.arange(100, dtype=np.uint32), np.arange(70, dtype=np.uint32)
    assert likeness(a, b, 0.8) == 0 and likeness(a, b, 0.7) == 0.7
    assert all(abs(length_partition(n) - length_partition(m)) <= 1 for n in range(1, 200) for m in range(-(-n * 8 // 10), n + 1))


def test_edited_texts_follow_the_id_order(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("the of sèa 😀ab ") for _ in range(rng.randrange(0, 90))) for _ in range(200)] + [None, "", "x"]
    rows = [(3 * i - 50, t, "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string").repartition(7)
    got = sorted(fingerprint_edits(docs).collect())
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for k, r in enumerate(got):
        text, after = texts[k] or "", texts[(k + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, new, following = spot_sets(pa.array([text, edited, after]))
        assert (r.near_edited, r.near_next) == (likeness(own, new), likeness(own, following))


def test_few_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "the cat"), (1, "the cat"), (None, "x"), (2, None)], "doc_id long, text string")
    got = sorted(fingerprint_edits(docs).collect())
    assert [r.doc_id for r in got] == [1, 1, 2] and got[0].fingerprint == got[1].fingerprint
    assert [r.near_next for r in fingerprint_edits(docs.where("doc_id = 2")).collect()] == [1.0]
    assert fingerprint_edits(docs.where("doc_id = 9")).collect() == []
