"""Counts, base scores and probabilities against plain Python."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skein.llm import ngram_model
from skein.llm.elias_fano import EliasFano
from skein.llm.ngram_model import Counts, held_out, open_file, score, train


@settings(deadline=None, max_examples=80)
@given(st.sets(st.integers(0, 5000) | st.integers(0, 2 ** 62), max_size=400), st.lists(st.integers(0, 6000), max_size=50))
def test_elias_fano_finds_what_is_there(values, others):
    values = sorted(values)
    code = EliasFano.build(np.array(values, dtype=np.uint64))
    assert code.find(np.array(values, dtype=np.uint64)).tolist() == list(range(len(values)))
    place = {v: i for i, v in enumerate(values)}
    assert code.find(np.array(others, dtype=np.uint64)).tolist() == [place.get(o, -1) for o in others]


def test_scores(spark):
    rng = random.Random(6)
    words = ["w%d" % (i * i) for i in range(40)]
    texts = []
    for i in range(300):
        at, text = rng.randrange(40), []
        for _ in range(rng.randrange(0, 30)):
            text.append(words[at].upper() if rng.random() < 0.2 else words[at])
            at = (at + 1) % 40 if rng.random() < 0.7 else rng.randrange(40)
        texts.append(" \n".join(text))
    texts += [None, "", "never seen words", texts[0]]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    got = {r.doc_id: r for r in score(docs, train(docs.where(~held_out()))).collect()}
    assert len(got) == len(rows)
    tokens = {i: (t or "").lower().split() + [None] for i, t, _ in rows}
    known = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    n, v = sum(known.values()), len(known)
    for i, t in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in known for w in t), n)
        assert math.isclose(r.base_score, sum(math.log10((known[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), rel_tol=1e-9)
    unseen = [r for i, r in got.items() if zlib.crc32(str(i).encode()) % 10 == 0]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)
    counts, total = Counter(), Counter()
    for i, t in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            for context, w in contexts(t):
                counts[context, w] += 1
                total[context] += 1
    left = Counter()
    for (context, _), count in counts.items():
        left[context] += 0.75 / total[context]
    assert 1 in counts.values()
    for i, t in tokens.items():
        want = 0.0
        for j, w in enumerate(t):
            p = (known[w] + 0.1) / (n + 0.1 * (v + 1))
            for context, _ in list(contexts(t))[3 * j:3 * j + 3]:
                if context in total:
                    p = max(counts[context, w] - 0.75, 0) / total[context] + left[context] * p
            want += math.log10(p)
        assert want - 0.01 * len(t) < got[i].score < want + 0.01 * len(t)


def contexts(tokens):
    """Each token after the one, two and three before it."""
    padded = [None] * 3 + tokens
    for j, w in enumerate(tokens):
        for k in (1, 2, 3):
            yield tuple(padded[j + 3 - k:j + 3]), w


def test_words_seen_once_after_each_other_count(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "d c b a"), (3, "b c a d")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score(docs, train(docs.where("doc_id = 1"))).collect()}
    assert got[1] > got[3] > got[2]


def test_empty_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(score(docs, train(docs.where("doc_id > 5"))).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert score(docs.where("doc_id > 5"), train(docs)).collect() == []


def test_files_are_opened_without_reading_them(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "d c b a")], "doc_id long, text string")
    for r in train(docs).collect():
        level = open_file(r.path)
        assert not level.words.zeros.flags.owndata and not level.pairs.zeros.flags.owndata
        assert len(level.total) == (r.words if r.length == 1 else 0)


def test_counts_of_any_size():
    rng = random.Random(3)
    counts = [rng.choice((1, 1, 1, 2, 254, 255, 256, 10 ** 10)) for _ in range(1000)]
    held = Counts.build(np.array(counts))
    assert held.get(np.arange(-1, 1000)).tolist() == [0, *counts]
    assert Counts.build(np.array(counts[:0], dtype=np.int64)).get(np.full(2, -1)).tolist() == [0, 0]


def test_many_files_score_like_one(spark, monkeypatch):
    rng = random.Random(8)
    docs = spark.createDataFrame([(i, " ".join("w%d" % rng.randrange(1, 2 + rng.randrange(300)) for _ in range(rng.randrange(40)))) for i in range(400)], "doc_id long, text string")
    one = sorted(score(docs, train(docs.where(~held_out()))).collect())
    monkeypatch.setattr(ngram_model, "FILE_BYTES", 5000)
    monkeypatch.setattr(ngram_model, "WORD_FILE_BYTES", 10000)
    model = train(docs.where(~held_out()))
    assert model.where("length = 1").count() > 2 and model.where("length = 2").count() > 5
    for a, b in zip(one, sorted(score(docs, model).collect()), strict=True):
        assert a[:4] == b[:4] and np.allclose(a[4:], b[4:], rtol=1e-12)


def test_model_is_small(spark):
    """Every sequence of up to four words is kept, in a few bytes."""
    rng = random.Random(9)
    texts = [" ".join("w%d" % int(1.0007 ** rng.randrange(14000)) for _ in range(1000)) for _ in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = train(docs).collect()
    assert sum(os.path.getsize(r.path.removeprefix("file:")) for r in model) < 14 * 200 * 1001
