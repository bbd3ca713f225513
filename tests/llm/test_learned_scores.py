"""Toxicity and quality scores on made-up texts: held-out accuracy and odd rows."""

import random

from pyspark.sql import functions as F

from skein.llm.site_quality import score_quality
from skein.llm.toxicity import Lexicon, Matcher, score_toxicity

ODD = [(9001, None, None, None), (9002, "", "a", "x"), (9003, "!!", None, "x"), (9003, "!!", None, "x")]


def texts(bad, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        words = ["".join(rng.choice("abdeghlnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(15, 80))]
        label = int(i % 4 == 0)
        rows.append((i, bad(words, rng) if label else " ".join(words), label))
    return rows


def scored(spark, rows, score):
    docs = spark.createDataFrame([(i, t, "h%d" % (i % 5), "p") for i, t, _ in rows] + ODD, "doc_id long, text string, host string, score string")
    sample = spark.createDataFrame([(t, y) for i, t, y in rows if i % 8 < 5], "text string, label int")
    got = score(docs, sample).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    return {r.doc_id: r.score for r in got}


def test_insults_are_learned_and_found_in_disguise(spark):
    def insult(words, rng):
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(["idiot", "IDIOT,", "1d10t", "idіot", "morons", "moronic"])
        return " ".join(words)

    rows = texts(insult, 1)
    got = scored(spark, rows, score_toxicity)
    assert all((got[i] >= 0.3) == bool(y) for i, _, y in rows) and got[9001] == got[9002] < 0.3


def test_exceptions_take_matches_back():
    m = Matcher(Lexicon({"clown": 2.0}, {"stup": 3.0}, frozenset({"clown fish"})))
    assert m.density("a clown fish") == 0 < m.density("a clown") < m.density("a stupid clown")
    assert m.density("clowns unstupid") == 0 == m.density("")


def test_junk_is_told_from_prose(spark):
    rows = texts(lambda words, rng: " ".join(w.upper() + "###" for w in words), 2)
    got = scored(spark, [(i, t, 1 - y) for i, t, y in rows], lambda d, s: score_quality(d, s, F.col("host"), F.lit(None)))
    assert all((got[i] >= 0.5) == (not y) for i, _, y in rows)
