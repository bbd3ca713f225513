"""Sampled segmentations: distinct, as probable as stated, and decodable."""

import os
from collections import Counter

import numpy as np

from skein.llm import segmentations
from skein.llm.segmentations import decode, row_seeds, sample_segmentations, segment, vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_way(cut):
    """All segmentations of the one text of a lattice with their probabilities."""
    out = {}

    def walk(at, pieces, log_p):
        if at == cut.cuts[1]:
            out[tuple(pieces)] = log_p
            return
        for e in range(cut.first[at], cut.first[at + 1]):
            walk(cut.ends[e], [*pieces, cut.pieces[e]], log_p + cut.odds[e])

    walk(0, [], 0.0)
    return out


def test_draws_follow_the_lattice():
    cut = vocabulary(PATH, 1.0).lattice(["there"])
    ways = every_way(cut)
    names = [vocabulary(PATH, 1.0).model.id_to_piece(int(i)) for i in next(iter(ways))]
    assert len(ways) > 10 and "".join(names) == "▁there"
    assert abs(sum(np.exp(list(ways.values()))) - 1) < 1e-9
    first, pairs, n = Counter(), Counter(), 20_000
    for i in range(n):
        drawn = sample_segmentations(cut, 2, row_seeds([i], 0))[0]
        assert tuple(drawn[0].pieces) != tuple(drawn[1].pieces) and all(abs(ways[tuple(d.pieces)] - d.log_probability) < 1e-9 for d in drawn)
        first[tuple(drawn[0].pieces)] += 1
        pairs[tuple(tuple(d.pieces) for d in drawn)] += 1
    for way, log_p in ways.items():
        assert abs(first[way] / n - np.exp(log_p)) < 0.015
    for (a, b), count in pairs.most_common(5):  # the second as if the first were taken out
        p, q = np.exp(ways[a]), np.exp(ways[b])
        assert abs(count / n - p * q / (1 - p)) < 0.015


def test_all_ways_of_a_short_text_and_inclusion():
    cut = vocabulary(PATH, 1.0).lattice(["ab"])
    ways = every_way(cut)
    drawn = sample_segmentations(cut, 50, row_seeds([1], 0))[0]
    assert {tuple(d.pieces) for d in drawn} == set(ways) and all(d.log_inclusion == 0 for d in drawn)
    words = vocabulary(PATH, 1.0).lattice(["there is"])
    # summing 1 / inclusion over samples estimates the number of ways, weighted by probability it gives one
    total = [sum(np.exp(d.log_probability - d.log_inclusion) for d in sample_segmentations(words, 4, row_seeds([i], 0))[0])
             for i in range(2000)]
    assert abs(np.mean(total) - 1) < 0.05


def test_samples_depend_on_the_row_alone(monkeypatch):
    model, texts = vocabulary(PATH, 1.0), ["some words and more words", "", "x" * 900, "a", "more words " * 60]
    together = sample_segmentations(model.lattice(texts), 4, row_seeds(list(range(5)), 3))
    monkeypatch.setattr(segmentations, "REACH", 0.01)  # edges are looked at in several steps
    for i, (text, drawn) in enumerate(zip(texts, together)):
        alone = sample_segmentations(model.lattice([text]), 4, row_seeds([i], 3))[0]
        assert [d.pieces.tolist() for d in alone] == [d.pieces.tolist() for d in drawn]
        assert np.allclose([d[1:] for d in alone], [d[1:] for d in drawn], atol=1e-6)


def test_texts_come_back(spark):
    texts = ["Hello  world ", "", None, " a\nb\t\r\n", "日本語 é 😀 ́x", "   ", "word " * 4000, "x" * 3000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sample int").repartition(3)
    got = decode(segment(docs, PATH, samples=3), PATH).collect()
    assert {r.doc_id for r in got} == set(range(len(texts)))
    assert all(r.text == (texts[r.doc_id] or "") for r in got)
    assert len({(r.doc_id, tuple(r.pieces)) for r in got}) == len(got)
    again = segment(docs.repartition(2), PATH, samples=3).collect()
    assert sorted((r.doc_id, r.sample, r.pieces) for r in got) == sorted((r.doc_id, r.sample, r.pieces) for r in again)
