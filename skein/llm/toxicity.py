"""Toxicity scores from a weighted lexicon.

The lexicon holds words and word beginnings that toxic documents have far
more often than clean ones, learned from labelled documents. One Aho-Corasick
automaton finds all entries in a single pass over a text, after look-alike
letters and digits that stand for letters have been folded. Phrases in which
an entry is harmless are learned as well and take its matches back. The sum
of weights, relative to the length of the text, becomes a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.labelled import fit_logistic, labelled_sample
from skein.session import ship_package, work_dir
from skein.sources.tables import read_table

#: Cyrillic and Greek letters and digits by the Latin letters they pass for.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k", "м": "m", "т": "t",
               "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ι": "i", "κ": "k", "τ": "t", "υ": "u", "ν": "v",
               "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
_FOLD = str.maketrans(LOOK_ALIKES)
_WORD = re.compile(r"[^\W\d_]+")
SAMPLE = 20_000
LEXICON = 5_000
SHORTEST, LONGEST = 3, 8
SUPPORT = 8


class Lexicon(NamedTuple):
    """Entries by weight: ``word`` entries match whole words, ``begin`` entries
    the beginnings of words. ``harmless`` are pairs of neighbouring words."""

    word: dict[str, float]
    begin: dict[str, float]
    harmless: frozenset[str]


def fold(text: str) -> str:
    """Lower case, with look-alikes replaced."""
    return text.lower().translate(_FOLD)


class Matcher:
    """Sums up the entries of a lexicon in a text."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for entry in lexicon.word.keys() | lexicon.begin.keys():
            self.automaton.add_word(entry, entry)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[float, str, str]]:
        """(weight, phrase with the word before, phrase with the word after) of
        each word that has an entry, by its heaviest one."""
        if not len(self.automaton):
            return
        best: dict[int, float] = {}
        for end, entry in self.automaton.iter(text):
            start = end + 1 - len(entry)
            if start and text[start - 1].isalpha():
                continue
            weight = self.lexicon.begin.get(entry, 0.0)
            if end + 1 == len(text) or not text[end + 1].isalpha():
                weight = max(weight, self.lexicon.word.get(entry, 0.0))
            if weight > best.get(start, 0.0):
                best[start] = weight
        for start, weight in best.items():
            word = _WORD.match(text, start).group()
            after = _WORD.search(text, start + len(word), start + len(word) + 40)
            before = _WORD.findall(text, max(0, start - 40), start)
            yield weight, f"{before[-1] if before else ''} {word}", f"{word} {after.group() if after else ''}"

    def density(self, text: str) -> float:
        """Weight a word; a short text counts as one of 20 words more."""
        text = fold(text)
        total = sum(w for w, a, b in self.matches(text) if a not in self.lexicon.harmless and b not in self.lexicon.harmless)
        return total / (len(text) / 6 + 20)


def _entries(text: str) -> set[str]:
    """Words, ending in a space, and beginnings of words."""
    words = set(_WORD.findall(fold(text)))
    return {w + " " for w in words} | {w[:k] for w in words for k in range(SHORTEST, min(LONGEST, len(w)) + 1)}


def _counted(found) -> DataFrame:
    """Function for mapInArrow: in how many toxic and clean documents each of
    the strings that ``found(text)`` gives occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label].update(set(found(text)))
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({"entry": pa.array(keys, pa.string()), "toxic": pa.array([counts[1][k] for k in keys], pa.int64()),
                                          "clean": pa.array([counts[0][k] for k in keys], pa.int64())})
    return run


def _count(sample: DataFrame, found) -> DataFrame:
    return sample.select("text", "label").mapInArrow(_counted(found), "entry string, toxic long, clean long") \
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn from ``(text, label)`` rows, whose number the caller bounds.

    An entry needs ``SUPPORT`` toxic documents and log odds that are three
    standard errors above zero; the ``LEXICON`` best supported ones stay. A
    beginning is left out if one longer entry explains most of its documents.
    """
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    rows = _count(sample, _entries).where(F.col("toxic") >= SUPPORT).withColumn("weight", odds) \
        .where((F.col("weight") > 1.5) & (F.col("weight") > 3 * error)) \
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "entry").limit(LEXICON).collect()
    explained: dict[str, int] = {}
    word, begin = {}, {}
    for r in sorted(rows, key=lambda r: -len(r.entry)):
        if r.toxic <= 1.5 * explained.get(r.entry, 0):
            continue
        if r.entry.endswith(" "):
            word[r.entry[:-1]] = r.weight
        else:
            begin[r.entry] = r.weight
        for k in range(SHORTEST, len(r.entry)):
            explained[r.entry[:k]] = max(explained.get(r.entry[:k], 0), r.toxic)
    lexicon = Lexicon(word, begin, frozenset())

    def phrases(text: str) -> Iterator[str]:
        matcher = _matcher(lexicon)
        return (p for _, *both in matcher.matches(fold(text)) for p in both if not p.startswith(" ") and not p.endswith(" "))

    harmless = _count(sample, phrases).where((F.col("clean") >= 3) & (F.col("toxic") / toxic < F.col("clean") / clean)) \
        .orderBy(F.desc("clean"), "entry").limit(LEXICON).collect()
    return lexicon._replace(harmless=frozenset(r.entry for r in harmless))


_matchers: list[tuple[Lexicon, Matcher]] = []


def _matcher(lexicon: Lexicon) -> Matcher:
    """The matcher of the lexicon in use, built once in a Python worker."""
    if not _matchers or _matchers[0][0] != lexicon:
        _matchers[:] = [(lexicon, Matcher(lexicon))]
    return _matchers[0][1]


def toxicity_density(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id`` and other columns of ``docs`` with ``density`` for their ``text``;
    a null text has none."""
    names = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(lexicon)
        for batch in batches:
            density = [matcher.density(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(density, pa.float64())], [*names, "density"])

    return docs.mapInArrow(run, f"{schema}, density double")


def _feature(density):
    return math.log(1e-3) if density is None else np.log(np.asarray(density, float) + 1e-3)


def score_toxicity(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each document is toxic, as the labels of ``sample``
    (``text``, ``label``; of bounded size) use the word.

    Returns the id and ``score``, one row for each row of ``docs``. Empty and
    null texts get the score of a text without matches. Without labels of
    both kinds every score is the share of toxic labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_dir(spark, "toxicity")
    sample.write.parquet(path)
    sample = spark.read.parquet(path)
    lexicon = learn_lexicon(sample)
    known = toxicity_density(sample.select("text", "label"), lexicon).toArrow()
    a, b = (float(w) for w in np.append(fit_logistic(_feature(known["density"].to_numpy())[:, None], known["label"].to_numpy()), 0.0)[:2])
    scored = toxicity_density(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), lexicon)
    return scored.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-(a + b * F.log(F.col("density") + 1e-3))))).alias("score"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents. A quarter of the ids, by checksum, is held out
    from learning."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = labelled_sample(docs, labels, "toxic", SAMPLE, keep=~held_out)
    return score_toxicity(docs, sample).select("doc_id", held_out.alias("held_out"), "score",
                                               F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
