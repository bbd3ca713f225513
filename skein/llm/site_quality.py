"""Document quality by hierarchical empirical Bayes.

A classifier gives the evidence of each text. How good a site's documents are
on the whole is estimated from the evidence of all of them, and so is each
path of a site; both estimates shrink toward the level above, by as much as
the spread between sites says. A document is judged by its own evidence with
its path's estimate as prior, so a site with few documents is judged like any
other, and a good text on a poor site can still stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.labelled import fit_logistic, labelled_sample
from skein.llm.words import cut_words, text_slices
from skein.session import ship_package, work_dir
from skein.sources.tables import read_table

SAMPLE = 20_000
FEATURES = 12
#: Keep a document unless it is poor with a probability above 0.5.
LEAST = 0.5
_KINDS = [range(48, 58), range(65, 91), range(97, 123), range(128, 256), [10], [33, 46, 63, 44, 58, 59]]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row a text: length, shares of digits, capitals, small letters, other
    scripts, line ends, punctuation and other signs, mean word length, shares
    of distinct words, of words that are like the word before, and of words
    without a letter. Empty texts have zeros."""
    kind = np.full(256, len(_KINDS), dtype=np.int64)
    for k, codes in enumerate(_KINDS):
        kind[list(codes)] = k
    kind[[32, 9, 11, 12, 13]] = len(_KINDS) + 1
    rows = []
    for _, data, offsets in text_slices(texts):
        w = cut_words(data, offsets)
        n, words = np.diff(offsets), np.diff(w.first)
        size, count = np.maximum(n, 1), np.maximum(words, 1)
        sums = []
        for k in range(len(_KINDS) + 1):
            total = np.concatenate(([0], np.cumsum(kind[data] == k)))
            sums.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
        letters = np.concatenate(([0], np.cumsum((kind[data] >= 1) & (kind[data] <= 3))))
        bare = np.concatenate(([0], np.cumsum(letters[w.end] == letters[w.start])))
        same = np.concatenate(([0, 0], np.cumsum(w.hashes[1:] == w.hashes[:-1])))[:len(w.hashes) + 1]
        distinct = np.array([len(np.unique(w.hashes[a:b])) for a, b in zip(w.first[:-1], w.first[1:])])
        rows.append(np.column_stack([np.log1p(n), *sums, np.log1p((n - words) / count), distinct / count ** 0.9,
                                     (same[w.first[1:]] - same[np.minimum(w.first[:-1] + 1, w.first[1:])]) / count,
                                     (bare[w.first[1:]] - bare[w.first[:-1]]) / count]) * (words > 0)[:, None])
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES))


def _expanded(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features with their squares, both bounded."""
    z = np.clip((x - centre) / scale, -6, 6)
    return np.column_stack((z, z * z / 6))


def text_evidence(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Columns of ``docs`` but ``text``, with ``evidence``: the log odds that the
    text is good over the odds of the sample (``text``, ``label``; bounded)."""
    known = sample.toArrow().combine_chunks()
    y = known["label"].to_numpy().astype(float)
    x = text_features(known["text"])
    centre, scale = (x.mean(0), x.std(0) + 1e-6) if len(y) else (np.zeros(FEATURES), np.ones(FEATURES))
    if len(np.unique(y)) == 2:
        weights = fit_logistic(_expanded(x, centre, scale), y)
        weights[0] -= np.log(y.mean() / (1 - y.mean()))
    else:
        weights = np.zeros(2 * FEATURES + 1)
    names = [c for c in docs.columns if c != "text"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = _expanded(text_features(batch.column("text")), centre, scale)
            odds = np.clip(weights[0] + z @ weights[1:], -12, 12)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(odds)], [*names, "evidence"])

    return docs.mapInArrow(run, f"{schema}, evidence double")


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, above: str, name: str) -> DataFrame:
    """Shrink the mean of each group (``good`` of ``rows``) toward ``above``. The
    strength is a number of rows, from the spread that chance alone leaves
    unexplained, as one aggregate over all groups."""
    chance = F.col(above) * (1 - F.col(above)) / F.col("rows")
    spread = (F.col("good") / F.col("rows") - F.col(above)) ** 2
    r = groups.agg((F.sum(F.col("rows") * (spread - chance)) / F.sum("rows")).alias("between"),
                   F.avg(F.col(above) * (1 - F.col(above))).alias("within")).first()
    strength = 1e6 if not r.between or r.between <= 0 else min(1e6, max(1.0, r.within / r.between))
    return groups.withColumn(name, (F.col("good") + strength * F.col(above)) / (F.col("rows") + strength))


def score_quality(docs: DataFrame, sample: DataFrame, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each document is good, from its text, host and path.

    Returns the id, ``text_score`` (text alone), ``host_score`` and
    ``path_score`` (posterior means of the site) and ``score``, one row for
    each row of ``docs``. Null hosts and paths are groups of their own; null
    texts are empty. ``sample`` holds labelled texts (1 for good) and is of
    bounded size; without labels of both kinds all scores are equal.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = work_dir(spark, "quality")
    rate = sample.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                      F.coalesce(path.cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"))
    text_evidence(own, sample.select("text", "label")).write.parquet(f"{root}/evidence")
    own = spark.read.parquet(f"{root}/evidence") \
        .withColumn("text_score", 1 / (1 + F.exp(-(F.col("evidence") + float(np.log(rate / (1 - rate)))))))

    paths = own.groupBy("host", "path").agg(F.count("*").alias("rows"), F.sum("text_score").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("rows").alias("rows"), F.sum("good").alias("good"))
    mean = hosts.agg(F.sum("good") / F.sum("rows")).first()[0] or rate
    hosts = _shrunk(hosts.withColumn("all", F.lit(float(mean))), "all", "host_score").select("host", "host_score")
    paths = _shrunk(paths.join(hosts, "host"), "host_score", "path_score").select("host", "path", "host_score", "path_score")
    return own.join(paths, ["host", "path"]).select(
        F.col("id").alias(id_col), "text_score", "host_score", "path_score",
        (1 / (1 + F.exp(-(F.col("evidence") + _odds(F.col("path_score")))))).alias("score"))


def document_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``score_quality`` of a documents table, a source being a host and its
    languages the paths, with ``keep``. Labels belong to a ``doc_id``; the
    result names rows by ``id_col``, which may be another column."""
    sample = labelled_sample(docs, labels, "quality", SAMPLE)
    return score_quality(docs, sample, F.col("source"), F.col("lang"), id_col).withColumn("keep", F.col("score") >= LEAST)


def site_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    return document_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
