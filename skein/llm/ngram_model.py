"""A word model with contexts of up to three words in compact tries, trained and
queried by Spark tasks.

Words are counted first and numbered, frequent ones from 0 on. Then each word
is sent once, with the word before it and the two after it, to the file of the
first two. A file is a trie: pairs of words, below them every word that
followed, and below those every word that came next. Each level has its counts.
What followed a context in training are the nodes below it, so its total is
its own count, and longer contexts need no names. Levels are Elias-Fano
sequences, whose unary half points from each node to those below. Files are
mapped into memory, so a scoring task holds little more than the texts it
scores, whatever the size of the model.

A text is its words and one end, which is also what comes before the first
word. A word's probability is its share after the three words before,
discounted, plus what the discount left over times its probability after two
of them, and so on down to its share in the corpus; unknown words share the
probability of one word seen a tenth of a time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skein.functions.paths import filesystem
from skein.llm.elias_fano import EliasFano
from skein.llm.words import cut_words, mix, text_slices
from skein.session import ship_package, work_dir
from skein.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)
#: Text bytes for each file of sequences, and for each file of words.
FILE_BYTES = 16 << 20
WORD_FILE_BYTES = 128 << 20
SLICE_BYTES = 8 << 20
CUT_BYTES = 1 << 20
#: Text bytes scored at once. Each time, the files they need are searched once.
SCORED_BYTES = 8 << 20
#: Sequences sorted at once.
COUNTED = 1 << 22
DISCOUNT = 0.75
ADDED = 0.1
#: Pairs keep 40 bits of their hash within a file, words 60, as base scores rest on their exact counts.
PAIR_SHIFT = np.uint64(24)
WORD_SHIFT = np.uint64(4)
_STEP = np.uint64(0x9FB21C651E98DF25)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words with ends, index of each text's first). Some texts are cut at a
    time, as cutting takes many times their size."""
    tokens, firsts, count, at = [], [], 0, 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CUT_BYTES, "right")) - 1)
        w = cut_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        tokens.append(np.insert(w.hashes, w.first[1:], END))
        firsts.append(w.first[:-1] + np.arange(to - at) + count)
        count, at = count + len(tokens[-1]), to
    return np.concatenate(tokens), np.concatenate(firsts)


def _file_of(hashes: np.ndarray, files: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) * np.uint64(files) >> np.uint64(32)


def _packed(values: np.ndarray) -> bytes:
    """Integers compressed byte by byte: all lowest bytes, then all second ones, and so on."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


def _merged(table: pa.Table, name: str, rising: bool = False) -> np.ndarray:
    values = [_unpacked(raw.as_py(), size) for raw, size in zip(table.column(name), table.column("size").to_pylist())]
    return np.concatenate([np.cumsum(v, dtype=np.uint64) for v in values] if rising else values)


def _rows(files: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each of ``count`` files that has values; ``files`` is sorted.
    The first column rises within a file and is kept as differences."""
    cut = np.searchsorted(files, np.arange(count + 1, dtype=np.uint64))
    held = [(f, a, b) for f, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if a < b]
    packed = [pa.array([_packed(v[a:b] if k else np.diff(v[a:b], prepend=np.uint64(0))) for _, a, b in held], pa.binary()) for k, v in enumerate(columns.values())]
    return pa.RecordBatch.from_arrays([pa.array([f for f, _, _ in held], pa.int32()), pa.array([b - a for _, a, b in held], pa.int64()), *packed], ["file", "size", *columns])


class Counts(NamedTuple):
    """Counts from one on. Most are one, so a bit tells which are more. Those
    have a byte each, and from 255 on stand apart. ``before`` counts the set
    bits before each 64."""

    more: np.ndarray
    before: np.ndarray
    small: np.ndarray
    at: np.ndarray
    large: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray) -> Counts:
        bits = np.zeros((len(counts) + 63) // 64 * 64, dtype=bool)
        bits[:len(counts)] = counts > 1
        more, counts = np.packbits(bits, bitorder="little").view(np.uint64), counts[counts > 1]
        before = np.concatenate(([0], np.cumsum(np.bitwise_count(more), dtype=np.int64))).astype(np.uint32)
        at = np.flatnonzero(counts >= 255)
        return cls(more, before, np.minimum(counts, 255).astype(np.uint8), at.astype(np.int64), counts[at].astype(np.int64))

    def get(self, index: np.ndarray) -> np.ndarray:
        """The count at each index, 0 where that is negative."""
        out = (index >= 0).astype(np.int64)
        there = np.flatnonzero(out)
        word, bit = index[there] >> 6, np.uint64(1) << (index[there] & 63).astype(np.uint64)
        more = np.flatnonzero(self.more[word] & bit)
        word, bit = word[more], bit[more]
        place = self.before[word] + np.bitwise_count(self.more[word] & (bit - np.uint64(1)))
        counts = self.small[place].astype(np.int64)
        high = np.flatnonzero(counts == 255)
        counts[high] = self.large[np.searchsorted(self.at, place[high])]
        out[there[more]] = counts
        return out


class Level(NamedTuple):
    """One mapped file. Files of single words have the ``total``, the number
    and the ``followers`` (different words after it) of each. Files of sequences
    have pairs of words as ``words``, with the next word as ``pairs`` and the
    one after that as ``ends``."""

    words: EliasFano
    pairs: EliasFano
    ends: EliasFano
    counts: tuple[Counts, Counts, Counts]
    total: np.ndarray
    number: np.ndarray
    followers: np.ndarray


_NONE = np.zeros(0, np.int64)
_CODES = ("words", "pairs", "ends")


def _save(folder: str, codes: Iterable[EliasFano], counts: Iterable[np.ndarray], total: np.ndarray = _NONE, number: np.ndarray = _NONE, followers: np.ndarray = _NONE) -> str:
    held = {"total": total.astype(np.int64), "number": number.astype(np.uint32), "followers": followers.astype(np.uint32)}
    for name, code, count in zip(_CODES, codes, counts):
        held |= {f"{name}_width": np.array([code.width]), f"{name}_low": code.low, f"{name}_upper": code.upper, f"{name}_zeros": code.zeros}
        held |= {f"{name}_{k}": v for k, v in Counts.build(count)._asdict().items()}
    path = f"{folder}/{uuid.uuid4().hex}.trie"
    store, name = filesystem(path)
    store.create_dir(filesystem(folder)[1])
    batch = pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(v).tobytes()], pa.large_binary()) for v in held.values()], list(held))
    with store.open_output_stream(name) as out, ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return path


def open_file(path: str) -> Level:
    """Map a file of the model, or read it where the store can't be mapped."""
    store, name = filesystem(path)
    source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
    batch = ipc.open_file(source).get_batch(0)

    def held(column: str, kind=np.int64) -> np.ndarray:
        _, ends, values = batch.column(column).buffers()
        first, last = np.frombuffer(ends, np.int64, 2)
        return np.frombuffer(values, kind, (last - first) // np.dtype(kind).itemsize) if last > first else np.zeros(0, kind)

    codes = [EliasFano(int(held(f"{c}_width")[0]), held(f"{c}_low", np.uint8), held(f"{c}_upper", np.uint64), held(f"{c}_zeros", np.uint32)) for c in _CODES]
    counts = tuple(Counts(held(f"{c}_more", np.uint64), held(f"{c}_before", np.uint32), held(f"{c}_small", np.uint8), held(f"{c}_at"), held(f"{c}_large")) for c in _CODES)
    return Level(*codes, counts, held("total"), held("number", np.uint32), held("followers", np.uint32))


class Vocabulary(NamedTuple):
    """The files of single words. A word's number is its rank by frequency in
    its file, times the number of files, plus its file."""

    paths: dict[int, str]
    files: int
    bits: int

    @classmethod
    def of(cls, listed: list[Row]) -> Vocabulary:
        files = next((r.files for r in listed), 1)
        return cls({r.file: r.path for r in listed}, files, (max((r.words for r in listed), default=0) * files).bit_length())

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, total and followers of sorted words. Unknown ones have the
        highest number, which no word has, and zeros."""
        number = np.full(len(words), (1 << self.bits) - 1, dtype=np.uint64)
        total, followers = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        cut = np.searchsorted(_file_of(words, self.files), np.arange(self.files + 1, dtype=np.uint64))
        for f, path in self.paths.items():
            if cut[f] == cut[f + 1]:
                continue
            level = open_file(path)
            place = level.words.find(words[cut[f]:cut[f + 1]] >> WORD_SHIFT)
            known, place = cut[f] + np.flatnonzero(place >= 0), place[place >= 0]
            number[known] = level.number[place].astype(np.uint64) * np.uint64(self.files) + np.uint64(f)
            total[known] = level.total[place]
            if len(level.followers):
                followers[known] = level.followers[place]
        return number, total, followers


def _sequences(words: np.ndarray, firsts: np.ndarray, end: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The word before each, the word, and the two after it. Around a text are ends."""
    lasts = np.append(firsts[1:], len(words)) - 1
    before, after = np.roll(words, 1), np.roll(words, -1)
    before[firsts] = after[lasts] = end
    beyond = np.roll(after, -1)
    beyond[lasts] = end
    return before, words, after, beyond


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + words)


def _pair_names(pairs: np.ndarray, files: int) -> np.ndarray:
    """What tells pairs apart within a file, in the order of their hashes."""
    return pairs * np.uint64(files) >> PAIR_SHIFT


def _count_words(files: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words, counts = np.unique(_tokens(data, offsets)[0], return_counts=True)
                yield _rows(_file_of(words, files), files, {"words": words >> WORD_SHIFT, "counts": counts})
    return run


def _write_words(folder: str):
    def run(table: pa.Table) -> pa.Table:
        words, place = np.unique(_merged(table, "words", rising=True), return_inverse=True)
        total = np.bincount(place, _merged(table, "counts")).astype(np.int64)
        number = np.empty(len(words), dtype=np.int64)
        number[np.argsort(-total, kind="stable")] = np.arange(len(words))
        path = _save(folder, [EliasFano.build(words), *[EliasFano.build(_NONE)] * 2], [_NONE] * 3, total, number)
        return pa.table({"file": table.column("file").slice(0, 1), "path": [path], "words": [len(words)], "tokens": [int(total.sum())]})
    return run


def _count_sequences(vocabulary: Vocabulary, files: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                tokens, firsts = _tokens(data, offsets)
                distinct, place = np.unique(tokens, return_inverse=True)
                number = vocabulary.find(distinct)[0]
                whole = _sequences(number[place], firsts, number[place[-1]])
                for a in range(0, len(tokens), COUNTED):
                    yield _counted([v[a:a + COUNTED] for v in whole], vocabulary.bits, files)
    return run


def _counted(sequence: list[np.ndarray], bits: int, files: int) -> pa.RecordBatch:
    """Different sequences with their counts, a row for each file of the model."""
    file = _file_of(_pair(*sequence[:2]), files)
    shift = np.uint64(bits)
    order = np.lexsort((sequence[2] << shift | sequence[3], sequence[0] << shift | sequence[1], file.astype(np.uint16) if files < 1 << 16 else file))
    file, sequence = file[order], [v[order] for v in sequence]
    new = np.ones(len(file), dtype=bool)
    new[1:] = np.logical_or.reduce([v[1:] != v[:-1] for v in sequence])
    heads = np.flatnonzero(new)
    columns = dict(zip(("before", "word", "after", "beyond"), (v[heads] for v in sequence)))
    return _rows(file[heads], files, columns | {"counts": np.diff(heads, append=len(file))})


def _write_sequences(folder: str, vocabulary: Vocabulary, files: int):
    """Merge the sequences of one file and write its levels. Returns a row for
    each file of words, with how many different words followed each of them here."""
    def run(table: pa.Table) -> pa.Table:
        shift, counts = np.uint64(vocabulary.bits), _merged(table, "counts")
        before = _merged(table, "before", rising=True)
        keys = _pair_names(_pair(before, _merged(table, "word")), files)
        levels, sums = [], []
        for deeper in ("after", "beyond", None):
            nodes, first, place = np.unique(keys, return_index=True, return_inverse=True)
            if not levels:
                before = before[first]
            levels.append(EliasFano.build(nodes, vocabulary.bits if levels else None))
            sums.append(np.bincount(place, counts))
            if deeper:
                keys = place.astype(np.uint64) << shift | _merged(table, deeper)
        path = _save(folder, levels, sums)
        words, followers = np.unique(before, return_counts=True)
        part = words % np.uint64(vocabulary.files)
        order = np.argsort(part, kind="stable")
        found = _rows(part[order], vocabulary.files, {"numbers": (words // np.uint64(vocabulary.files))[order], "followers": followers[order]})
        one = pa.table({"part": found.column("file"), "size": found.column("size"), "numbers": found.column("numbers"), "followers": found.column("followers")})
        n = one.num_rows
        return one.append_column("file", pa.array([table.column("file")[0].as_py()] * n, pa.int32())).append_column("path", pa.array([path] * n)) \
            .append_column("words", pa.array([len(sums[0])] * n)).append_column("tokens", pa.array([int(counts.sum())] * n, pa.int64()))
    return run


def _add_followers(folder: str, vocabulary: Vocabulary):
    """Write a file of words again, with the followers found in all files of sequences."""
    def run(table: pa.Table) -> pa.Table:
        file = table.column("part")[0].as_py()
        level = open_file(vocabulary.paths[file])
        followers = np.bincount(_merged(table, "numbers", rising=True).astype(np.int64), _merged(table, "followers"), len(level.number))[level.number]
        path = _save(folder, [level.words, level.pairs, level.ends], [_NONE] * 3, level.total, level.number, followers)
        return pa.table({"file": pa.array([file], pa.int32()), "path": [path], "words": [len(level.total)], "tokens": [int(level.total.sum())]})
    return run


def train(texts: DataFrame) -> DataFrame:
    """Count all of ``texts`` (column ``text``; nulls are empty) and write the
    model under the session's shared folder. Returns the list of its files:
    ``length`` of their contexts (1: single words, 2: pairs and longer ones),
    ``file`` (of ``files`` for each length), ``path``, ``words`` (number of
    single words or pairs), ``tokens``. Their number grows with the texts, so
    each stays small."""
    spark = texts.sparkSession
    ship_package(spark)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files, word_files = max(1, math.ceil(size / FILE_BYTES)), max(1, math.ceil(size / WORD_FILE_BYTES))
    root, texts, listed = work_dir(spark, "ngrams"), texts.select("text"), "file int, path string, words long, tokens long"
    texts.mapInArrow(_count_words(word_files), "file int, size long, words binary, counts binary") \
        .groupBy("file").applyInArrow(_write_words(f"{root}/files"), listed).withColumn("files", F.lit(word_files)).write.parquet(f"{root}/words")
    vocabulary = Vocabulary.of(spark.read.parquet(f"{root}/words").collect())
    texts.mapInArrow(_count_sequences(vocabulary, files), "file int, size long, before binary, word binary, after binary, beyond binary, counts binary") \
        .groupBy("file").applyInArrow(_write_sequences(f"{root}/files", vocabulary, files), "part int, size long, numbers binary, followers binary, " + listed) \
        .write.parquet(f"{root}/sequences")
    sequences = spark.read.parquet(f"{root}/sequences")
    words = sequences.groupBy("part").applyInArrow(_add_followers(f"{root}/files", vocabulary), listed)
    words.select(F.lit(1).alias("length"), "*", F.lit(word_files).alias("files")) \
        .union(sequences.select(F.lit(2), "file", "path", "words", "tokens", F.lit(files)).distinct()).write.parquet(f"{root}/list")
    return spark.read.parquet(f"{root}/list")


def _share(count: np.ndarray, followers: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The discounted share of a word after a context, and what the discount
    left over there: all of it after an unknown context."""
    whole = np.maximum(total, 1)
    return np.maximum(count - DISCOUNT, 0) / whole, np.where(total > 0, DISCOUNT * followers / whole, 1.0)


def _look_up(paths: dict[int, str], files: int, bits: int, sequence: tuple[np.ndarray, ...]) -> np.ndarray:
    """For each sequence of four words: counts of its first two, three and four
    words, and how many different words followed its first two and three."""
    pairs = _pair(*sequence[:2])
    order = np.argsort(pairs)
    pairs = pairs[order]
    found = np.zeros((5, len(order)), dtype=np.int64)
    cut = np.searchsorted(_file_of(pairs, files), np.arange(files + 1, dtype=np.uint64))
    for f, path in paths.items():
        at = order[cut[f]:cut[f + 1]]
        if not len(at):
            continue
        level = open_file(path)
        place = level.words.find(_pair_names(pairs[cut[f]:cut[f + 1]], files))
        found[0, at] = level.counts[0].get(place)
        for k, code in enumerate((level.pairs, level.ends), 1):
            at, place = at[place >= 0], place[place >= 0]
            place, found[k + 2, at] = code.search(place.astype(np.uint64) << np.uint64(bits) | sequence[k + 1][at])
            found[k, at] = level.counts[k].get(place)
    return found


def score(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs``: the id, ``n_tokens``, ``n_known`` (tokens
    that training had), ``train_tokens``, ``base_score`` (by the words' shares
    in the corpus alone) and ``score``, both log10 probabilities of the text.

    Null and empty texts are one end. With an empty model all words are
    unknown and have probability 1.
    """
    ship_package(docs.sparkSession)
    listed = model.collect()
    single = [r for r in listed if r.length == 1]
    vocabulary, paths = Vocabulary.of(single), {r.file: r.path for r in listed if r.length == 2}
    files = next((r.files for r in listed if r.length == 2), 1)
    known_tokens, known_words = sum(r.tokens for r in single), sum(r.words for r in single)
    norm = max(known_tokens + ADDED * (known_words + 1), ADDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, data, offsets in text_slices(batch.column("text"), SCORED_BYTES):
                tokens, firsts = _tokens(data, offsets)
                distinct, word = np.unique(tokens, return_inverse=True)
                number, total, followers = vocabulary.find(distinct)
                end = word[-1]
                before = np.roll(word, 1)
                before[firsts] = end
                pair, triple, four, after_pair, after_triple = _look_up(paths, files, vocabulary.bits, _sequences(number[word], firsts, number[end]))
                seen = total[word]
                base = (seen + ADDED) / norm
                share, left = _share(pair, followers[before], total[before])
                chance = share + left * base
                for k, counted in enumerate(((triple, after_pair, pair), (four, after_triple, triple)), 1):
                    longer = [np.roll(v, k) for v in _share(*counted)]  # the counts stand at an earlier word of the context
                    for new, shorter in zip(longer, (share, left)):
                        for place in range(k):  # no more words before: the longer context is the shorter one
                            here = firsts[np.diff(np.append(firsts, len(tokens))) > place] + place
                            new[here] = shorter[here]
                    share, left = longer
                    chance = share + left * chance
                sums = lambda v: np.add.reduceat(v, firsts)
                count = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(at, count), pa.array(np.diff(np.append(firsts, len(tokens)))), pa.array(sums((seen > 0).astype(np.int64))),
                    pa.array(np.full(count, known_tokens)), pa.array(sums(np.log10(base))), pa.array(sums(np.log10(chance)))],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
                at += count

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A tenth of all documents, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % 10 == 0


def language_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, train(docs.where(~held_out()))).withColumn("held_out", held_out()) \
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
