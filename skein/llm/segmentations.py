"""Sampled subword segmentations, distinct for each text, and decoding.

A text is cut into vocabulary pieces in many ways; the scores of the pieces
make a lattice with a probability for each way. Gumbel top-k draws k of them
without replacement: every partial path carries the largest perturbed log
probability of the segmentations it leads to, and a best-first search over
the lattice completes paths in that order. The first one is an ordinary
sample, the others differ from all before them.
"""

from __future__ import annotations

import heapq
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import mix
from skein.session import ship_package
from skein.sources.tables import read_table

SPACE = "▁"
SLICE_CHARS = 100_000
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE, _EDGE = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)
_SLOTS = 20
#: Below so many places at once, plain steps are faster than array operations.
FEW = 12
#: Characters in a word from which that is worth it.
LONG = 400
#: Above the largest -log(-log(u)) for the numbers u drawn.
MOST_LUCK = 37.0
#: How far below the log sum at the start of a path edges are looked at first.
REACH = 60.0


class Lattice(NamedTuple):
    """Pieces in the distinct words of a run of texts. The edges from node ``i``
    are ``first[i]`` to ``first[i + 1]``, each with the node after it, its piece
    and its log probability among them; ``upto`` adds up the probabilities of
    all edges. Character ``c`` of the texts is node ``nodes[c]``, and text ``t``
    has the characters ``cuts[t]`` to ``cuts[t + 1]``."""

    first: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    odds: np.ndarray
    upto: np.ndarray
    nodes: np.ndarray
    cuts: np.ndarray


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers from each start on, as many as its length, one run after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Vocabulary:
    """The pieces of a SentencePiece model with their weights. A piece of merge
    rank r counts as the probability 1 / (r + 1), to the power ``smoothing``;
    a character that is no piece is spelled as bytes."""

    def __init__(self, path: str, smoothing: float):
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        names = [m.id_to_piece(i) for i in usable]
        self.longest = max(map(len, names), default=1)
        if self.longest > 255:
            raise ValueError("pieces of more than 255 characters")
        self.score = np.zeros(m.get_piece_size())
        self.score[usable] = [-smoothing * np.log1p(-m.get_score(i)) for i in usable]
        self.rare = float(self.score.min()) - smoothing
        self.hashes = np.zeros(m.get_piece_size(), dtype=np.uint64)
        # Pieces by slots of their hash; the second table takes what finds its slot in the first taken.
        self.tables = [np.full(1 << _SLOTS, -1, dtype=np.int32) for _ in range(2)]
        for i, name in zip(usable, names):
            h = 0
            for c in name:
                h = (h * int(_RADIX) + ord(c)) % (1 << 64)
            self.hashes[i] = h
            slots = [int(self._slots(self.hashes[i:i + 1], k)[0]) for k in range(2)]
            free = [k for k in range(2) if self.tables[k][slots[k]] < 0]
            if not free:
                raise ValueError(f"no slot for piece {name!r}")
            self.tables[free[0]][slots[free[0]]] = i

    @staticmethod
    def _slots(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes * np.uint64((0xD6E8FEB86659FD93, 0xA0761D6478BD642F)[table])) >> np.uint64(64 - _SLOTS)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions, pieces) of those hashes that are a piece's."""
        piece = self.tables[0][self._slots(hashes, 0)]
        at = np.flatnonzero(piece >= 0)
        piece, hashes = piece[at], hashes[at]
        other = np.flatnonzero(self.hashes[piece] != hashes)
        piece[other] = self.tables[1][self._slots(hashes[other], 1)]
        right = (piece >= 0) & (self.hashes[piece] == hashes)
        return at[right], piece[right]

    def lattice(self, texts: list[str]) -> Lattice:
        """All pieces in ``texts``. As in the model's training, none goes on into
        the next word; spaces belong to the word after them."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        cuts = np.concatenate(([0], np.cumsum([len(m) for m in marked])))
        signs = np.frombuffer("".join(marked).encode("utf-32-le"), dtype="<u4")
        n = len(signs)
        begins = signs == ord(SPACE)
        begins[1:] &= ~begins[:-1]
        begins[cuts[:-1][cuts[:-1] < n]] = True
        word = np.flatnonzero(begins)
        lengths = np.diff(np.append(word, n))

        # Each distinct word once.
        powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _RADIX))
        weighted = (signs.astype(np.uint64) + np.uint64(1)) * powers[_ranges(np.zeros_like(lengths), lengths)]
        hashes = np.add.reduceat(weighted, word) if n else weighted
        _, one, which = np.unique(mix(hashes ^ lengths.astype(np.uint64)), return_index=True, return_inverse=True)
        begin = np.cumsum(lengths[one]) - lengths[one]
        nodes = _ranges(begin[which], lengths)
        signs = signs[_ranges(word[one], lengths[one])]
        n = len(signs)
        left = np.repeat(begin + lengths[one], lengths[one]) - np.arange(n)  # characters to the end of the word

        found = []
        open_ = np.arange(n)
        hashes = np.zeros(n, dtype=np.uint64)
        for size in range(1, self.longest + 1):
            longer = left[open_] >= size
            open_, hashes = open_[longer], hashes[longer]
            if not len(open_):
                break
            hashes = hashes * _RADIX + signs[open_ + size - 1]
            hit, piece = self._find(hashes)
            at = open_[hit]
            if size == 1:
                single = np.zeros(n, dtype=bool)
                single[at] = True
                bare = np.flatnonzero(~single)
                at, piece = np.append(at, bare), np.append(piece, -signs[bare].astype(np.int32))
            found.append((at, np.full(len(at), size), piece))
        start, size, piece = (np.concatenate([f[k] for f in found]) for k in range(3)) if found else (np.zeros(0, np.int64),) * 3
        order = np.argsort(start, kind="stable")
        start, size, piece = start[order], size[order], piece[order]
        score, ends = np.where(piece >= 0, self.score[piece], self.rare), start + size
        first = np.searchsorted(start, np.arange(n + 1))

        # Log sums over all ways to cut the rest of a word, for all words at once from their ends.
        rest = np.zeros(n + 1)
        after = np.where(size == left[start], n, ends)
        order = np.argsort(left[start].astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        heads = np.flatnonzero(np.diff(start[order], prepend=-1))
        level = left[start[order[heads]]]
        borders = np.searchsorted(level, np.arange(1, int(left.max(initial=0)) + 2))
        levels = len(borders) - 1
        few = int(np.argmax(np.append(np.diff(borders) < FEW, True)))  # from there on only a few long words are left
        few = few if levels - few > LONG else levels
        heads = np.append(heads, len(order))
        for a, b in zip(borders[:few].tolist(), borders[1:few + 1].tolist()):
            edges, first_of = order[heads[a]:heads[b]], heads[a:b] - heads[a]
            ways = score[edges] + rest[after[edges]]
            most = np.maximum.reduceat(ways, first_of)
            rest[start[edges[first_of]]] = most + np.log(np.add.reduceat(np.exp(ways - np.repeat(most, np.diff(heads[a:b + 1]))), first_of))
        if few < levels:
            a = borders[few]
            edges, sums, turns = order[heads[a]:], rest.tolist(), (heads[a:] - heads[a]).tolist()
            scores, targets = score[edges].tolist(), after[edges].tolist()
            for at, i, j in zip(start[order[heads[a:-1]]].tolist(), turns, turns[1:]):
                ways = [scores[e] + sums[targets[e]] for e in range(i, j)]
                most = max(ways)
                sums[at] = most + math.log(sum([math.exp(w - most) for w in ways]))
            rest = np.array(sums)
        odds = score + rest[after] - rest[start]
        return Lattice(first, ends, piece, odds, np.cumsum(np.exp(odds)), nodes, cuts)

    def spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with characters that are no piece as the pieces of their bytes."""
        bare = np.flatnonzero(pieces < 0)
        if not len(bare):
            return pieces
        parts = np.split(pieces, bare)
        return np.concatenate([parts[0]] + [x for p in parts[1:] for x in (
            [self.model.piece_to_id(f"<0x{b:02X}>") for b in chr(-p[0]).encode()], p[1:])]).astype(np.int32)


@lru_cache(maxsize=1)
def vocabulary(path: str, smoothing: float) -> Vocabulary:
    """One vocabulary for all tasks of a Python worker."""
    return Vocabulary(path, smoothing)


class Sample(NamedTuple):
    """Pieces (characters to be spelled as bytes are negative), log probability,
    and the log of the probability to be among the samples drawn."""

    pieces: np.ndarray
    log_probability: float
    log_inclusion: float


def _uniform(seeds: np.ndarray, place: np.ndarray | int, turn: int, edge: np.ndarray | int = 0) -> np.ndarray:
    """A number between 0 and 1 that its arguments decide, whatever texts are drawn beside."""
    count = np.atleast_1d(place).astype(np.uint64) * _PLACE + np.atleast_1d(edge).astype(np.uint64) * _EDGE + np.uint64(turn * int(_RADIX) % (1 << 64))
    return ((mix(seeds + count) >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52


def sample_segmentations(cut: Lattice, samples: int, seeds: np.ndarray) -> list[list[Sample]]:
    """Up to ``samples`` distinct segmentations of each text of the lattice, in
    the order drawn, by one seed for each text. A text with fewer has all of
    them; an empty text has one, without pieces.

    An open path stands for all segmentations that begin with it, and its key
    is the largest of theirs. The path with the largest key is completed by a
    draw from the lattice. Each edge left aside on the way opens a path, with a
    key drawn below that of the completed one.
    """
    texts = len(seeds)
    queues = [[(k, 0, 0, -1)] for k in np.log(-np.log(_uniform(seeds, 0, 0))).tolist()]  # negative key, path left, edges kept of it, next edge
    keys: list[list[float]] = [[] for _ in range(texts)]
    paths: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = [[] for _ in range(texts)]  # edges, characters and log sums before each and at the end
    for turn in range(1, samples + 2):
        open_, heads, begin, done = [], [], [], []
        for t, queue in enumerate(queues):
            if not queue:
                continue
            key, parent, kept, edge = heapq.heappop(queue)
            keys[t].append(-key)
            if turn > samples:
                continue  # this one only tells how near it came
            open_.append(t)
            if edge < 0:
                heads.append(None)
                begin.append(cut.cuts[t])
                done.append(0.0)
            else:
                edges, chars, sums = paths[t][parent]
                heads.append((np.append(edges[:kept], edge), chars[:kept + 1], sums[:kept + 1]))
                begin.append(chars[kept] + cut.ends[edge] - cut.nodes[chars[kept]])
                done.append(sums[kept] + cut.odds[edge])
        if not open_:
            break

        # One way on from every character; following them from each beginning gives the paths.
        text, begin = np.array(open_), np.array(begin, dtype=np.int64)
        lengths = cut.cuts[text + 1] - begin
        chars, own = _ranges(begin, lengths), np.repeat(text, lengths)
        node, place = cut.nodes[chars], chars - cut.cuts[own]
        aim, edge, last = node + _uniform(seeds[own], place, turn), cut.first[node], cut.first[node + 1] - 1
        short = np.flatnonzero(edge < last)
        while len(short := short[cut.upto[edge[short]] <= aim[short]]):
            edge[short] += 1
            short = short[edge[short] < last[short]]
        sizes, here = (cut.ends[edge] - node).astype(np.uint8).tobytes(), 0
        passed = bytearray(len(sizes))
        while here < len(sizes):
            passed[here] = 1
            here += sizes[here]
        path = np.flatnonzero(np.frombuffer(passed, np.uint8))
        bounds = np.searchsorted(path, np.append(0, np.cumsum(lengths)))
        chars, own, node, place, edge = (x[path] for x in (chars, own, node, place, edge))
        total = np.append(0.0, np.cumsum(cut.odds[edge]))
        shift = np.array(done) - total[bounds[:-1]]
        before = total[:-1] + np.repeat(shift, np.diff(bounds))

        # Edges left aside open new paths. A key exceeds the log sum before its edge by less than
        # MOST_LUCK, so edges further on, where the sum is lower, can't come among those needed.
        need, reach = samples + 1 - turn, REACH
        latest = np.array([k[-1] if k else 0.0 for k in keys])
        while True:
            near = np.flatnonzero(before > np.repeat(np.array(done) - reach, np.diff(bounds)))
            fan = cut.first[node[near] + 1] - cut.first[node[near]]
            other = _ranges(cut.first[node[near]], fan)
            lost = np.flatnonzero(other != np.repeat(edge[near], fan))
            other, source = other[lost], np.repeat(near, fan)[lost]
            wait = -np.log(_uniform(seeds[own[source]], place[source], turn, other - cut.first[node[source]] + 1))
            found = np.logaddexp(-latest[own[source]], np.log(wait) - before[source] - cut.odds[other])
            limits = np.searchsorted(source, bounds)
            sure = np.add.reduceat(np.append(found < reach - MOST_LUCK - np.repeat(done, np.diff(limits)), False), limits[:-1]) * (np.diff(limits) > 0) >= need
            if len(near) == len(path) or np.all(sure | (np.diff(np.searchsorted(near, bounds)) == np.diff(bounds))):
                break
            reach *= 4
        for i, t in enumerate(open_):
            a, b, x, y = bounds[i], bounds[i + 1], limits[i], limits[i + 1]
            edges, nodes, sums = edge[a:b], np.append(chars[a:b], cut.cuts[t + 1]), np.append(before[a:b], total[b] + shift[i])
            kept = 0
            if heads[i]:
                kept = len(heads[i][0])
                edges, nodes, sums = (np.concatenate(pair) for pair in zip(heads[i], (edges, nodes, sums)))
            best = x + (np.argpartition(found[x:y], need)[:need] if need < y - x else np.arange(y - x))
            for v, k, e in zip(found[best].tolist(), (source[best] - a + kept).tolist(), other[best].tolist()):
                heapq.heappush(queues[t], (v, len(paths[t]), k, e))
            paths[t].append((edges, nodes, sums))
    out = []
    for drawn, key in zip(paths, keys):
        out.append([])
        for edges, _, sums in drawn:
            log_p = float(sums[-1])
            inclusion = math.log(-math.expm1(-math.exp(min(log_p - key[samples], 30.0))) + 1e-300) if len(key) > samples else 0.0
            out[-1].append(Sample(cut.pieces[edges], log_p, inclusion))
    return out


def row_seeds(keys: list, seed: int) -> np.ndarray:
    """A seed for each row's key."""
    return mix(np.array([zlib.crc32(f"{seed}/{k}".encode()) for k in keys], dtype=np.uint64) + _RADIX)


def segment(docs: DataFrame, path: str, samples: int = 2, smoothing: float = 1.0, seed: int = 0, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Up to ``samples`` distinct segmentations of each text, one a row.

    ``path`` names a SentencePiece model that executors can open. Returns the
    id, ``sample`` (from 1, in the order drawn), ``pieces`` (ids),
    ``log_probability`` and ``log_inclusion``, the log of the probability that
    this segmentation is among those drawn, by which estimates over samples
    are weighted. The row's id and ``seed`` decide the draw, so reruns and
    repeated rows agree. Null and empty texts have one sample without pieces.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary(path, smoothing)
        for batch in batches:
            sizes = np.cumsum(pc.utf8_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARS, "right")))
                ids = batch.column("id").slice(at, to - at)
                cut = model.lattice([t or "" for t in batch.column("text").slice(at, to - at).to_pylist()])
                drawn = sample_segmentations(cut, samples, row_seeds(ids.to_pylist(), seed))
                found = [s for d in drawn for s in d]
                pieces = [model.spelled(s.pieces) for s in found]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(np.repeat(np.arange(len(drawn)), [len(d) for d in drawn]))),
                    pa.array([n + 1 for d in drawn for n in range(len(d))], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pieces]))), pa.int32()),
                                             pa.array(np.concatenate(pieces), pa.int32())),
                    pa.array([s.log_probability for s in found]), pa.array([s.log_inclusion for s in found])],
                    ["id", "sample", "pieces", "log_probability", "log_inclusion"])
                at = to

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, sample int, pieces array<int>, log_probability double, log_inclusion double").withColumnRenamed("id", id_col)


def decode(segmented: DataFrame, path: str, pieces_col: str = "pieces") -> DataFrame:
    """``segmented`` with ``text``, joined from its piece ids."""
    ship_package(segmented.sparkSession)

    @F.pandas_udf("string")
    def text(pieces):
        model = vocabulary(path, 1.0).model
        return pieces.map(lambda ids: None if ids is None else model.decode(ids.tolist()))

    return segmented.withColumn("text", text(pieces_col))


def segment_documents(docs: DataFrame) -> DataFrame:
    """``segment`` with the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    return segment(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def segmentations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segment_documents(read_table(spark, tables_dir, "documents"))
