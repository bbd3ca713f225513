"""Token ids of a corpus as shard files that answer questions compressed.

Texts are encoded in ascending id order and written as one wavelet matrix per
file, beside the ids and token counts of its documents. A file can be read
whole, by document, or asked for single tokens, counts and occurrences.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.paths import filesystem
from skein.llm.wavelet import WaveletMatrix
from skein.llm.words import SLICE_BYTES, cut_words, text_slices
from skein.session import ship_package, work_dir
from skein.sources.tables import read_table

FILE_TOKENS = 8_000_000
KNOWN_WORDS = 1_000_000
_HEAD = struct.Struct("<4sIq")


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.
    For tokenizers that fold case, drop white space and never join words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.bits = max(1, (size - 1).bit_length())
        self.kind = np.uint16 if self.bits <= 16 else np.uint32
        self.known: dict[int, bytes] = {}
        self.bare: dict[str, bytes] = {}
        if self._ids(["Sample, sample"])[0] != self._word("sample") + self._ids([","])[0] + self._word("sample"):
            raise ValueError(f"{path} does not encode words apart from each other")

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word)], dtype=self.kind).tobytes()

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        known, bare, rest = self.known, self.bare, []
        if len(known) > KNOWN_WORDS:
            bare.clear()
        for h, word in zip(hashes, words):
            head = word.rstrip(",.")
            if head.isascii() and head.isalpha():
                lower, tail = head.lower(), word[len(head):]
                if lower not in bare:
                    bare[lower] = self._word(lower)
                if tail not in bare:
                    bare[tail] = self._ids([tail])[0]
                known[h] = bare[lower] + bare[tail]
            else:
                rest.append((h, word))
        if rest:
            known.update(zip([h for h, _ in rest], self._ids([w for _, w in rest])))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) of one slice of texts after
        another; a null is an empty text."""
        for _, data, offsets in text_slices(texts, 4 * SLICE_BYTES):
            w = cut_words(data, offsets)
            hashes, example, word = np.unique(w.hashes, return_index=True, return_inverse=True)
            hashes = hashes.tolist()
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = [i for i, h in enumerate(hashes) if h not in self.known]
            text = data.tobytes()
            self._learn([hashes[i] for i in new], [text[w.start[e]:w.end[e]].decode() for e in example[new].tolist()])
            ids = [self.known[h] for h in hashes]
            pool = np.frombuffer(b"".join(ids), self.kind)
            sizes = np.array([len(i) for i in ids], dtype=np.int64) // pool.itemsize
            starts, sizes = (np.cumsum(sizes) - sizes)[word], sizes[word]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            yield pool[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], np.diff(ends[w.first])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def pack(ids: list[int | None], counts: np.ndarray, tokens: np.ndarray, bits: int) -> bytes:
    """One file: documents' ids (null as absent), token counts, wavelet matrix."""
    has = np.array([i is not None for i in ids], dtype=np.uint8)
    return b"".join((_HEAD.pack(b"TOKW", 1, len(ids)), np.array([i or 0 for i in ids], "<i8").tobytes(), has.tobytes(),
                     counts.astype("<i8").tobytes(), WaveletMatrix.build(tokens, bits).to_bytes()))


def unpack(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """What ``pack`` stored."""
    magic, _, n = _HEAD.unpack_from(data)
    if magic != b"TOKW":
        raise ValueError("not a token file")
    at = _HEAD.size
    ids, has = np.frombuffer(data, "<i8", n, at), np.frombuffer(data, np.uint8, n, at + 8 * n)
    counts = np.frombuffer(data, "<i8", n, at + 9 * n)
    return [int(i) if h else None for i, h in zip(ids, has)], counts, WaveletMatrix.from_bytes(memoryview(data)[at + 17 * n:])


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every text of ``docs``, each followed by ``end_id``, and write the
    ids under ``folder``, which every executor must reach.

    Returns the list of files in id order: ``part``, ``number``, ``path``,
    ``documents``, ``tokens``. Null and empty texts have only their end.
    Rows with equal ids are ordered by text. A file is closed once it
    holds ``file_tokens``. An empty table writes no file.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        store, base = filesystem(folder)
        store.create_dir(base)
        ids: list[int | None] = []
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            path = f"part-{part:05}-{number:04}-{uuid.uuid4().hex}.tok"
            tokens = np.concatenate([t for t, _ in found])
            with store.open_output_stream(f"{base}/{path}") as out:
                out.write(pack(ids, np.concatenate([c for _, c in found]), tokens, encoder.bits))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [f"{folder}/{path}"], "documents": [len(ids)],
                                               "tokens": [len(tokens)]})

        for batch in batches:
            at = 0
            for tokens, counts in encoder.encode(batch.column("text")):
                ids += batch.column("id").slice(at, len(counts)).to_pylist()
                at += len(counts)
                found.append((np.insert(tokens, np.cumsum(counts), encoder.kind(end_id)), counts + 1))
                if sum(len(t) for t, _ in found) >= file_tokens:
                    yield flush()
                    ids, found, number = [], [], number + 1
        if ids:
            yield flush()

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    files = f"{folder}/files"
    ordered.mapInArrow(run, "part long, number long, path string, documents long, tokens long").write.parquet(files)
    return docs.sparkSession.read.parquet(files)


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the listed files: its id, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``tokens`` (ids as little-endian
    unsigned 32-bit integers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, name = filesystem(path)
                with store.open_input_stream(name) as f:
                    ids, counts, matrix = unpack(f.read())
                tokens = matrix.values()
                ends = np.cumsum(counts)
                for a in range(0, len(ids), 1000):
                    b = min(a + 1000, len(ids))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[a:b], pa.int64()), pa.array(before + ends[a:b] - counts[a:b]), pa.array(counts[a:b]),
                        pa.array([tokens[e - n:e].astype("<u4").tobytes() for e, n in zip(ends[a:b], counts[a:b])], pa.binary())],
                        ["id", "start", "n_tokens", "tokens"])

    before = F.sum("tokens").over(Window.orderBy("part", "number")) - F.col("tokens")  # one row for each file
    listed = files.select("path", before.alias("before"))
    return listed.repartition(max(1, files.count()), "path") \
        .mapInArrow(run, "id long, start long, n_tokens long, tokens binary").withColumnRenamed("id", id_col)


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded, written and read back, with a checksum of their ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, tables_dir, "documents"), work_dir(spark, "tokens"), path, end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
