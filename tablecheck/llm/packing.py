"""Packing of tokenized documents into training sequences of one length.

A document's ids, closed by an end id, are cut into full windows and a rest.
For the rests, patterns of up to three lengths that fill a window are
enumerated; non-negative least squares says how often to use each pattern so
that together they use up the histogram of rests. The counts are rounded down,
the patterns filled, and what is left is laid end to end and cut at the window.

Each task packs the documents that it reads, in pools of bounded size, so
nothing is shuffled and no task holds more than a pool.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.texts import pieces
from tablecheck.llm.tokens import word_tokenizer

#: Length classes per window in the histogram.
CLASSES = 64
#: Document rests packed together by one solution.
POOL = 8_000


@lru_cache(maxsize=1)
def patterns() -> np.ndarray:
    """Counts of each class (rows) in every pattern of up to three classes that fill a window."""
    found = [(CLASSES,)]
    found += [(a, CLASSES - a) for a in range(1, CLASSES // 2 + 1)]
    found += [(a, b, CLASSES - a - b) for a in range(1, CLASSES) for b in range(a, CLASSES) if CLASSES - a - b >= b]
    return np.stack([np.bincount(p, minlength=CLASSES + 1) for p in found], axis=1).astype(float)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that about minimises |a x - b|, by accelerated projected gradients."""
    x = last = np.zeros(a.shape[1])
    square, target, rate = a.T @ a, a.T @ b, 1 / np.linalg.norm(a, 2) ** 2
    for k in range(1, steps + 1):
        ahead = x + (k - 1) / (k + 2) * (x - last)
        x, last = np.maximum(0, ahead - rate * (square @ ahead - target)), x
    return x


def pattern_counts(histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern without running out of any length class."""
    a = patterns()
    counts = np.floor(non_negative_least_squares(a, histogram) + 1e-6).astype(int)
    for k in np.flatnonzero(a @ counts > histogram):  # rounding down rarely leaves a class overdrawn
        for j in np.flatnonzero((a[k] > 0) & (counts > 0)):
            over = (a[k] @ counts) - histogram[k]
            if over <= 0:
                break
            counts[j] -= min(counts[j], int(np.ceil(over / a[k, j])))
    return counts


class Packer:
    """Lays documents into numbered sequences; pieces are (document, start, length, sequence, offset)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.next = window, first_sequence
        self.rests: list[tuple[int, int, int]] = []

    def add(self, document: int, size: int) -> Iterator[tuple]:
        full = size - size % self.window
        for start in range(0, full, self.window):
            yield document, start, self.window, self.next, 0
            self.next += 1
        if size > full:
            self.rests.append((document, full, size - full))

    def pack(self) -> Iterator[tuple]:
        """Place all rests. The last tokens go to sequences whose lengths are powers of two."""
        unit = self.window / CLASSES
        classes: list[list] = [[] for _ in range(CLASSES + 1)]
        for rest in self.rests:
            classes[int(rest[2] // unit)].append(rest)
        histogram = np.array([0, *map(len, classes[1:])])
        left: list[tuple[int, int, int]] = []
        a = patterns()
        for j, count in enumerate(pattern_counts(histogram)):
            parts = np.repeat(np.arange(CLASSES + 1), a[:, j].astype(int))[::-1]
            for _ in range(count):
                left += yield from self._fill([classes[c].pop() for c in parts], self.window)
        left += chain_classes(classes)
        total, sizes = sum(p[2] for p in left), []
        while total:
            sizes.append(self.window if total >= self.window else 1 << (total.bit_length() - 1))
            total -= sizes[-1]
        left.reverse()
        for size in sizes:
            taken, length = [], 0
            while length < size:
                taken.append(left.pop())
                length += taken[-1][2]
            left += yield from self._fill(taken, size)
        self.rests = []

    def _fill(self, parts: list[tuple[int, int, int]], size: int) -> Iterator[tuple]:
        """Lay parts end to end up to ``size``; returns what sticks out of the last one."""
        offset, over = 0, []
        for document, start, length in parts:
            fits = min(length, size - offset)
            if fits:
                yield document, start, fits, self.next, offset
            if fits < length:
                over.append((document, start + fits, length - fits))
            offset += fits
        self.next += 1
        return over


def chain_classes(classes: list[list]) -> list:
    """What is left in the classes, longest first."""
    return [rest for rests in reversed(classes) for rest in rests]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into sequences of ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text is the end id alone. Rows that repeat an id are packed
    each for itself; a null id stays null. No token is lost and none is padding:
    only the last sequences of a task are shorter than the window, and those
    have lengths that are powers of two. An empty table gives no rows.

    ``tokenizer`` is a file that every executor can read, of the kind that
    :class:`~tablecheck.llm.tokens.WordTokenizer` describes.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        packer = Packer(window, TaskContext.get().partitionId() << 40)
        held: dict[int, tuple] = {}
        count = 0

        def table(placed: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*placed, strict=True))
            ids = [held[d][1][s : s + n].tobytes() for d, s, n, *_ in placed]
            arrays = [pa.array([held[d][0] for d in columns[0]], kind), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(ids, pa.binary()), pa.array([len(held[d][1]) for d in columns[0]], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        kind = None
        for batch in batches:
            kind = batch["doc_id"].type
            for part, texts in pieces(batch, batch["text"]):
                placed = []
                for key, ids in zip(part["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                    held[count] = key, np.append(ids, np.uint32(end_id)).astype("<u4")
                    placed += packer.add(count, len(held[count][1]))
                    count += 1
                if len(packer.rests) >= POOL:
                    placed += packer.pack()
                if placed:
                    yield table(placed, kind)
                held = {rest[0]: held[rest[0]] for rest in packer.rests}
        if packer.rests:
            yield table(list(packer.pack()), kind)

    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
