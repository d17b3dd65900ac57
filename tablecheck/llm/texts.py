"""Vectorised word arithmetic on Arrow text columns.

Spark hands record batches to the tasks; the functions here find the words of
all texts of a batch at once and give each a 64-bit code, so that no Python
loop runs per word. Words are found on UTF-8 bytes: every separator is ASCII,
so a multi-byte character is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; arrays of a piece take about 40 times this.
PIECE_BYTES = 1_000_000
SPACES = (0x20, *range(0x09, 0x0E))


def byte_codes(separators: bytes | tuple[int, ...], lower: bool) -> np.ndarray:
    """A random 64-bit code per byte, 0 for separators; A-Z as a-z if ``lower``."""
    codes = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
PLAIN = byte_codes(SPACES, lower=False)
LOWER = byte_codes(SPACES, lower=True)
#: Words are runs of ASCII letters, digits and non-ASCII characters, in lower case.
ALNUM_LOWER = byte_codes(tuple(b for b in range(128) if not chr(b).isalnum()), lower=True)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 .. size-1, modulo 2**64."""
    return _powers(base, 1 << max(16, int(size).bit_length()))[:size]


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more entry than texts)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


class Words:
    """The words of a column of texts: ``code``, ``start`` and ``end`` (bytes),
    ``row`` (index of the text) per word; ``first[i]:first[i + 1]`` are those of text i.
    ``split``: a word also ends where a byte of the first set is followed by one of the second."""

    def __init__(self, texts: pa.Array, codes: np.ndarray, split: tuple[np.ndarray, np.ndarray] | None = None):
        self.data, self.offsets = utf8(texts)
        inside = (codes != 0)[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        heads = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        begins[heads] = inside[heads]
        tails = self.offsets[1:][self.offsets[1:] > 0] - 1
        ends[tails] = inside[tails]
        if split:
            cut = np.flatnonzero(split[0][self.data[:-1]] & split[1][self.data[1:]])
            begins[cut + 1] = ends[cut] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.code = self._coded(codes)

    def _coded(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.start):
            return np.zeros(0, np.uint64)
        begin = self.start[0]
        gaps = np.diff(self.start, append=len(self.data))
        within = np.arange(begin, len(self.data)) - np.repeat(self.start, gaps)
        parts = codes[self.data[begin:]] * powers(BASE, gaps.max())[within]
        return mixed(np.add.reduceat(parts, self.start - begin))

    def windows(self, length: int, base: int = BASE) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``length`` words within one text, and their codes; another odd ``base`` gives other codes."""
        n = len(self.code) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.code * powers(base, len(self.code)))])
        codes = mixed((total[length:] - total[:-length]) * powers(pow(base, -1, 2**64), n))
        starts = np.flatnonzero(self.row[:n] == self.row[length - 1 :])
        return starts, codes[starts]


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the given runs."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def pieces(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch, between rows, into pieces of about ``PIECE_BYTES`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, side="right")))
        yield batch.slice(at, end - at), texts.slice(at, end - at)
        at = end
    # Workers live on after their task; what they no longer use goes back to the executor's machine.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hashed_sample(texts: DataFrame, count: int) -> list[str]:
    """At most ``count`` different values of ``text``: the first, by hash, of each of so many buckets.

    Every task keeps one value for each bucket before anything is sent, and copies count once.
    """
    hashed = texts.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    first = hashed.groupBy(F.pmod("hash", F.lit(count)).alias("bucket")).agg(F.min(F.struct("hash", "text")).alias("least"))
    return [r.text for r in first.select("bucket", "least.text").sort("bucket").collect()]


def with_text_columns(df: DataFrame, function: Callable[[pa.Array], list], fields: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from the texts of many rows at once.

    The result has the column ``row``, a struct of the input columns (only
    those in ``keep`` if given), and the columns ``fields`` that ``function``
    returns for an array of texts; a null text may be treated as empty by
    ``function``. Input columns therefore never clash with the new ones.
    """
    inner = [F.col(f"`{c}`") for c in keep] if keep is not None else [F.col("*")]
    rows = df.select(F.struct(*inner).alias("row") if inner else F.lit(None).alias("row"), F.col(f"`{text}`").cast("string").alias("text")) if keep is not None else df.select(F.struct("*").alias("row"))
    added = StructType.fromDDL(fields)
    schema = StructType([rows.schema["row"], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"] if "text" in batch.schema.names else pc.struct_field(batch["row"], text)
            for part, part_texts in pieces(batch, texts):
                yield pa.RecordBatch.from_arrays([part["row"], *map(pa.array, function(part_texts))], ["row", *added.names])

    return rows.mapInArrow(run, schema)
