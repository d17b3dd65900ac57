"""Importance resampling of documents towards target texts, in whole numbers.

Features are all runs of one or two words, counted in buckets that the CRC-32 of
their text names. A text is scanned once: the running CRC after each word is
kept. The CRC of any run of words follows from the two running CRCs at its ends.
More bytes behind a text shift its CRC by a linear map over GF(2), so the first
one, shifted by the length of the run, cancels all that the second one holds of
the text before the run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.graph import saved
from tablecheck.llm.texts import pieces, with_text_columns

BUCKETS = 10_000
#: Longest run of words that is a feature.
LONGEST = 2

#: Lower-cases A-Z; every other ASCII byte but digits and letters becomes a space.
WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))
SPACED_WORD = re.compile(rb" [^ ]+")


def byte_tables(images: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by the images of single bits, as one table for each byte."""
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1 == 1
    return np.bitwise_xor.reduce(np.where(bits, images.astype(np.uint32).reshape(4, 1, 8), np.uint32(0)), axis=2)


def mapped(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """CRCs sent through a linear map."""
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def shift_tables() -> list[np.ndarray]:
    """For each power of two below 2**40, what that many more bytes do to a CRC."""
    one_bit = np.uint32(1) << np.arange(32, dtype=np.uint32)
    tables = [byte_tables(np.array([crc32(b"\0", int(bit)) ^ crc32(b"\0") for bit in one_bit]))]
    while len(tables) < 40:
        tables.append(byte_tables(mapped(tables[-1], mapped(tables[-1], one_bit))))
    return tables


SHIFTS = shift_tables()


def shifted(crc: np.ndarray, count: np.ndarray) -> np.ndarray:
    """CRCs as they enter the CRC of a text that goes on for ``count`` more bytes."""
    for power, table in enumerate(SHIFTS):
        if not (count >> power).any():
            break
        crc = np.where((count >> power) & 1 == 1, mapped(table, crc), crc)
    return crc


def run_crcs(texts: pa.Array, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and CRC-32 of every run of 1 to ``longest`` words, joined by single spaces; and the words of each text."""
    running, sizes, words = [], [], []
    for text in texts.cast(pa.binary()).to_pylist():
        found = SPACED_WORD.findall(b" " + (text or b"").translate(WORD_BYTES))
        running += accumulate(found, lambda crc, word: crc32(word, crc), initial=0)
        sizes += [0, *map(len, found)]
        words.append(len(found))
    running, end = np.array(running, np.uint32), np.cumsum(np.array(sizes, np.int64))
    row = np.repeat(np.arange(len(words)), np.array(words, np.int64) + 1)
    begun = mapped(SHIFTS[0], running) ^ np.uint32(crc32(b" "))
    rows, crcs = [], []
    for length in range(1, longest + 1):
        at = np.flatnonzero(row[:-length] == row[length:])
        rows.append(row[at])
        crcs.append(running[at + length] ^ shifted(begun[at], end[at + length] - end[at] - 1))
    return np.concatenate(rows), np.concatenate(crcs), np.array(words, np.int64)


def bucket_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many features of all texts lie in each bucket; a task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in pieces(batch, batch["text"]):
                total += np.bincount(run_crcs(texts)[1] % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, one added to every count."""
    ratio = (target + 1) * float(every.sum() + BUCKETS) / ((every + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int, seed: int = 0, least_words: int = 20, id_column: str = "doc_id", text_column: str = "text", target_column: str = "text"
) -> DataFrame:
    """Draw that share of the documents of at least ``least_words`` words, in favour of texts like ``target``.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z in
    lower case. One row per document: ``doc_id``, ``n_features``, ``weight`` (the
    mean gain of its features, rounded down; 0 without any), ``score`` (with
    Gumbel noise from seed and id, so a rerun draws the same) and ``rank`` (from 1,
    highest score first, ties by id; null if not drawn). A null text has no words.
    Rows that repeat an id have equal noise, those without one too, and they come
    first among ties. An empty target leaves the weights to the documents' own counts.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, target_column))

    def weigh(texts: pa.Array) -> list:
        row, crc, words = run_crcs(texts)
        features = np.bincount(row, minlength=len(texts))
        total = np.bincount(row, gains[crc % BUCKETS], len(texts)).astype(np.int64)
        return [words, features, total // np.maximum(features, 1)]

    weighed = with_text_columns(docs, weigh, "n_words long, n_features long, weight long", text_column, [id_column])
    doc_id = F.col(f"row.`{id_column}`")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = saved(weighed.select(doc_id.alias("doc_id"), "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("able")))

    # Scores are whole numbers between about -50,000 and 70,000, so this table is small at any size.
    places = scored.where("able").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = places.select("score", F.lit(True).alias("able"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
    wanted = percent * scored.where("able").count() // 100
    rank = F.col("above") + F.row_number().over(Window.partitionBy("able", "score").orderBy("doc_id"))
    ranked = scored.join(F.broadcast(places), ["able", "score"], "left").withColumn("rank", rank)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn towards the language of the benchmark."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return sample_like(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), percent=25, seed=7)
